"""Spelling variants of keywords: normal-form groups, normalised top titles and
clusters of one-character typos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.functions.text import normal_form_udf
from telesight.operators.graph import connected_components
from telesight.operators.search import keyword_counts, top_from_counts
from telesight.session import cut_lineage

MIN_CLUSTER_CHARS = 5
#: Shorter forms are left alone: one letter makes another title of them.
MIN_REPAIR_CHARS = 5
#: How many times as many users the intended title has as a typing error of it, at least.
REPAIR_RATIO = 4


def normal_forms(keywords: DataFrame, col: str = "keyword") -> DataFrame:
    """``(keyword, normal_form)`` for the distinct non-null values of a keyword column.

    Only distinct keywords reach Python.
    """
    distinct = keywords.select(F.col(col).alias("keyword")).where(F.col("keyword").isNotNull()).distinct()
    return distinct.select("keyword", normal_form_udf(F.col("keyword")).alias("normal_form"))


def tagged_keyword_users(search: DataFrame) -> DataFrame:
    """Searches per (keyword, user) with the keyword's non-empty normal form."""
    per_user = (
        search.where(F.col("keyword").isNotNull())
        .groupBy("keyword", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    forms = normal_forms(per_user).where(F.col("normal_form") != "")
    return per_user.join(forms, "keyword")


def keyword_variant_groups(search: DataFrame) -> DataFrame:
    """Per non-empty normal form: raw variants, searches, users and the most searched variant.

    Both aggregations start from the same (keyword, user) counts tagged with the
    normal form; that table is checkpointed to the shared checkpoint folder so
    the raw log is scanned and aggregated once.
    """
    tagged = cut_lineage(tagged_keyword_users(search))
    per_variant = tagged.groupBy("normal_form", "keyword").agg(F.sum("n").alias("searches"))
    groups = per_variant.groupBy("normal_form").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("searches").cast("bigint").alias("searches"),
        F.min(F.struct((-F.col("searches")).alias("neg"), F.col("keyword").alias("keyword"))).alias("top"),
    )
    users = tagged.groupBy("normal_form").agg(F.count_distinct("user_id").alias("users"))
    return groups.join(users, "normal_form").select(
        "normal_form", "variants", "searches", "users", F.col("top.keyword").alias("top_variant")
    )


def monthly_top_title_normalized(search: DataFrame) -> DataFrame:
    """Per period and user, the most searched normal form (null keyword stays a null value)."""
    counts = keyword_counts(search)
    forms = normal_forms(counts)
    normalised = counts.join(forms, "keyword", "left").groupBy("period", "user_id", "normal_form").agg(
        F.sum("searches").alias("searches")
    )
    top = top_from_counts(normalised, keyword_col="normal_form")
    return top.select(
        "period", "user_id", F.col("most_search").alias("most_search_normal"),
        F.col("searches").cast("bigint").alias("searches"),
    )


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text of any length in shuffles."""
    return F.unhex(F.md5(text))


def spelling_edges(nodes: DataFrame) -> DataFrame:
    """Edges between the keys of nodes at Levenshtein distance exactly 1, without comparing
    all pairs.  ``nodes`` holds ``node`` and its :func:`text_key` as ``id``.

    A node of length L has L single-character deletions.  Two nodes of equal
    length differ by one substitution exactly when they share the deletion at
    the same position; all members of such a group are mutually linked, so each
    is linked to the group's smallest member (a star, same components).  A node
    is one insertion away from another exactly when one of its deletions equals
    that node, which is an equi-join of deletions against nodes.  Only keys are
    shuffled, so a long keyword costs its length, not the square of it.
    """
    deletions = nodes.select(
        "id",
        F.posexplode(F.expr(
            "transform(sequence(0, char_length(node) - 1), i -> concat(substr(node, 1, i), substr(node, i + 2)))"
        )).alias("pos", "deleted"),
    ).withColumn("deleted", text_key(F.col("deleted")))
    substitution_groups = deletions.groupBy("pos", "deleted").agg(F.min("id").alias("centre"))
    substitutions = deletions.join(substitution_groups, ["pos", "deleted"]).where(
        F.col("id") != F.col("centre")
    ).select(F.col("id").alias("src"), F.col("centre").alias("dst"))
    insertions = deletions.join(nodes.select(F.col("id").alias("deleted")), "deleted").select(
        F.col("id").alias("src"), F.col("deleted").alias("dst")
    )
    return substitutions.unionByName(insertions).distinct()


def keyword_spelling_clusters(search: DataFrame, min_chars: int = MIN_CLUSTER_CHARS) -> DataFrame:
    """Clusters of normal forms linked through chains of one-character edits, named by
    their smallest member."""
    forms = normal_forms(search)
    nodes = (
        forms.select(F.col("normal_form").alias("node"))
        .where(F.char_length("node") >= min_chars)
        .distinct()
        .withColumn("id", text_key(F.col("node")))
    )
    nodes = cut_lineage(nodes, "normal-forms")
    components = connected_components(nodes.select("id"), spelling_edges(nodes)).withColumnRenamed("vertex", "id")
    members = nodes.join(components, "id")
    clusters = members.groupBy("component").agg(F.min("node").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"))
    return members.join(clusters, "component").select(F.col("node").alias("normal_form"), "cluster", "cluster_size")


def intended_forms(groups: DataFrame, min_chars: int = MIN_REPAIR_CHARS, ratio: float = REPAIR_RATIO) -> DataFrame:
    """``normal_form, intended``: for forms that are most likely a typing error of another one,
    that form.  ``groups`` holds ``normal_form, users``.

    An error is one letter changed, dropped, added or two neighbours swapped.  A form with
    many users is a title of its own, so the other must have ``ratio`` times as many; of
    several, the one with most users most likely led to the error.  Digits tell titles apart,
    so they stay.  Forms one error apart share what is left after dropping one letter from
    each, so they meet by joining on that; a dropped letter leaves few forms for each rest.
    """
    forms = groups.where(F.char_length("normal_form") >= min_chars - 1).select(
        F.col("normal_form").alias("form"), text_key(F.col("normal_form")).alias("key"), "users"
    )
    # Position -1 is the whole form, which equals the rest of a form with one letter more.
    rests = F.expr(
        "transform(sequence(-1, char_length(form) - 1), i -> struct(i as at, "
        "if(i < 0, form, concat(substr(form, 1, i), substr(form, i + 2))) as rest))"
    )
    entries = cut_lineage(forms.select("form", "users", F.inline(rests)).withColumn("rest", text_key(F.col("rest"))), "rests")
    other = entries.select(F.col("form").alias("intended"), F.col("users").alias("more"), F.col("at").alias("there"), "rest")
    near = entries.where(F.char_length("form") >= min_chars).join(other, "rest").where(
        (F.col("form") != F.col("intended")) & (F.col("more") >= ratio * F.greatest("users", F.lit(1)))
        & ((F.col("at") < 0) | (F.col("there") < 0) | (F.abs(F.col("at") - F.col("there")) <= 1))
    )
    # Dropping letters side by side also meets forms like abcd and acbe; these are two errors apart.
    swapped = (F.char_length("form") == F.char_length("intended")) & (F.abs(F.col("at") - F.col("there")) == 1)
    first = F.least("at", "there")
    turned = F.expr("concat(substr(form, 1, first), substr(form, first + 2, 1), substr(form, first + 1, 1), substr(form, first + 3))")
    digits = lambda c: F.regexp_replace(c, r"\P{Nd}", "")
    near = near.withColumn("first", first).where((~swapped | (turned == F.col("intended"))) & (digits("form") == digits("intended")))
    best = near.groupBy("form").agg(F.min(F.struct((-F.col("more")).alias("less"), "intended")).alias("best"))
    return best.select(F.col("form").alias("normal_form"), F.col("best.intended").alias("intended"))


def keyword_spelling_repair(search: DataFrame) -> DataFrame:
    """Every distinct keyword with the title its user most likely meant: the most common
    spelling of its normal form, or of the form that it is a typing error of.  Null for
    keywords with an empty normal form."""
    groups = cut_lineage(keyword_variant_groups(search), "variant-groups")
    repaired = groups.select("normal_form").join(intended_forms(groups), "normal_form", "left")
    titles = repaired.select("normal_form", F.coalesce("intended", "normal_form").alias("meant")).join(
        groups.select(F.col("normal_form").alias("meant"), F.col("top_variant").alias("title")), "meant"
    )
    return normal_forms(search).join(titles, "normal_form", "left").select("keyword", "title")
