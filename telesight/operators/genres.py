"""Keyword genres: offline rules, dictionary lookups, human labels and agreement reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight import vocab
from telesight.functions.genres import is_valid_genre, rule_genre


def classify_keywords_by_rules(search: DataFrame) -> DataFrame:
    """Rule genre of every distinct non-null keyword of the search log."""
    distinct = search.select("keyword").where(F.col("keyword").isNotNull()).distinct()
    return distinct.select("keyword", rule_genre(F.col("keyword")).alias("genre"))


def enrich_with_rules(top: DataFrame) -> DataFrame:
    """Monthly top keywords with their rule genre (``Other`` for a null keyword)."""
    return top.select("period", "user_id", "most_search", rule_genre(F.col("most_search")).alias("genre"))


def enrich_with_dictionary(top: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Monthly top keywords with their dictionary genre; ``Other`` without an entry.

    The dictionary has one row per keyword, so the left join keeps the row count.
    The join strategy is left to adaptive execution: the dictionary becomes a
    broadcast only when measured small, and a keyword that is many users' top
    keyword is a skewed join key that adaptive execution splits.
    """
    entries = dictionary.select(F.col("keyword").alias("most_search"), F.col("genre").alias("dict_genre"))
    joined = top.join(entries, "most_search", "left")
    return joined.select(
        "period", "user_id", "most_search",
        F.coalesce(F.col("dict_genre"), F.lit(vocab.FALLBACK_GENRE)).alias("genre"),
    )


def top_keyword_users(top: DataFrame) -> DataFrame:
    """Distinct non-null top keywords with the number of (period, user) rows having them."""
    return (
        top.where(F.col("most_search").isNotNull())
        .groupBy(F.col("most_search").alias("keyword"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def keywords_to_classify(top: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Top keywords that still need a model call: no dictionary row or never answered ok."""
    answered = dictionary.where(F.col("status") == "ok").select("keyword")
    return top_keyword_users(top).join(answered, "keyword", "left_anti")


def dictionary_coverage(top: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per period: users whose top keyword has an ok entry, another entry, or none."""
    entries = dictionary.select(F.col("keyword").alias("most_search"), F.col("status").alias("entry_status"))
    joined = top.join(entries, "most_search", "left")
    per_period = joined.groupBy("period").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("entry_status") == "ok").alias("covered"),
        F.count_if(F.col("entry_status").isNotNull() & (F.col("entry_status") != "ok")).alias("fallback"),
        F.count_if(F.col("entry_status").isNull()).alias("absent"),
    )
    return per_period.select(
        "period", "users", "covered", "fallback", "absent",
        (F.lit(100.0) * F.col("covered") / F.col("users")).alias("covered_pct"),
    )


def label_consensus(labels: DataFrame) -> DataFrame:
    """Majority valid human genre per keyword (ties to the first genre by code point)."""
    valid = is_valid_genre(F.col("genre"))
    per_genre = (
        labels.groupBy("keyword", F.when(valid, F.col("genre")).alias("valid_genre"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_keyword = per_genre.groupBy("keyword").agg(
        F.sum("n").alias("labels"),
        F.sum(F.when(F.col("valid_genre").isNotNull(), F.col("n")).otherwise(0)).alias("valid_labels"),
        F.min(F.when(
            F.col("valid_genre").isNotNull(),
            F.struct((-F.col("n")).alias("neg"), F.col("valid_genre").alias("genre"), F.col("n").alias("n")),
        )).alias("w"),
    )
    return per_keyword.select(
        "keyword",
        F.col("labels").cast("bigint").alias("labels"),
        F.col("valid_labels").cast("bigint").alias("valid_labels"),
        F.col("w.genre").alias("genre"),
        F.when(F.col("valid_labels") > 0, F.col("w.n") / F.col("valid_labels")).alias("agreement"),
    )


def _agreement(pairs: DataFrame) -> DataFrame:
    per_genre = pairs.groupBy("genre").agg(
        F.count(F.lit(1)).alias("keywords"),
        F.count_if(F.col("predicted") == F.col("genre")).alias("agree"),
    )
    return per_genre.select("genre", "keywords", "agree", (F.col("agree") / F.col("keywords")).alias("accuracy"))


def model_label_agreement(dictionary: DataFrame, consensus: DataFrame) -> DataFrame:
    """Per consensus genre: how often the ok dictionary genre equals the human consensus."""
    ok = dictionary.where(F.col("status") == "ok").select("keyword", F.col("genre").alias("predicted"))
    human = consensus.where(F.col("genre").isNotNull()).select("keyword", "genre")
    return _agreement(human.join(ok, "keyword"))


def rules_label_agreement(consensus: DataFrame) -> DataFrame:
    """Per consensus genre: how often the offline rules give the human consensus genre."""
    human = consensus.where(F.col("genre").isNotNull()).select(
        "keyword", "genre", rule_genre(F.col("keyword")).alias("predicted")
    )
    return _agreement(human)
