"""Interest shift: how each returning user's top-keyword genre changed between months."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telesight import vocab
from telesight.operators.genres import enrich_with_dictionary
from telesight.operators.ranking import ordered_index
from telesight.operators.search import top_from_counts
from telesight.session import cut_lineage
from telesight.sources.search import in_periods, source_day_date


def period_suffixes(first: str, second: str) -> tuple[str, str]:
    """Column suffixes of two periods: ``t<month>`` (``t6``), or ``t<yyyyMM>`` when
    both periods have the same month number."""
    m1, m2 = int(first[4:6]), int(second[4:6])
    if m1 == m2:
        return f"t{first}", f"t{second}"
    return f"t{m1}", f"t{m2}"


def suffixes_for(periods: list[str]) -> list[str]:
    """Column suffixes of several periods: ``t<month>``, or ``t<yyyyMM>`` for all of them
    when two periods share a month number."""
    months = [int(p[4:6]) for p in periods]
    if len(set(months)) < len(months):
        return [f"t{p}" for p in periods]
    return [f"t{m}" for m in months]


def align_periods(enriched: DataFrame, periods: list[str]) -> DataFrame:
    """One wide row per non-null user with a top keyword in every one of ``periods``:
    ``most_searched_<s>`` and ``category_<s>`` for each period, in the order given.

    All months are folded per user in one aggregation keyed by user (one shuffle
    whatever the number of months), instead of a chain of joins.
    """
    periods = list(periods)
    rows = enriched.where(F.col("user_id").isNotNull() & F.col("period").isin(periods))
    sides = [
        F.first(F.when(F.col("period") == p, F.struct("most_search", "genre")), ignorenulls=True).alias(f"p{i}")
        for i, p in enumerate(periods)
    ]
    folded = rows.groupBy("user_id").agg(*sides)
    present = None
    for i in range(len(periods)):
        cond = F.col(f"p{i}").isNotNull()
        present = cond if present is None else present & cond
    columns = []
    for i, suffix in enumerate(suffixes_for(periods)):
        columns += [F.col(f"p{i}.most_search").alias(f"most_searched_{suffix}"), F.col(f"p{i}.genre").alias(f"category_{suffix}")]
    return folded.where(present).select("user_id", *columns)


def trend_type(old: Column, new: Column) -> Column:
    """``Unchanged`` when both genres are non-null and equal, else ``Changed``."""
    same = old.isNotNull() & new.isNotNull() & (old == new)
    return F.when(same, F.lit("Unchanged")).otherwise(F.lit("Changed"))


def transition(old: Column, new: Column) -> Column:
    """``Unchanged``, or the non-null genres joined by `` - `` in period order."""
    same = old.isNotNull() & new.isNotNull() & (old == new)
    return F.when(same, F.lit("Unchanged")).otherwise(F.concat_ws(" - ", old, new))


def interest_shift(enriched: DataFrame, periods: tuple[str, str] = vocab.DEFAULT_PERIODS) -> DataFrame:
    """One row per non-null user with a top keyword in both periods.

    Both months are read together and folded per user in one aggregation (one
    shuffle keyed by user), instead of joining two filtered copies.
    """
    s1, s2 = period_suffixes(*periods)
    wide = align_periods(enriched, list(periods))
    old, new = F.col(f"category_{s1}"), F.col(f"category_{s2}")
    return wide.select(
        "user_id",
        f"most_searched_{s1}", f"category_{s1}", f"most_searched_{s2}", f"category_{s2}",
        trend_type(old, new).alias("trending_type"),
        transition(old, new).alias("previous"),
    )


def interest_shift_consecutive(enriched: DataFrame) -> DataFrame:
    """One row per user and pair of adjacent months (in the order of months present)
    in which the user has a top keyword in both.

    The enriched rows are stored once in the checkpoint folder, so numbering the
    months present does not compute them a second time.
    """
    enriched = cut_lineage(enriched)
    rows = enriched.where(F.col("user_id").isNotNull())
    months = ordered_index(enriched, "period")
    indexed = rows.join(F.broadcast(months), "period")
    per_user = Window.partitionBy("user_id").orderBy("idx")
    nxt = indexed.select(
        "user_id",
        "idx",
        F.col("period").alias("period_from"),
        F.col("most_search").alias("keyword_from"),
        F.col("genre").alias("genre_from"),
        F.lead("idx").over(per_user).alias("next_idx"),
        F.lead("period").over(per_user).alias("period_to"),
        F.lead("most_search").over(per_user).alias("keyword_to"),
        F.lead("genre").over(per_user).alias("genre_to"),
    )
    pairs = nxt.where(F.col("next_idx") == F.col("idx") + 1)
    old, new = F.col("genre_from"), F.col("genre_to")
    return pairs.select(
        "user_id", "period_from", "period_to", "keyword_from", "genre_from", "keyword_to", "genre_to",
        trend_type(old, new).alias("trending_type"),
        transition(old, new).alias("previous"),
    )


def change_rate(shift: DataFrame) -> DataFrame:
    """Returning users, how many changed genre, and the percentage."""
    agg = shift.agg(
        F.count(F.lit(1)).alias("returning_users"),
        F.count_if(F.col("trending_type") == "Changed").alias("changed"),
        F.count_if(F.col("trending_type") == "Unchanged").alias("unchanged"),
    )
    return agg.select(
        "returning_users", "changed", "unchanged",
        F.when(F.col("returning_users") > 0, F.lit(100.0) * F.col("changed") / F.col("returning_users"))
        .alias("changed_pct"),
    )


def top_transitions(shift: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent directed genre changes."""
    counts = (
        shift.where(F.col("trending_type") == "Changed")
        .groupBy("previous")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    order = [F.col("users").desc(), F.col("previous").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "previous", "users")


def genre_transition_matrix(shift: DataFrame, s1: str = "t6", s2: str = "t7") -> DataFrame:
    """Users per (old genre, new genre) pair, null being a value on either side."""
    counts = shift.groupBy(
        F.col(f"category_{s1}").alias("genre_from"), F.col(f"category_{s2}").alias("genre_to")
    ).agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return counts.select("genre_from", "genre_to", "users", (F.lit(100.0) * F.col("users") / total).alias("share_pct"))


def genre_ranking(enriched: DataFrame) -> DataFrame:
    """Genres ranked per period by the users whose top keyword has them (ties share a rank).

    At most 14 genres per period, so the rank window holds a few rows per period.
    """
    counts = enriched.groupBy("period", "genre").agg(F.count(F.lit(1)).alias("users"))
    by_period = Window.partitionBy("period")
    return counts.select(
        "period", "genre", "users",
        F.rank().over(by_period.orderBy(F.col("users").desc())).cast("int").alias("rank"),
        (F.lit(100.0) * F.col("users") / F.sum("users").over(by_period)).alias("share_pct"),
    )


def genre_shift_by_platform(shift: DataFrame, search: DataFrame, period: str) -> DataFrame:
    """Change rate of returning users by the platform each searched on most in ``period``.

    Platforms compete like keywords do: a missing one can win, ties go to the first by code
    points.  Every returning user searched in ``period``, so each counts in one row.
    """
    used = in_periods(search, [period]).where(F.col("user_id").isNotNull()).groupBy("user_id", "platform").agg(
        F.count(F.lit(1)).alias("searches")
    )
    main = top_from_counts(used.withColumn("period", F.lit(period)), keyword_col="platform")
    rows = shift.select("user_id", "trending_type").join(main.select("user_id", F.col("most_search").alias("platform")), "user_id")
    counts = rows.groupBy("platform").agg(
        F.count(F.lit(1)).alias("returning_users"),
        F.count_if(F.col("trending_type") == "Changed").alias("changed"),
        F.count_if(F.col("trending_type") == "Unchanged").alias("unchanged"),
    )
    return counts.withColumn("changed_pct", F.lit(100.0) * F.col("changed") / F.col("returning_users"))


def genre_histories(search: DataFrame, dictionary: DataFrame, step: str = "week") -> DataFrame:
    """``user_id, genres``: the genre of each user's top keyword in every ``week`` (from
    Monday) or ``month`` with a search, in time order."""
    if step not in ("week", "month"):
        raise ValueError(f"step must be week or month, got {step!r}")
    day = source_day_date(F.col("source_day"))
    dated = search.where(F.col("user_id").isNotNull() & day.isNotNull())
    counts = dated.groupBy(F.trunc(day, step).alias("period"), "user_id", "keyword").agg(F.count(F.lit(1)).alias("searches"))
    interest = enrich_with_dictionary(top_from_counts(counts), dictionary)
    steps = F.array_sort(F.collect_list(F.struct("period", "genre")))
    return interest.groupBy("user_id").agg(F.transform(steps, lambda x: x["genre"]).alias("genres"))


def genre_paths(histories: DataFrame, min_share: str = "0.01") -> DataFrame:
    """Sequences of two or more genres that at least ``min_share`` of the users pass through in
    that order, with others between or not.

    ``min_share`` is a decimal in text, so that a share met exactly counts.  Histories hold
    one genre per week or month, so paths end by themselves and need no limit of length.
    """
    histories = cut_lineage(histories, "genre-histories")
    size = histories.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.max(F.size("genres")), F.lit(0)).alias("steps")).first()
    if size["steps"] < 2:
        return histories.sparkSession.createDataFrame([], "path string, length int, users bigint, share_pct double")
    share = Fraction(min_share)
    miner = PrefixSpan(minSupport=float(share) * (1 - 1e-9), maxPatternLength=size["steps"])
    found = miner.findFrequentSequentialPatterns(histories.select(F.transform("genres", lambda g: F.array(g)).alias("sequence")))
    enough = F.col("freq") * share.denominator >= share.numerator * size["users"]
    return found.where(enough & (F.size("sequence") > 1)).select(
        F.array_join(F.flatten("sequence"), " - ").alias("path"), F.size("sequence").alias("length"), F.col("freq").alias("users"),
        (F.lit(100.0) * F.col("freq") / size["users"]).alias("share_pct"),
    )
