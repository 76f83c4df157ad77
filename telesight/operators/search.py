"""Search-log operators: keyword counts, monthly top keywords and search reports.

A search counts in the month of its file day (``period``), never in the month
of its client time.  Keywords are raw text: case, spacing, accents and Unicode
form all distinguish keywords, ``''`` is a keyword, and a null keyword is a
value of its own.  Re-delivered copies count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight import vocab
from telesight.functions.genres import rule_genre
from telesight.operators.ranking import competition_rank, ordered_index
from telesight.sources.search import period_of, source_day_date


def with_period(search: DataFrame) -> DataFrame:
    return search.withColumn("period", period_of(F.col("source_day")))


def keyword_counts(search: DataFrame) -> DataFrame:
    """Searches per period, user and raw keyword (null user and keyword are values)."""
    return (
        with_period(search)
        .groupBy("period", "user_id", "keyword")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def _winner_key(count_col: str, keyword_col: str) -> F.Column:
    """Ordering key whose minimum is the top keyword: most searches, then code point order, null last."""
    return F.struct(
        (-F.col(count_col)).alias("neg"),
        F.col(keyword_col).isNull().alias("is_null"),
        F.col(keyword_col).alias("keyword"),
        F.col(count_col).alias("searches"),
    )


def top_from_counts(counts: DataFrame, keyword_col: str = "keyword", count_col: str = "searches") -> DataFrame:
    """Per period and user, the keyword with most searches; ties to the first keyword
    by code point, null after every non-null keyword.

    A grouped minimum over an ordering key: every stage combines map-side, so a
    user with a huge number of searches still reaches the shuffle as one row per
    task.
    """
    return (
        counts.groupBy("period", "user_id")
        .agg(F.min(_winner_key(count_col, keyword_col)).alias("w"))
        .select("period", "user_id", F.col("w.keyword").alias("most_search"), F.col("w.searches").alias("searches"))
    )


def monthly_top_keyword(search: DataFrame) -> DataFrame:
    """Per period and user: the most searched raw keyword."""
    return top_from_counts(keyword_counts(search)).select("period", "user_id", "most_search")


def top_keywords_per_user(search: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` most searched keywords per period, ranked from 1.

    ``row_number`` filtered to ``k`` is planned with a partial per-task group
    limit before the shuffle, so a very active user ships at most ``k`` rows per
    task.
    """
    order = Window.partitionBy("period", "user_id").orderBy(
        F.col("searches").desc(), F.col("keyword").asc_nulls_last()
    )
    return (
        keyword_counts(search)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("period", "user_id", "rank", "keyword", "searches")
    )


def user_keyword_diversity(search: DataFrame) -> DataFrame:
    """Per period and user: searches, distinct keywords and the top keyword's share."""
    counts = keyword_counts(search)
    per_user = counts.groupBy("period", "user_id").agg(
        F.sum("searches").alias("searches"),
        F.count(F.lit(1)).alias("distinct_keywords"),
        F.min(_winner_key("searches", "keyword")).alias("w"),
    )
    return per_user.select(
        "period",
        "user_id",
        F.col("searches").cast("bigint").alias("searches"),
        "distinct_keywords",
        F.col("w.searches").alias("top_searches"),
        (F.col("w.searches") / F.col("searches")).alias("top_share"),
    )


def monthly_keyword_popularity(search: DataFrame) -> DataFrame:
    """Per period and non-null keyword: searches, distinct users and competition rank."""
    stats = (
        with_period(search)
        .where(F.col("keyword").isNotNull())
        .groupBy("period", "keyword")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))
    )
    return competition_rank(stats, ["period"], "searches").select(
        "period", "keyword", "searches", "users", "rank"
    )


def trending_keywords(
    search: DataFrame,
    periods: tuple[str, str] = vocab.DEFAULT_PERIODS,
    k: int = 20,
) -> DataFrame:
    """The ``k`` keywords whose searches grew most from the first period to the second.

    The final order-and-limit is a per-task top-k merged once (no global sort).
    """
    first, second = periods
    counts = (
        with_period(search)
        .where(F.col("keyword").isNotNull() & F.col("period").isin(first, second))
        .groupBy("keyword")
        .agg(
            F.count_if(F.col("period") == first).alias("searches_t6"),
            F.count_if(F.col("period") == second).alias("searches_t7"),
        )
        .withColumn("growth", F.col("searches_t7") - F.col("searches_t6"))
    )
    top = counts.orderBy(F.col("growth").desc(), F.col("keyword").asc()).limit(k)
    order = Window.orderBy(F.col("growth").desc(), F.col("keyword").asc())
    return top.select(
        F.row_number().over(order).alias("rank"), "keyword", "searches_t6", "searches_t7", "growth"
    )


def keyword_first_seen(search: DataFrame) -> DataFrame:
    """First and last file day of each non-null keyword, with its days and searches."""
    return (
        search.where(F.col("keyword").isNotNull())
        .withColumn("day", source_day_date(F.col("source_day")))
        .groupBy("keyword")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("days"),
            F.count(F.lit(1)).alias("searches"),
        )
    )


def search_platform_mix(search: DataFrame) -> DataFrame:
    """Searches, users and null-keyword searches per period and platform."""
    return (
        with_period(search)
        .groupBy("period", "platform")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(F.col("keyword").isNull()).alias("null_keyword_searches"),
        )
    )


def search_hourly_profile(search: DataFrame) -> DataFrame:
    """Searches and users per period and hour of the client time, as stored."""
    return (
        with_period(search)
        .where(F.col("event_time").isNotNull())
        .groupBy("period", F.hour("event_time").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))
    )


def user_retention(search: DataFrame) -> DataFrame:
    """Per period: searching users, new ones versus the previous period, returning next.

    Months are numbered once from a one-column scan (a handful of rows, broadcast
    by a proven bound: one row per month), then each user's few months are
    compared with ``lag`` and ``lead`` inside a window per user.
    """
    present = (
        with_period(search)
        .where(F.col("user_id").isNotNull())
        .select("period", "user_id")
        .distinct()
    )
    months = ordered_index(with_period(search).select("period"), "period")
    indexed = present.join(F.broadcast(months), "period")
    per_user = Window.partitionBy("user_id").orderBy("idx")
    flags = indexed.select(
        "period",
        "idx",
        (F.coalesce(F.lag("idx").over(per_user), F.lit(-1)) != F.col("idx") - 1).alias("is_new"),
        (F.coalesce(F.lead("idx").over(per_user), F.lit(-1)) == F.col("idx") + 1).alias("returns"),
    )
    per_month = flags.groupBy("period", "idx").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("is_new").alias("new_users"),
        F.count_if("returns").alias("returning_next"),
    )
    last_idx = F.max("idx").over(Window.partitionBy())
    return per_month.select(
        "period",
        "users",
        "new_users",
        F.when(F.col("idx") != last_idx, F.col("returning_next")).alias("returning_next"),
    )


def distinct_top_keywords(top: DataFrame) -> DataFrame:
    """Distinct non-null top keywords over all periods, with periods and user rows."""
    return (
        top.where(F.col("most_search").isNotNull())
        .groupBy(F.col("most_search").alias("keyword"))
        .agg(F.count_distinct("period").alias("periods"), F.count(F.lit(1)).alias("users"))
    )


def keyword_cardinality(top: DataFrame) -> DataFrame:
    """Per period: users with a top keyword, distinct top keywords, null top keywords."""
    return top.groupBy("period").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_distinct("most_search").alias("distinct_keywords"),
        F.count_if(F.col("most_search").isNull()).alias("null_keywords"),
    )


def genre_monthly_share(search: DataFrame) -> DataFrame:
    """Share of searches per rule genre and period, copies and null keywords included.

    The rule genre is a codegen'd expression evaluated per row, which is cheaper
    than classifying distinct keywords and joining them back.
    """
    per_genre = (
        with_period(search)
        .withColumn("genre", rule_genre(F.col("keyword")))
        .groupBy("period", "genre")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))
    )
    month_total = F.sum("searches").over(Window.partitionBy("period"))
    return per_genre.select(
        "period", "genre", "searches", "users",
        (F.lit(100.0) * F.col("searches") / month_total).alias("share_pct"),
    )
