"""Search sessions: runs of a user's searches separated by less than a gap in client time.

A window over each user's whole history would put an automated account that
searches far more than anyone into one task.  Instead events are first split
into sessions inside fixed time buckets per user (a window per user and
bucket), and the bucket-local sessions are then merged across bucket edges
with a second window per user.  That second window holds at most about
``bucket / gap + 1`` rows per user and bucket, a bound set by the time span, not
by how many searches the user made.  Because buckets cover disjoint time
ranges, merging neighbouring local sessions whose distance is within the gap
gives exactly the sessions of one pass over the sorted history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.session import cut_lineage

MICROS_PER_MINUTE = 60_000_000


def _micros(col: str) -> F.Column:
    """Wall-clock microseconds since 1970-01-01 00:00 of a timestamp without time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")


def search_sessions(search: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """One row per user and session: start, end, searches (copies included) and distinct keywords.

    Rows without a user or a client time are left out; ``session`` numbers a
    user's sessions from 1 in time order.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    bucket_len = bucket_minutes * MICROS_PER_MINUTE
    rows = (
        search.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("user_id", "event_time", "keyword", _micros("event_time").alias("t"))
        .withColumn("bucket", F.floor(F.col("t") / bucket_len))
    )
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("t")
    starts = F.coalesce(F.col("t") - F.lag("t").over(in_bucket) > gap, F.lit(True)).cast("int")
    marked = rows.withColumn("starts", starts).withColumn(
        "local", F.sum("starts").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    local = marked.groupBy("user_id", "bucket", "local").agg(
        F.min("t").alias("start_t"), F.max("t").alias("end_t"),
        F.min("event_time").alias("start"), F.max("event_time").alias("end"),
        F.count(F.lit(1)).alias("searches"),
    )
    per_user = Window.partitionBy("user_id").orderBy("start_t", "bucket", "local")
    joins = F.coalesce(F.col("start_t") - F.lag("end_t").over(per_user) > gap, F.lit(True)).cast("int")
    # Numbered local sessions are few (bounded by the time span per user); storing
    # them once lets the session totals and the keyword counts share them.
    numbered = cut_lineage(local.withColumn("opens", joins).withColumn(
        "session", F.sum("opens").over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    ))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("searches").cast("bigint").alias("searches"),
        ((F.max("end_t") - F.min("start_t")) / 1_000_000).alias("duration_seconds"),
    )
    # Distinct keywords per bucket-local session first (same partitioning as the
    # window, no extra shuffle), so only those rows meet the session numbers.
    local_keywords = marked.where(F.col("keyword").isNotNull()).select("user_id", "bucket", "local", "keyword").distinct()
    keyword_sets = (
        local_keywords.join(numbered.select("user_id", "bucket", "local", "session"), ["user_id", "bucket", "local"])
        .groupBy("user_id", "session")
        .agg(F.count_distinct("keyword").alias("distinct_keywords"))
    )
    return sessions.join(keyword_sets, ["user_id", "session"], "left").select(
        "user_id", "session", "session_start", "session_end", "searches",
        F.coalesce(F.col("distinct_keywords"), F.lit(0)).alias("distinct_keywords"), "duration_seconds",
    )
