"""Reading the search log: one Parquet file or folder per day, named ``yyyyMMdd``.

A raw search frame has the columns ``event_id, source_day, event_time, user_id,
keyword, platform, network_type``.  ``source_day`` is the day of the log entry;
its first six characters are the month (``period``) that a search counts in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEARCH_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("network_type", T.StringType()),
])

SEARCH_COLUMNS = (
    "event_id", "source_day", "event_time", "user_id", "keyword", "platform", "network_type",
)

DAY_ENTRY_GLOB = "[0-9][0-9][0-9][0-9][0-9][0-9][0-9][0-9]*"
DAY_ENTRY_PATTERN = r"/([0-9]{8})(\.parquet)?(/[^/]*)?$"


def period_of(source_day: Column) -> Column:
    """Month ``yyyyMM`` of a search: the first six characters of its file day."""
    return F.substring(source_day, 1, 6)


def source_day_date(source_day: Column) -> Column:
    """Date named by ``source_day``; null when it is not a valid ``yyyyMMdd`` date."""
    return F.try_to_date(F.when(source_day.rlike(r"^[0-9]{8}$"), source_day), "yyyyMMdd")


def read_search_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw search frame from the daily entries under ``root``.

    Each entry is a file or a folder named ``yyyyMMdd`` (optionally ``.parquet``);
    other entries, and names that are no date, are ignored.  The day comes from each row's own path, never from
    listing order, and columns are matched by name against a declared schema.
    """
    base = root.rstrip("/")
    raw = (
        spark.read.schema(SEARCH_SCHEMA)
        .option("recursiveFileLookup", "false")
        .parquet(f"{base}/{DAY_ENTRY_GLOB}")
        .withColumn("source_day", F.regexp_extract(F.col("_metadata.file_path"), DAY_ENTRY_PATTERN, 1))
    )
    return raw.where(source_day_date(F.col("source_day")).isNotNull()).select(*SEARCH_COLUMNS)


def with_period(search: DataFrame) -> DataFrame:
    return search.withColumn("period", period_of(F.col("source_day")))


def in_periods(search: DataFrame, periods) -> DataFrame:
    """Searches whose file day falls in one of the given months.

    Besides the exact month test, a plain range on ``source_day`` is added so the
    Parquet scan can skip row groups and files of other months by their
    statistics (and a table partitioned by day or month prunes directly).
    """
    months = sorted(set(periods))
    day = F.col("source_day")
    return search.where(
        (day >= F.lit(f"{months[0]}00")) & (day <= F.lit(f"{months[-1]}99")) & period_of(day).isin(months)
    )
