"""Reading the viewing log: daily line-delimited JSON files named ``yyyyMMdd.json``.

A raw viewing frame has the columns ``_id, _index, _source, source_file``, where
``_source`` is the record payload (``Contract, Mac, AppName, TotalDuration``) and
``source_file`` the name of the daily file.  The day of a record comes only from
``source_file``.  The same shape is produced by :func:`read_viewing_files` (JSON
files, file name taken from the scan metadata) and by a stored table.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight import vocab
from telesight.sources.files import existing_paths

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("Contract", T.StringType()),
    T.StructField("Mac", T.StringType()),
    T.StructField("AppName", T.StringType()),
    T.StructField("TotalDuration", T.LongType()),
])

# Declared schema of one JSON line; fields are matched by name, so a day that adds
# or lacks a payload field still aligns, and unknown fields are ignored.
RAW_VIEWING_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("_index", T.StringType()),
    T.StructField("_source", PAYLOAD_SCHEMA),
])

DAY_FILE_PATTERN = r"^([0-9]{8})\.json$"
DAY_FILE_GLOB = "[0-9][0-9][0-9][0-9][0-9][0-9][0-9][0-9].json"


def parse_day(text: str) -> date:
    """A ``yyyyMMdd`` day argument as a date, with a clear error otherwise."""
    try:
        return datetime.strptime(text, "%Y%m%d").date()
    except ValueError as exc:
        raise ValueError(f"day must be yyyyMMdd, got {text!r}") from exc


def day_range(start: str, end: str) -> list[str]:
    """Every day from ``start`` to ``end`` inclusive, as ``yyyyMMdd`` strings."""
    first, last = parse_day(start), parse_day(end)
    if first > last:
        raise ValueError(f"first day {start} is after last day {end}")
    return [
        (first + timedelta(days=i)).strftime("%Y%m%d")
        for i in range((last - first).days + 1)
    ]


def day_file_names(start: str, end: str) -> list[str]:
    """Daily file names ``yyyyMMdd.json`` of an inclusive range."""
    return [f"{day}.json" for day in day_range(start, end)]


def file_day(source_file: Column) -> Column:
    """Date named by a ``yyyyMMdd.json`` file name; null when it is not such a date."""
    return F.try_to_date(F.regexp_extract(source_file, DAY_FILE_PATTERN, 1), "yyyyMMdd")


def read_viewing_files(
    spark: SparkSession,
    root: str,
    start: str | None = None,
    end: str | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Raw viewing frame from the daily JSON files under ``root``.

    With ``start`` and ``end`` only the files of that inclusive range are listed
    and read; a missing day fails unless ``skip_missing``.  Without a range, every
    entry named ``yyyyMMdd.json`` is read and other entries are ignored.  Lines
    that cannot be parsed are kept with a null payload.
    """
    reader = spark.read.schema(RAW_VIEWING_SCHEMA).option("mode", "PERMISSIVE")
    base = root.rstrip("/")
    if start is None and end is None:
        raw = reader.option("pathGlobFilter", DAY_FILE_GLOB).json(base)
    else:
        paths = [f"{base}/{name}" for name in day_file_names(start or end, end or start)]
        if skip_missing:
            paths = existing_paths(spark, paths)
            if not paths:
                empty = T.StructType([*RAW_VIEWING_SCHEMA.fields, T.StructField("source_file", T.StringType())])
                return spark.createDataFrame([], empty)
        raw = reader.json(paths)
    return raw.withColumn("source_file", F.col("_metadata.file_name"))


def in_day_range(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of a raw viewing frame whose file lies in the inclusive day range.

    The filter is an ``IN`` list on ``source_file``, which reaches the Parquet
    scan of a stored table as a pushed filter.
    """
    return raw.where(F.col("source_file").isin(day_file_names(start, end)))


def flatten(raw: DataFrame) -> DataFrame:
    """Payload fields lifted to columns, with the file's day as ``event_date``."""
    return raw.select(
        F.col("_id"),
        F.col("_source.Contract").alias("contract"),
        F.col("_source.Mac").alias("mac"),
        F.col("_source.AppName").alias("app_name"),
        F.col("_source.TotalDuration").alias("total_duration"),
        file_day(F.col("source_file")).alias("event_date"),
        F.col("source_file"),
    )


def default_range() -> tuple[str, str]:
    return vocab.DEFAULT_VIEWING_START, vocab.DEFAULT_VIEWING_END
