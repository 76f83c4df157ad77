"""Stored tables and CSV hand-offs.

Tables of a data root are Parquet datasets named ``<root>/<name>.parquet``.  CSV
is read and written with options that make a round trip exact: padded text, the
empty string, null, quotes, commas, newlines and leading zeros survive.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight.sources.files import list_names

# Text written for a null, distinct from the empty string.
CSV_NULL = "\\N"

CSV_COMMON_OPTIONS = {"header": "true", "escape": '"', "nullValue": CSV_NULL}
CSV_WRITE_OPTIONS = {
    **CSV_COMMON_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_COMMON_OPTIONS, "multiLine": "true"}

TOP_KEYWORD_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("most_search", T.StringType()),
])
ENRICHED_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("most_search", T.StringType()),
    T.StructField("genre", T.StringType()),
])


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` of a data root."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _strings(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def escaped(df: DataFrame) -> DataFrame:
    """Text that starts with a backslash gets another, so it is never taken for a null."""
    slash = F.lit("\\")
    return df.withColumns({c: F.when(F.col(c).startswith(slash), F.concat(slash, F.col(c))).otherwise(F.col(c)) for c in _strings(df)})


def unescaped(df: DataFrame) -> DataFrame:
    """Undo :func:`escaped`."""
    return df.withColumns({
        c: F.when(F.col(c).startswith(F.lit("\\\\")), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(c)) for c in _strings(df)
    })


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header, read back exactly as written by :func:`write_csv`."""
    return unescaped(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path))


def read_period_csv(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """CSV tables stored one per month as ``<root>/period=yyyyMM/``, tagged with ``period``.

    The month comes from each row's own folder name, so listing order never matters,
    and entries that are not such folders are ignored.
    """
    stored = (
        spark.read.options(**CSV_READ_OPTIONS).schema(schema)
        .csv(f"{root.rstrip('/')}/period=[0-9][0-9][0-9][0-9][0-9][0-9]")
        .withColumn("period", F.regexp_extract(F.col("_metadata.file_path"), r"/period=([0-9]{6})/", 1))
    )
    return unescaped(stored)


def read_month_files(spark: SparkSession, folder: str, columns: dict[str, str]) -> DataFrame:
    """Finished monthly tables named ``yyyyMM.csv`` in ``folder`` as one table with ``period``.

    ``columns`` maps headers to column names.  Each file is matched by its own headers, so
    their order may differ; a header missing from a file gives nulls.  Entries with other names are ignored.  Values
    are text and stay as written by :func:`telesight.sources.sinks.write_csv`.
    """
    months = []
    for name in list_names(spark, folder):  # one entry a month
        if re.fullmatch(r"[0-9]{6}\.csv", name):
            month = spark.read.options(**CSV_READ_OPTIONS).csv(f"{folder.rstrip('/')}/{name}")
            known = [F.col(f"`{header}`").alias(column) for header, column in columns.items() if header in month.columns]
            months.append(month.select(F.lit(name[:6]).alias("period"), *known))
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in ("period", *columns.values())))
    return unescaped(union_by_name([empty, *months]))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Append loaded tables by column name, keeping duplicates.

    A column missing from some of them is null there, so days whose schema
    drifted still line up.  Reading many days as one multi-path scan is
    preferable; this is for tables that were loaded separately.
    """
    if not frames:
        raise ValueError("no tables to append")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
