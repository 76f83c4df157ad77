"""Structured Streaming jobs over the viewing and search logs.

Each job reads a folder of log files as a stream, keeps its running aggregates
in Spark's checkpointed state store, and emits every micro-batch's updated keys
(output mode ``update``) into a :class:`KeyedTable` with ``foreachBatch``.  The
rows hold totals, not changes, so a batch replayed after a failure replaces its
own rows: progress, state and output survive a stop and restart without losing
or double counting a row.  Jobs run with ``availableNow`` by default and stop when every file
present has been consumed; pass another trigger for a long-running stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight import vocab
from telesight.operators import viewing as V
from telesight.operators.search import top_from_counts
from telesight.sources import viewing as viewing_source
from telesight.sources.keyed import KeyedTable
from telesight.sources.search import SEARCH_SCHEMA, period_of, source_day_date

RAW_VIEWING_TABLE_SCHEMA = T.StructType([*viewing_source.RAW_VIEWING_SCHEMA.fields, T.StructField("source_file", T.StringType())])
SEARCH_TABLE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("source_day", T.StringType()),
    *[f for f in SEARCH_SCHEMA.fields if f.name != "event_id"],
])


@dataclass
class StreamPaths:
    """Where a stream keeps its progress and results."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"


def viewing_stream(
    spark: SparkSession,
    source: str,
    file_format: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw viewing records as a stream: a folder of stored viewing tables (Parquet with
    ``source_file``) or of daily JSON files (file name taken from each file)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_format == "json":
        reader = reader.schema(viewing_source.RAW_VIEWING_SCHEMA).option("pathGlobFilter", glob or viewing_source.DAY_FILE_GLOB)
        return reader.json(source).withColumn("source_file", F.col("_metadata.file_name"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.schema(RAW_VIEWING_TABLE_SCHEMA).parquet(source)


def search_stream(
    spark: SparkSession,
    source: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw search events (stored tables with ``source_day``) as a stream."""
    reader = spark.readStream.schema(SEARCH_TABLE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


@dataclass(frozen=True)
class Summary:
    """A second table that a stream keeps: ``derive`` makes its rows from all totals of their ``keys``."""

    name: str
    keys: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]


def run_keyed_stream(
    totals: DataFrame,
    keys: Sequence[str],
    paths: StreamPaths,
    name: str,
    trigger: dict | None = None,
    summary: Summary | None = None,
) -> KeyedTable:
    """Run a streaming aggregation into a table by key.  Returns that table, or the one of
    ``summary``, whose rows are derived again for the keys of each batch."""
    spark = totals.sparkSession
    table = KeyedTable(spark, paths.table(name), totals.schema, keys, summary and summary.keys)
    result = table
    if summary:
        schema = summary.derive(spark.createDataFrame([], totals.schema)).schema
        result = KeyedTable(spark, paths.table(summary.name), schema, summary.keys)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # else each use would repeat the stateful stage
        try:
            table.upsert(batch)
            if summary:
                result.upsert(summary.derive(table.read_like(batch)))
        finally:
            batch.unpersist()

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    writer.start().awaitTermination()
    return result


# ------------------------------------------------------------------ viewing


def viewing_profile_stream(
    raw_stream: DataFrame,
    paths: StreamPaths,
    start: str = vocab.DEFAULT_VIEWING_START,
    end: str = vocab.DEFAULT_VIEWING_END,
    trigger: dict | None = None,
) -> KeyedTable:
    """Viewing profile over a day range kept current as files arrive.

    State: per contract and day, the six category sums.  After each batch the
    profile rows of the contracts touched by it are recomputed from that state
    and upserted into the ``profile`` table.
    """
    records = V.categorized(viewing_source.flatten(viewing_source.in_day_range(raw_stream, start, end)))
    daily = V.daily_totals(records).drop("records")
    summary = Summary("profile", ["contract"], V.profile_from_daily)
    return run_keyed_stream(daily, ["contract", "event_date"], paths, "daily", trigger, summary)


def daily_active_contracts_stream(raw_stream: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> KeyedTable:
    """Exact distinct contracts and records per file day, kept current."""
    flat = viewing_source.flatten(raw_stream)
    per_pair = flat.groupBy("event_date", "contract").agg(F.count(F.lit(1)).alias("records"))

    def days(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("event_date").agg(
            F.count("contract").alias("contracts"), F.sum("records").cast("bigint").alias("records")
        )

    return run_keyed_stream(per_pair, ["event_date", "contract"], paths, "pairs", trigger, Summary("days", ["event_date"], days))


def viewing_totals_stream(raw_stream: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> KeyedTable:
    """Records, viewing time and first/last file day per contract over every file."""
    flat = viewing_source.flatten(raw_stream)
    totals = flat.groupBy("contract").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("total_duration").alias("total_duration"),
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
    )
    return run_keyed_stream(totals, ["contract"], paths, "totals", trigger)


# ------------------------------------------------------------------ search


def top_keyword_stream(search: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> KeyedTable:
    """Monthly top keyword per user kept current; late events keep their file's month."""
    counts = (
        search.withColumn("period", period_of(F.col("source_day")))
        .groupBy("period", "user_id", "keyword")
        .agg(F.count(F.lit(1)).alias("searches"))
    )

    def top(counted: DataFrame) -> DataFrame:
        return top_from_counts(counted).select("period", "user_id", "most_search")

    return run_keyed_stream(
        counts, ["period", "user_id", "keyword"], paths, "counts", trigger, Summary("top", ["period", "user_id"], top)
    )


def keyword_counts_hourly_stream(search: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> KeyedTable:
    """Searches per keyword and hour of the event time, as stored.

    There is no watermark: client clocks may be wrong, and one event dated ahead would
    make a watermark drop all that follow.  The running counts stay in the state store,
    one for each hour and keyword; keep them in RocksDB on a cluster.
    """
    hourly = (
        search.where(F.col("event_time").isNotNull() & F.col("keyword").isNotNull())
        .groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"), "keyword")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    return run_keyed_stream(hourly, ["window_start", "keyword"], paths, "hourly", trigger)


def late_event_monitor_stream(search: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> KeyedTable:
    """Running counts of late search events per file day."""
    day = source_day_date(F.col("source_day"))
    event_day = F.to_date("event_time")
    late = F.coalesce(event_day < day, F.lit(False))
    flagged = search.select(
        "source_day",
        late.alias("late"),
        F.when(late, F.datediff(day, event_day)).alias("late_days"),
        (late & (F.date_format("event_time", "yyyyMM") != period_of(F.col("source_day")))).alias("cross"),
    )
    counts = flagged.groupBy("source_day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("late").alias("late_events"),
        F.max("late_days").cast("int").alias("max_late_days"),
        F.count_if("cross").alias("cross_month"),
    )
    return run_keyed_stream(counts, ["source_day"], paths, "late", trigger)


def search_dedup_stream(search: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> str:
    """Emit each event id once, whatever the distance to its copies.

    Seen ids live in the state store without a watermark (never evicted); the
    Parquet file sink is exactly-once, so the output never repeats an id.
    Returns the output folder.
    """
    out = paths.table("events")
    query = (
        search.dropDuplicates(["event_id"])
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return out
