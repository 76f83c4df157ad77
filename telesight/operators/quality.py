"""Ingestion, de-duplication and data-quality checks of the raw logs, and skew reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.functions.categories import is_known_code
from telesight.sources import viewing as viewing_source
from telesight.sources.search import SEARCH_COLUMNS, period_of, source_day_date

INGESTED_VIEWING_COLUMNS = ("doc_id", "contract", "mac", "app_name", "total_duration", "event_date")
INGESTED_SEARCH_COLUMNS = (
    "event_id", "period", "file_date", "event_time", "user_id", "keyword", "platform", "network_type",
)

# Characters that count as white space when a keyword is checked for being blank.
BLANK_PATTERN = r"^[\t\n\x{0B}\f\r\p{Z}]*$"


# ------------------------------------------------------------------ viewing


def viewing_log_ingest(raw: DataFrame) -> DataFrame:
    """Typed, flattened viewing records; every record kept, payload null where unparsed."""
    flat = viewing_source.flatten(raw)
    return flat.select(F.col("_id").alias("doc_id"), *INGESTED_VIEWING_COLUMNS[1:])


def viewing_log_dedup(raw: DataFrame) -> DataFrame:
    """One row per document id; copies of a document are identical rows."""
    flat = viewing_source.flatten(raw.dropDuplicates(["_id"]))
    return flat.select("_id", "contract", "mac", "app_name", "total_duration", "event_date")


def viewing_reason(raw: DataFrame) -> Column:
    """First failing check of a raw viewing record, or ``clean``."""
    app = F.col("_source.AppName")
    duration = F.col("_source.TotalDuration")
    return (
        F.when(F.col("_source").isNull(), F.lit("unparsed"))
        .when(viewing_source.file_day(F.col("source_file")).isNull(), F.lit("bad_file"))
        .when(F.col("_source.Contract").isNull(), F.lit("null_contract"))
        .when(~is_known_code(app), F.lit("unknown_app"))
        .when(duration.isNull(), F.lit("null_duration"))
        .when(duration < 0, F.lit("negative_duration"))
        .otherwise(F.lit("clean"))
    )


def checked_viewing(raw: DataFrame) -> DataFrame:
    """Raw viewing records with their ``reason``."""
    return raw.withColumn("reason", viewing_reason(raw))


def quarantined_viewing(raw: DataFrame) -> DataFrame:
    """Records failing a check, with the reason."""
    return checked_viewing(raw).where(F.col("reason") != "clean")


def clean_viewing(raw: DataFrame) -> DataFrame:
    """Records passing every check, unchanged."""
    return checked_viewing(raw).where(F.col("reason") == "clean").drop("reason")


def _record_reason() -> Column:
    """First failing check that depends on the record alone (the file name aside)."""
    app = F.col("_source.AppName")
    duration = F.col("_source.TotalDuration")
    return (
        F.when(F.col("_source").isNull(), F.lit("unparsed"))
        .when(F.col("_source.Contract").isNull(), F.lit("null_contract"))
        .when(~is_known_code(app), F.lit("unknown_app"))
        .when(duration.isNull(), F.lit("null_duration"))
        .when(duration < 0, F.lit("negative_duration"))
        .otherwise(F.lit("clean"))
    )


def viewing_log_validation(raw: DataFrame) -> DataFrame:
    """Records per file and reason (``clean`` included).

    Records are counted per file and record-level reason first; the file-name
    check then runs once per (file, reason) row, and a bad file name outranks
    every reason but ``unparsed``.
    """
    per_file = raw.groupBy("source_file", _record_reason().alias("record_reason")).agg(
        F.count(F.lit(1)).alias("records")
    )
    bad_file = viewing_source.file_day(F.col("source_file")).isNull()
    reason = F.when((F.col("record_reason") != "unparsed") & bad_file, F.lit("bad_file")).otherwise(
        F.col("record_reason")
    )
    return (
        per_file.groupBy("source_file", reason.alias("reason"))
        .agg(F.sum("records").cast("bigint").alias("records"))
    )


# ------------------------------------------------------------------ search


def search_log_ingest(search: DataFrame) -> DataFrame:
    """Search events with ``period`` and the date named by the file day; values unchanged."""
    return search.select(
        "event_id",
        period_of(F.col("source_day")).alias("period"),
        source_day_date(F.col("source_day")).alias("file_date"),
        "event_time", "user_id", "keyword", "platform", "network_type",
    )


def search_log_dedup(search: DataFrame) -> DataFrame:
    """One row per event id; copies of an event are identical rows."""
    return search.dropDuplicates(["event_id"]).select(*SEARCH_COLUMNS)


SEARCH_PROBLEMS = ("null_user", "null_keyword", "blank_keyword", "null_time", "late", "early")


def search_log_validation(search: DataFrame) -> DataFrame:
    """Events per file day and problem; each problem is checked independently.

    ``duplicate`` counts, for an event id with n rows in a file day, n - 1.  One
    pass: rows are counted per file day and event id with a sum per problem,
    then per file day, and the sums are unpivoted into rows.
    """
    day = source_day_date(F.col("source_day"))
    event_day = F.to_date("event_time")
    checks = {
        "null_user": F.col("user_id").isNull(),
        "null_keyword": F.col("keyword").isNull(),
        "blank_keyword": F.col("keyword").isNotNull() & F.col("keyword").rlike(BLANK_PATTERN),
        "null_time": F.col("event_time").isNull(),
        "late": event_day < day,
        "early": event_day > day,
    }
    per_event = search.groupBy("source_day", "event_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()],
    )
    per_day = per_event.groupBy("source_day").agg(
        *[F.sum(name).alias(name) for name in SEARCH_PROBLEMS],
        F.sum(F.col("n") - 1).alias("duplicate"),
    )
    problems = (*SEARCH_PROBLEMS, "duplicate")
    stacked = per_day.select(
        "source_day",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("problem"), F.col(name).cast("bigint").alias("events")) for name in problems
        ])).alias("p"),
    ).select("source_day", "p.problem", "p.events")
    return stacked.where(F.col("events") > 0)


def late_search_events(search: DataFrame) -> DataFrame:
    """Per file day: events, late events, largest lateness in days, and late events of an earlier month."""
    day = source_day_date(F.col("source_day"))
    event_day = F.to_date("event_time")
    late = F.coalesce(event_day < day, F.lit(False))
    return (
        search.select(
            "source_day",
            late.alias("late"),
            F.when(late, F.datediff(day, event_day)).alias("late_days"),
            (late & (F.date_format("event_time", "yyyyMM") != period_of(F.col("source_day")))).alias("cross"),
        )
        .groupBy("source_day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if("late").alias("late_events"),
            F.max("late_days").cast("int").alias("max_late_days"),
            F.count_if("cross").alias("cross_month"),
        )
    )


# ------------------------------------------------------------------ skew


def hot_keys(df: DataFrame, key: Column, table_name: str, threshold_pct: float) -> DataFrame:
    """Key values holding at least ``threshold_pct`` percent of the rows of ``df``.

    Counting per key combines map-side; the table total is a scalar subquery,
    computed once and compared as a constant, so no join or global window is
    needed.
    """
    counts = df.groupBy(key.cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows") * 100.0 >= F.lit(threshold_pct) * total).select(
        F.lit(table_name).alias("table_name"),
        "key_value",
        "rows",
        (F.lit(100.0) * F.col("rows") / total).alias("share_pct"),
    )


def hot_key_report(viewing_raw: DataFrame, search: DataFrame, threshold_pct: float = 1.0) -> DataFrame:
    """Contracts and search accounts holding at least ``threshold_pct`` percent of their log."""
    return hot_keys(viewing_raw, F.col("_source.Contract"), "viewing_log", threshold_pct).unionByName(
        hot_keys(search, F.col("user_id"), "search_log", threshold_pct)
    )
