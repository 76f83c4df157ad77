"""Viewing-log operators: categories, per-contract totals, active days and the profile.

The profile plan reads the range once and aggregates twice: first per contract
and day (one conditional sum per category, combined map-side, so even a contract
holding a large share of all rows reaches the shuffle as one row per day and
task), then per contract, where the number of rows is the number of active days.
No join and no pivot-value discovery job are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight import vocab
from telesight.functions.categories import (
    activity_level,
    category_of,
    is_known_code,
    most_watched,
    taste,
)
from telesight.sources import viewing as viewing_source


def categorized(flat: DataFrame) -> DataFrame:
    """Flattened viewing records with their content ``category``."""
    return flat.withColumn("category", category_of(F.col("app_name")))


def records_in_range(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Categorised records of the files of an inclusive day range, copies included.

    Inside a range every file name is a valid ``yyyyMMdd.json``, one per day, so
    ``day`` is the file name itself: distinct days are distinct names and no date
    is parsed per record.
    """
    in_range = viewing_source.in_day_range(raw, start, end)
    return categorized(in_range.select(
        F.col("_source.Contract").alias("contract"),
        F.col("_source.AppName").alias("app_name"),
        F.col("_source.TotalDuration").alias("total_duration"),
        F.col("source_file").alias("day"),
    ))


def all_records(raw: DataFrame) -> DataFrame:
    """Categorised records of every file, with ``event_date`` parsed per record."""
    return categorized(viewing_source.flatten(raw))


def file_records(raw: DataFrame) -> DataFrame:
    """Categorised records of every file keyed by ``source_file``, without parsing dates.

    Jobs over all files aggregate by file name first and turn names into dates
    only on the aggregated rows: a log has one name per day, so this replaces a
    parse per record by a parse per (file, key) row.
    """
    return categorized(raw.select(
        F.col("_source.Contract").alias("contract"),
        F.col("_source.AppName").alias("app_name"),
        F.col("_source.TotalDuration").alias("total_duration"),
        F.col("source_file"),
    ))


def daily_totals(records: DataFrame, keys: Sequence[str] = (), day_col: str = "event_date") -> DataFrame:
    """One row per ``keys``, contract and day: viewing time per category and record count.

    A category total is null when the contract had no record of it that day, or
    only records without a duration; 0 is a real total.
    """
    sums = [
        F.sum(F.when(F.col("category") == c, F.col("total_duration"))).alias(c)
        for c in vocab.ALL_CATEGORIES
    ]
    return records.groupBy(*keys, "contract", day_col).agg(*sums, F.count(F.lit(1)).alias("records"))


def profile_from_daily(
    daily: DataFrame,
    keys: Sequence[str] = (),
    threshold: int = vocab.ACTIVE_DAYS_THRESHOLD,
) -> DataFrame:
    """The viewing profile from per-day totals: one row per ``keys`` and contract.

    ``active`` is null for the null contract; favourite and taste ignore ``error``.
    """
    totals = daily.groupBy(*keys, "contract").agg(
        *[F.sum(c).alias(c) for c in vocab.ALL_CATEGORIES],
        F.count(F.lit(1)).alias("active_days"),
    )
    return totals.select(
        *keys,
        "contract",
        *[F.col(c).cast("bigint").alias(c) for c in vocab.PROFILE_CATEGORY_COLUMNS],
        F.when(F.col("contract").isNotNull(), activity_level(F.col("active_days"), threshold)).alias("active"),
        most_watched().alias("most_watch"),
        taste().alias("taste"),
    )


def viewing_profile(
    raw: DataFrame,
    start: str = vocab.DEFAULT_VIEWING_START,
    end: str = vocab.DEFAULT_VIEWING_END,
    threshold: int = vocab.ACTIVE_DAYS_THRESHOLD,
) -> DataFrame:
    """Per contract over a day range: time per category, activity, favourite and taste."""
    viewing_source.day_range(start, end)
    daily = daily_totals(records_in_range(raw, start, end), day_col="day")
    return profile_from_daily(daily, threshold=threshold)


def monthly_viewing_profile(raw: DataFrame, threshold: int = vocab.ACTIVE_DAYS_THRESHOLD) -> DataFrame:
    """The profile of every calendar month present, each month on its own days."""
    daily = daily_totals(file_records(raw), day_col="source_file")
    dated = daily.withColumn("event_date", viewing_source.file_day(F.col("source_file")))
    monthly = dated.where(F.col("event_date").isNotNull()).withColumn("month", F.date_format("event_date", "yyyyMM"))
    return profile_from_daily(monthly, keys=["month"], threshold=threshold)


def active_days(
    raw: DataFrame,
    start: str = vocab.DEFAULT_VIEWING_START,
    end: str = vocab.DEFAULT_VIEWING_END,
) -> DataFrame:
    """Exact number of distinct days with any record, per contract (null is one contract)."""
    return (
        records_in_range(raw, start, end)
        .groupBy("contract")
        .agg(F.count_distinct("day").alias("active_days"))
    )


def active_days_histogram(
    raw: DataFrame,
    start: str = vocab.DEFAULT_VIEWING_START,
    end: str = vocab.DEFAULT_VIEWING_END,
    threshold: int = vocab.ACTIVE_DAYS_THRESHOLD,
) -> DataFrame:
    """Contracts per number of active days, with the running total and activity level.

    The histogram has at most one row per day of the range, so the running total
    is a window over a few dozen rows.
    """
    hist = (
        active_days(raw, start, end)
        .where(F.col("contract").isNotNull())
        .groupBy("active_days")
        .agg(F.count(F.lit(1)).alias("contracts"))
    )
    running = F.sum("contracts").over(
        Window.orderBy("active_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return hist.select(
        "active_days",
        "contracts",
        running.cast("bigint").alias("cumulative_contracts"),
        activity_level(F.col("active_days"), threshold).alias("active"),
    )


def duration_by_category(
    raw: DataFrame,
    start: str = vocab.DEFAULT_VIEWING_START,
    end: str = vocab.DEFAULT_VIEWING_END,
) -> DataFrame:
    """Long form: viewing time and record count per contract and category."""
    return (
        records_in_range(raw, start, end)
        .groupBy("contract", "category")
        .agg(F.sum("total_duration").alias("total_duration"), F.count(F.lit(1)).alias("records"))
    )


def daily_category_totals(raw: DataFrame) -> DataFrame:
    """Per file day and category: records, distinct contracts and viewing time."""
    per_file = file_records(raw).groupBy("source_file", "category", "contract").agg(
        F.count(F.lit(1)).alias("records"), F.sum("total_duration").alias("total_duration")
    )
    return (
        per_file.withColumn("event_date", viewing_source.file_day(F.col("source_file")))
        .groupBy("event_date", "category")
        .agg(
            F.sum("records").cast("bigint").alias("records"),
            F.count_distinct("contract").alias("contracts"),
            F.sum("total_duration").cast("bigint").alias("total_duration"),
        )
        .select("event_date", "category", "records", "contracts", "total_duration")
    )


def daily_active_contracts(raw: DataFrame) -> DataFrame:
    """Exact distinct contracts and all records per file day."""
    return (
        contracts_per_file(raw)
        .withColumn("event_date", viewing_source.file_day(F.col("source_file")))
        .groupBy("event_date")
        .agg(F.count_distinct("contract").alias("contracts"), F.sum("records").cast("bigint").alias("records"))
    )


def contracts_per_file(raw: DataFrame) -> DataFrame:
    """Records per file name and contract (null payloads under the null contract)."""
    return raw.groupBy("source_file", F.col("_source.Contract").alias("contract")).agg(
        F.count(F.lit(1)).alias("records")
    )


def unknown_app_codes(raw: DataFrame) -> DataFrame:
    """Service codes outside the category vocabulary, with their volume."""
    flat = viewing_source.flatten(raw.where(F.col("_source").isNotNull()))
    return (
        flat.where(~is_known_code(F.col("app_name")))
        .groupBy("app_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("contract").alias("contracts"),
            F.sum("total_duration").alias("total_duration"),
        )
    )


def category_share_per_contract(profile: DataFrame) -> DataFrame:
    """Each contract's viewing time split into shares of the five categories."""
    five = ["tv", "movies", "sports", "kids", "entertainment"]
    total = F.when(
        F.coalesce(*[F.col(c) for c in five]).isNotNull(),
        sum(F.coalesce(F.col(c), F.lit(0)) for c in five),
    )
    with_total = profile.where(F.col("contract").isNotNull()).select(
        "contract", *five, total.cast("bigint").alias("total")
    )
    return with_total.select(
        "contract",
        "total",
        *[
            F.when(F.col("total") != 0, F.col(c) / F.col("total")).alias(f"{c}_share")
            for c in five
        ],
    )


def active_day_lists(raw: DataFrame, start: str, end: str) -> DataFrame:
    """``contract, days``: the distinct active days of each non-null contract, in order.

    A contract reaches the shuffle as a set of days, at most one for each day of the range.
    """
    records = viewing_source.in_day_range(raw, start, end).where(F.col("_source.Contract").isNotNull())
    files = records.groupBy(F.col("_source.Contract").alias("contract")).agg(F.collect_set("source_file").alias("files"))
    return files.select("contract", F.array_sort(F.transform("files", viewing_source.file_day)).alias("days"))


def viewing_lapses(
    raw: DataFrame,
    start: str = vocab.DEFAULT_VIEWING_START,
    end: str = vocab.DEFAULT_VIEWING_END,
) -> DataFrame:
    """Per non-null contract: active days, the last of them, the silence since then and the
    longest pause between two active days."""
    active = active_day_lists(raw, start, end)
    pauses = F.zip_with(
        F.slice("days", 2, F.size("days")), F.slice("days", F.lit(1), F.size("days") - 1), lambda day, before: F.datediff(day, before) - 1
    )
    last = F.element_at("days", -1)
    return active.select(
        "contract",
        F.size("days").cast("bigint").alias("active_days"),
        last.alias("last_day"),
        F.datediff(F.lit(viewing_source.parse_day(end)), last).alias("silent_days"),
        F.coalesce(F.array_max(pauses), F.lit(0)).alias("longest_pause"),
    )


def category_daily_trend(raw: DataFrame, days: int = 7) -> DataFrame:
    """Per category and day with any record: viewing time and contracts, with their averages
    over the rows of the last ``days`` calendar days.

    Each day has all six categories, so a day on which one was not watched counts as 0 and
    a day without a log not at all.  Windows hold one row per day.
    """
    totals = F.struct(F.coalesce("total_duration", F.lit(0)).alias("total_duration"), "contracts")
    by_day = daily_category_totals(raw).where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.map_from_entries(F.collect_list(F.struct("category", totals))).alias("found")
    )
    grid = by_day.select("event_date", "found", F.explode(F.array(*map(F.lit, vocab.ALL_CATEGORIES))).alias("category"))
    found = F.try_element_at("found", "category")
    full = grid.select("event_date", "category", *[
        F.coalesce(found[c], F.lit(0)).alias(c) for c in ("total_duration", "contracts")
    ])
    trailing = Window.partitionBy("category").orderBy(F.unix_date("event_date")).rangeBetween(1 - days, 0)
    return full.select(
        "event_date", "category", "total_duration", "contracts",
        F.avg("total_duration").over(trailing).alias("avg_duration_7d"),
        F.avg("contracts").over(trailing).alias("avg_contracts_7d"),
    )
