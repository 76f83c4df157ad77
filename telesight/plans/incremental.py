"""Keeping the viewing profile current as daily files arrive, day by day.

State is a Parquet table of per-contract, per-day category totals partitioned
by ``event_date``.  Processing a batch of days overwrites exactly those day
partitions (dynamic partition overwrite), so a day submitted again replaces its
earlier totals instead of adding to them.  A second table, written after the
state of a batch, records the days processed and whether they had any records;
after a stop, the next run reads that record and processes only the days still
missing.  Totals of a day that was sent again without records no longer count.  The published
profile is recomputed from the state of the range.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from telesight import vocab
from telesight.operators import viewing as V
from telesight.sources import sinks
from telesight.sources.files import list_names, path_exists
from telesight.sources.viewing import day_range, flatten


_RAW_SCHEMA = (
    "_id string, _index string, "
    "_source struct<Contract: string, Mac: string, AppName: string, TotalDuration: bigint>, source_file string"
)


class IncrementalProfile:
    """Per-day state and the published profile of one day range under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start: str = vocab.DEFAULT_VIEWING_START,
        end: str = vocab.DEFAULT_VIEWING_END,
        threshold: int = vocab.ACTIVE_DAYS_THRESHOLD,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.days = day_range(start, end)
        self.threshold = threshold

    @property
    def state_path(self) -> str:
        return f"{self.root}/daily_state"

    @property
    def profile_path(self) -> str:
        return f"{self.root}/profile"

    @property
    def processed_path(self) -> str:
        return f"{self.root}/processed_days"

    def processed_days(self) -> list[str]:
        """Days recorded as processed (written after their state), as ``yyyyMMdd``."""
        prefix = "day="
        done = [n[len(prefix):] for n in list_names(self.spark, self.processed_path) if n.startswith(prefix)]
        return sorted(d for d in done if d in self.days)

    def pending_days(self) -> list[str]:
        done = set(self.processed_days())
        return [d for d in self.days if d not in done]

    def process(self, raw: DataFrame, days: Iterable[str]) -> list[str]:
        """Compute and store the per-day state of ``days`` (inside the range) from ``raw``."""
        wanted = sorted(set(days) & set(self.days))
        if not wanted:
            return []
        records = V.categorized(flatten(raw.where(F.col("source_file").isin([f"{d}.json" for d in wanted]))))
        daily = V.daily_totals(records).drop("records")
        seen = Observation()
        found = F.collect_set(F.date_format("event_date", "yyyyMMdd")).alias("days")
        sinks.write_parquet_partitions(daily.observe(seen, found), self.state_path, "event_date")
        filled = set(seen.get["days"] or [])
        marks = self.spark.createDataFrame([(d, d in filled) for d in wanted], "day string, has_records boolean").withColumn(
            "processed_at", F.current_timestamp()
        )
        sinks.write_parquet_partitions(marks, self.processed_path, "day")
        return wanted

    def resume(self, raw: DataFrame, batch_size: int = 7) -> list[list[str]]:
        """Process the days not yet recorded, ``batch_size`` days per job."""
        pending = self.pending_days()
        batches = [pending[i:i + batch_size] for i in range(0, len(pending), batch_size)]
        for batch in batches:
            self.process(raw, batch)
        return batches

    def state(self) -> DataFrame:
        if not path_exists(self.spark, self.state_path):
            return V.daily_totals(V.categorized(flatten(self.spark.createDataFrame([], _RAW_SCHEMA)))).drop("records")
        state = self.spark.read.parquet(self.state_path)
        empty = set()
        if path_exists(self.spark, self.processed_path):
            marks = self.spark.read.schema("day string, has_records boolean").parquet(self.processed_path)
            empty = {r["day"] for r in marks.where("not has_records").collect()}
        in_range = [f"{d[:4]}-{d[4:6]}-{d[6:]}" for d in self.days if d not in empty]
        return state.where(F.col("event_date").cast("string").isin(in_range))

    def publish(self) -> DataFrame:
        """Recompute the profile from the state of the range and store it."""
        profile = V.profile_from_daily(self.state(), threshold=self.threshold)
        profile.write.mode("overwrite").parquet(self.profile_path)
        return self.spark.read.parquet(self.profile_path)

    def published(self) -> DataFrame | None:
        return self.spark.read.parquet(self.profile_path) if path_exists(self.spark, self.profile_path) else None
