"""Joins whose frequent keys are spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_join(
    rows: DataFrame, table: DataFrame, keys: list[str], sizes: DataFrame, by: Column, how: str = "inner"
) -> DataFrame:
    """``rows`` joined to ``table`` on ``keys``, with the column ``_part`` added.

    ``sizes`` has one row per key and ``n``, the number of ``rows`` with that key.  A key that
    holds more than a quarter of what a task reads on average is cut into parts: its rows go to
    the parts by the hash of ``by``, and its rows in ``table`` are repeated for each part.  Fewer than
    four keys for each shuffle partition can be that frequent, so their list is broadcast.
    Null keys match nothing.
    """
    tasks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, rows.count() // tasks)
    frequent = F.broadcast(sizes.where(F.col("n") > share).select(*keys, F.ceil(F.col("n") / share).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    cut = rows.withColumn("_part", F.xxhash64(by)).join(frequent, keys, "left")
    cut = cut.withColumn("_part", F.pmod("_part", parts)).drop("_parts")
    repeated = table.join(frequent, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return cut.join(repeated.drop("_parts"), [*keys, "_part"], how)
