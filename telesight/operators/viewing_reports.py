"""Summary reports over the viewing profile.

Each report aggregates the profile to a handful of rows (two activity levels,
six categories, at most 32 taste strings), so the final share and rank windows
run over those few rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight import vocab
from telesight.session import cut_lineage


def _share_of_all(count_col: str) -> F.Column:
    return F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


def contract_count(profile: DataFrame) -> DataFrame:
    """Contracts analysed, and whether the null-contract row exists."""
    return profile.agg(
        F.count("contract").alias("contracts"),
        F.count_if(F.col("contract").isNull()).alias("null_contract_rows"),
    )


def activity_share(profile: DataFrame) -> DataFrame:
    """Count and percentage of contracts per activity level (null level left out)."""
    counts = (
        profile.where(F.col("active").isNotNull())
        .groupBy("active")
        .agg(F.count(F.lit(1)).alias("contracts"))
    )
    return counts.select("active", "contracts", _share_of_all("contracts").alias("share_pct"))


def category_consumption(profile: DataFrame) -> DataFrame:
    """Total viewing time per category over all contracts, ranked; all six categories."""
    cats = list(vocab.ALL_CATEGORIES)
    one_row = profile.agg(
        *[F.sum(c).cast("bigint").alias(f"t_{c}") for c in cats],
        *[F.count(c).alias(f"n_{c}") for c in cats],
    )
    stacked = one_row.select(
        F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("category"),
                F.col(f"t_{c}").alias("total_duration"),
                F.col(f"n_{c}").alias("contracts"),
            )
            for c in cats
        ])).alias("row")
    ).select("row.*")
    order = Window.orderBy(F.col("total_duration").desc_nulls_last(), F.col("category").asc())
    return stacked.select(
        "category", "total_duration", "contracts", F.row_number().over(order).alias("rank")
    )


def favourite_distribution(profile: DataFrame) -> DataFrame:
    """Contracts per favourite category label, null being one value."""
    counts = profile.groupBy("most_watch").agg(F.count(F.lit(1)).alias("contracts"))
    return counts.select("most_watch", "contracts", _share_of_all("contracts").alias("share_pct"))


def taste_distribution(profile: DataFrame) -> DataFrame:
    """Contracts per taste string, with the number of categories it names."""
    counts = profile.groupBy("taste").agg(F.count(F.lit(1)).alias("contracts"))
    categories = F.when(F.col("taste") == "", F.lit(0)).otherwise(F.size(F.split("taste", "-")))
    return counts.select("taste", "contracts", categories.cast("int").alias("categories"))


def monthly_activity_shift(monthly_profile: DataFrame) -> DataFrame:
    """Per contract and pair of consecutive months present in the log (in month order)
    where the contract has a profile in both: activity level and favourite category
    on each side, and whether each changed.

    Months are numbered once (one row per month, a bounded broadcast); the window
    per contract holds at most one row per month.  The monthly profile is stored
    once in the checkpoint folder so that numbering the months does not compute
    it a second time.
    """
    monthly_profile = cut_lineage(monthly_profile)
    rows = monthly_profile.where(F.col("contract").isNotNull())
    months = monthly_profile.select("month").distinct()
    numbered = months.select("month", F.row_number().over(Window.orderBy("month")).alias("idx"))
    indexed = rows.join(F.broadcast(numbered), "month")
    per_contract = Window.partitionBy("contract").orderBy("idx")
    paired = indexed.select(
        "contract",
        "idx",
        F.col("month").alias("month_from"),
        F.col("active").alias("active_from"),
        F.col("most_watch").alias("most_watch_from"),
        F.lead("idx").over(per_contract).alias("next_idx"),
        F.lead("month").over(per_contract).alias("month_to"),
        F.lead("active").over(per_contract).alias("active_to"),
        F.lead("most_watch").over(per_contract).alias("most_watch_to"),
    ).where(F.col("next_idx") == F.col("idx") + 1)
    return paired.select(
        "contract", "month_from", "month_to", "active_from", "active_to",
        (~F.col("active_from").eqNullSafe(F.col("active_to"))).alias("activity_changed"),
        "most_watch_from", "most_watch_to",
        (~F.col("most_watch_from").eqNullSafe(F.col("most_watch_to"))).alias("favourite_changed"),
    )
