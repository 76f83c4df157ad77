"""Exact deduplication of texts, with very frequent texts settled before any shuffle.

Texts are equal when they are identical after deleting blanks, tabs and line breaks.
A Misra-Gries style frequency sketch names the texts that may hold a large share of all
rows.  Their true counts and the row that stays are computed exactly and broadcast, so
their copies are settled where they are read.  All other texts meet in an ordinary
shuffle, in which no group can be large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telesight.session import cut_lineage

BLANKS = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
#: Texts the sketch keeps counters for.  A text with more than a few times 1/TRACKED of
#: all rows is certain to be among the frequent ones.
TRACKED = 8192
#: Most texts that are broadcast, at about 100 bytes each.
FREQUENT = 2048


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text without blanks; a null text counts as empty."""
    bare = reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit("")), BLANKS, F.coalesce(text, F.lit("")))
    return F.sha2(bare, 256)


def _best() -> Column:
    """Of equal texts: the longest original, then the smallest id; null ids last."""
    return F.struct(F.col("n_points"), (-F.col("doc_id")).alias("minus_id"))


def frequent_winners(prints: DataFrame) -> DataFrame:
    """Exact count and winner of each text that the sketch reports as frequent
    (``text_sha256, best, group_size``), at most ``FREQUENT`` rows."""
    top = prints.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {TRACKED})").alias("top"))
    frequent = top.select(F.explode("top").alias("t")).where("t.count > 1").select(
        F.col("t.item").alias("text_sha256")
    )
    return (
        prints.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max(_best()).alias("best"), F.count(F.lit(1)).alias("group_size"))
    )


def _prints(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_points"),
        text_digest(F.col("text")).alias("text_sha256"),
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, keep_id, group_size,
    kept, text_sha256``.

    ``keep_id`` is the id of the row that stays for this text.  Null texts count as
    empty and are copies of each other.  A row with a null id stays only when no equal
    text has an id.  A document listed twice (same id and text) says ``kept`` on both
    rows; ``drop_copies`` returns it once.  No rows give no rows; other columns are ignored.
    """
    prints = cut_lineage(_prints(docs), "fingerprints")
    frequent = frequent_winners(prints)
    split = prints.join(F.broadcast(frequent), "text_sha256", "left")
    settled = split.where(F.col("group_size").isNotNull())
    same = Window.partitionBy("text_sha256")
    others = (
        split.where(F.col("group_size").isNull())
        .withColumn("best", F.max(_best()).over(same))
        .withColumn("group_size", F.count(F.lit(1)).over(same))
    )
    keep_id = -F.col("best.minus_id")
    return settled.unionByName(others).select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their columns.

    Copies of frequent texts go before the shuffle; the texts of all others are shuffled once.
    """
    winners = frequent_winners(cut_lineage(_prints(docs), "fingerprints"))
    rows = docs.withColumn("_sha", text_digest(F.col("text"))).withColumn(
        "_rank", F.struct(F.length(F.coalesce("text", F.lit(""))).alias("n_points"), (-F.col("doc_id").cast("long")).alias("minus_id"))
    )
    best = F.broadcast(winners.select(F.col("text_sha256").alias("_sha"), F.col("best").alias("_best")))
    left = rows.join(best, "_sha", "left").where(F.col("_best").isNull() | F.col("_best").eqNullSafe(F.col("_rank")))
    packed = left.groupBy("_sha").agg(F.max_by(F.struct(*[docs[c] for c in docs.columns]), "_rank").alias("_row"))
    return packed.select("_row.*")
