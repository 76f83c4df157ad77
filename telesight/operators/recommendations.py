"""What users search in common: title suggestions per user and pairs of related titles.

A title is the normal form of a keyword, so spellings that differ only in case, accents or
spacing are one title.  Suggestions come from a factorisation of the user-title table
(alternating least squares on implicit feedback); related titles from exact counts of users.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telesight.operators.keywords import tagged_keyword_users
from telesight.session import cut_lineage

RANK = 12
ROUNDS = 8
SEED = 7
#: Users or titles that are scored together.
BLOCK = 8192
#: Decimals of a score.  Smaller differences come from the order in which numbers were added.
DECIMALS = 4
#: Below every key of a title that a user does not have yet.
SEEN = -(2**62)


def user_titles(search: DataFrame) -> DataFrame:
    """``user_id, title, searches`` for non-null users and non-empty titles."""
    known = search.where(F.col("user_id").isNotNull())
    return tagged_keyword_users(known).groupBy("user_id", F.col("normal_form").alias("title")).agg(F.sum("n").alias("searches"))


def numbered(values: DataFrame, column: str, block: int = BLOCK) -> DataFrame:
    """The distinct values with a ``block`` of about that many, and a ``number`` from 0
    without gaps.  Both depend on the values alone."""
    distinct = cut_lineage(values.select(column).distinct(), "values")
    blocks = 1 + distinct.count() // block
    ranked = distinct.withColumn("block", F.pmod(F.xxhash64(column), F.lit(blocks))).withColumn(
        "place", F.row_number().over(Window.partitionBy("block").orderBy(column)) - 1
    )
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = ranked.groupBy("block").count().select("block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    return ranked.join(first, "block").select(column, "block", "place", (F.col("first") + F.col("place")).cast("int").alias("number"))


class TitleModel:
    """Factors of users (``user_id, block, place, features``) and titles (``title, ...``)."""

    def __init__(self, users: DataFrame, titles: DataFrame):
        self.users, self.titles = users, titles

    def save(self, path: str) -> None:
        """Store the factors under ``path``, a folder that does not hold a model yet."""
        self.users.write.parquet(f"{path}/users")
        self.titles.write.parquet(f"{path}/titles")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TitleModel:
        return cls(spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/titles"))


def fit_titles(counts: DataFrame, rank: int = RANK, rounds: int = ROUNDS, seed: int = SEED, blocks: int = 10) -> TitleModel:
    """Learn from ``user_titles`` rows.  Repeated searches count by their logarithm, so one
    busy account teaches little more than any other user.

    ``blocks`` is the number of parts that users and titles are dealt to while learning.
    """
    users, titles = (cut_lineage(numbered(counts, c), c) for c in ("user_id", "title"))
    ratings = counts.join(users.select("user_id", F.col("number").alias("user")), "user_id").join(
        titles.select("title", F.col("number").alias("item")), "title"
    ).select("user", "item", F.log1p("searches").cast("float").alias("rating"))
    dealt = cut_lineage(ratings.repartition(blocks, "user").sortWithinPartitions("user", "item"), "ratings")
    if dealt.isEmpty():  # nobody searched anything: nothing to learn or suggest
        return TitleModel(*[t.withColumn("features", F.array().cast("array<float>")) for t in (users, titles)])
    model = ALS(rank=rank, maxIter=rounds, seed=seed, implicitPrefs=True, alpha=20.0, regParam=0.05, userCol="user", itemCol="item",
                ratingCol="rating", numUserBlocks=blocks, numItemBlocks=blocks).fit(dealt)
    factors = [f.withColumnRenamed("id", "number") for f in (model.userFactors, model.itemFactors)]
    return TitleModel(*[cut_lineage(t.join(f, "number"), "factors") for t, f in zip((users, titles), factors)])


def _features(structs: pa.StructArray, column: str) -> np.ndarray:
    fields = dict(zip([f.name for f in structs.type], structs.flatten()))
    return fields[column].flatten().to_numpy().astype(np.float64).reshape(len(structs), -1)


def _best_titles(k: int):
    """The ``k`` best new titles of one block of titles for each user of one block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                users, titles, seen = (batch[c].slice(row, 1).flatten() for c in ("users", "titles", "seen"))
                liked, fits = _features(users, "features"), _features(titles, "features").T
                ids, names = (s.flatten()[s.type.get_field_index(c)] for s, c in ((users, "user_id"), (titles, "title")))
                seen_user, seen_title = (x.to_numpy() for x in seen.flatten()) if len(seen) else (np.zeros(0, int),) * 2
                most = min(k, len(titles))
                for lo in range(0, len(users), 512):
                    score = np.rint(liked[lo : lo + 512] @ fits * 10**DECIMALS).astype(np.int64)
                    here = (seen_user >= lo) & (seen_user < lo + 512)
                    # Titles are in order, so a key of score and place has no ties.
                    key = score * len(titles) - np.arange(len(titles))
                    key[seen_user[here] - lo, seen_title[here]] = SEEN
                    best = np.argpartition(-key, most - 1, axis=1)[:, :most]
                    user, place = np.repeat(np.arange(len(key)), most), best.ravel()
                    new = key[user, place] != SEEN
                    user, place = user[new], place[new]
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(user + lo)), names.take(pa.array(place)), pa.array(score[user, place] / 10**DECIMALS)],
                        ["user_id", "title", "score"],
                    )

    return run


def recommend_titles(model: TitleModel, counts: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, title, score``: each user's ``k`` best titles that are not theirs in ``counts``.

    Every user is compared with every title, a block of users with a block of titles at a
    time; only ``k`` titles a user leave each block.  Equal scores are ranked by title.
    """
    users = model.users.groupBy(F.col("block").alias("user_block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "user_id", "features"))).alias("users"))
    titles = model.titles.groupBy(F.col("block").alias("title_block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "title", "features"))).alias("titles"))
    seen = counts.join(model.users.select("user_id", F.col("block").alias("user_block"), F.col("place").alias("user")), "user_id").join(
        model.titles.select("title", F.col("block").alias("title_block"), F.col("place").alias("item")), "title"
    ).groupBy("user_block", "title_block").agg(F.collect_list(F.struct("user", "item")).alias("seen"))
    title_blocks = model.titles.agg(F.max("block")).first()[0]
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(title_blocks or 0).cast("long"))).alias("title_block")
    grid = users.select("*", blocks).join(titles, "title_block").join(seen, ["user_block", "title_block"], "left")
    grid = grid.select("users", "titles", F.coalesce("seen", F.array().cast("array<struct<user:int,item:int>>")).alias("seen"))
    found = grid.mapInArrow(_best_titles(k), "user_id string, title string, score double")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "title"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "title", "score")


def evaluate_titles(counts: DataFrame, k: int = 10, seed: int = SEED) -> DataFrame:
    """One row on hidden titles: one title of every user with two or more is left out, a model
    learns from the rest, and ``hit_rate`` is how often its ``k`` suggestions hold the hidden
    one.  ``random_rate`` is what ``k`` random new titles would reach.
    """
    order = Window.partitionBy("user_id").orderBy(F.xxhash64("user_id", "title", F.lit(seed)), "title")
    owned = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    rows = cut_lineage(counts.withColumn("titles", owned).withColumn("place", F.row_number().over(order)), "hidden-titles")
    hidden = (F.col("place") == 1) & (F.col("titles") > 1)
    left = rows.where(~hidden).select("user_id", "title", "searches")
    model = fit_titles(left, seed=seed)
    found = recommend_titles(model, left, k).select("user_id", "title", F.lit(1).alias("hit"))
    known = model.titles.count()
    rate = F.least(F.lit(1.0), k / (known - F.col("titles") + 1))
    return rows.where(hidden).join(found, ["user_id", "title"], "left").agg(
        F.count(F.lit(1)).alias("users"), F.avg(F.coalesce("hit", F.lit(0))).alias("hit_rate"), F.avg(rate).alias("random_rate")
    )


def titles_searched_together(search: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of titles that at least ``min_share`` of all users searched, with their lift.

    Titles that too few users searched go before pairs are formed.  What is left of one user
    is at most a few thousand titles (each has its share of the users), and their pairs are
    made in parts, so a user who searched everything is spread over many tasks.
    """
    owned = cut_lineage(user_titles(search).select("user_id", "title"), "user-titles")
    total = owned.select("user_id").distinct().count()
    needed = F.lit(min_share) * total - 1e-6
    frequent = cut_lineage(owned.groupBy("title").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= needed), "frequent-titles")
    lists = owned.join(frequent, "title").groupBy("user_id").agg(F.array_sort(F.collect_list("title")).alias("titles"))
    part = F.explode(F.sequence(F.lit(1), F.size("titles"), F.lit(64))).alias("first")
    parts = lists.where(F.size("titles") > 1).select("user_id", "titles", part).repartition("user_id", "first")
    rows = parts.select("titles", F.explode(F.sequence("first", F.least(F.col("first") + 63, F.size("titles")))).alias("at"))
    pairs = rows.select(F.get("titles", F.col("at") - 1).alias("title_a"), F.explode(F.slice("titles", F.col("at") + 1, F.size("titles"))).alias("title_b"))
    counted = pairs.groupBy("title_a", "title_b").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= needed)
    for side in ("a", "b"):
        counted = counted.join(frequent.select(F.col("title").alias(f"title_{side}"), F.col("users").alias(f"users_{side}")), f"title_{side}")
    lift = F.col("users").cast("double") * total / (F.col("users_a").cast("double") * F.col("users_b"))
    return counted.select("title_a", "title_b", "users", "users_a", "users_b", lift.alias("lift"))
