"""Near-duplicate texts by DartMinHash signatures of their word shingles.

Hashed darts fall on each shingle's region, as wide as the shingle's weight.  Each
coordinate of the signature keeps the dart that arrives first, so two texts agree on a
coordinate with the probability of their weighted Jaccard similarity, and a text needs
about ``k log k`` darts however long it is.  Bands of the signature bring likely pairs
together, the true similarity is computed for each pair, and linked texts form a group.
In large buckets central texts join most members first; then only members of different
groups are compared, block by block.

Texts with the same shingles are one node from the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telesight.llm.words import WordHashes, split_words
from telesight.operators.graph import connected_components
from telesight.session import cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
#: 24 bands of 4 coordinates miss a pair of similarity 0.8 three times in a million.
BANDS, ROWS = 24, 4
#: In a band's bucket up to this size every two texts are compared.
SMALL = 32
#: In larger buckets all are compared with this many of the most central texts first.
HUBS = 2
#: Most texts and shingles, on average, in a block of a large bucket; shingles in a matrix.
BLOCK, BLOCK_SHINGLES, WIDTH = 512, 1 << 22, 4096

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each number."""
    x = x + _MIX[0]
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Distinct hashes of every ``size`` words in a row; a shorter text is one shingle."""
    n = len(hashes)
    if not n:
        return hashes
    size = min(size, n)
    joined = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        joined = _mix(joined ^ hashes[i : n - size + 1 + i])
    return np.unique(joined)


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None, k: int = BANDS * ROWS) -> np.ndarray:
    """DartMinHash signature of a weighted set: ``k`` dart hashes.

    Darts reach each unit of weight of an element as a Poisson process over their rank.
    The process depends on the element alone, so sets that share it share its darts.  The
    first darts of all elements together fill all coordinates with near certainty; if one
    stays empty, darts of twice the rank are thrown.
    """
    if weights is None:
        regions, inside = elements, np.ones(len(elements))
    else:
        units = np.ceil(weights).astype(np.int64)
        order = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
        regions = _mix(np.repeat(elements, units) + order.astype(np.uint64) * _MIX[1])
        inside = np.minimum(1.0, np.repeat(weights, units) - order)
    limit = k * (np.log(k) + 2) / inside.sum()
    while True:
        darts, ranks = [], []
        seed, rank, room = regions, np.zeros(len(regions)), inside
        while len(seed):
            seed = _mix(seed)
            rank = rank - np.log((seed >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)
            near = rank <= limit
            seed, rank, room = seed[near], rank[near], room[near]
            dart = _mix(seed ^ _MIX[2])
            lands = (dart >> np.uint64(40)).astype(np.float64) * 2.0**-24 < room
            darts.append(dart[lands])
            ranks.append(rank[lands])
        dart, rank = np.concatenate(darts), np.concatenate(ranks)
        last_first = np.argsort(-rank, kind="stable")
        dart = dart[last_first]
        signature, filled = np.zeros(k, np.uint64), np.zeros(k, bool)
        slot = (dart % np.uint64(k)).astype(np.int64)
        signature[slot], filled[slot] = dart, True
        if filled.all():
            return signature
        limit *= 2


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for batch in batches:
        nodes, bands, sizes = [], [], []
        for text in batch["text"]:
            elements = shingles(words.of(split_words(text.as_py())))
            sizes.append(len(elements))
            nodes.append(xxhash.xxh3_128_digest(elements.tobytes()))
            if not len(elements):
                bands.append(None)
                continue
            signature = dart_signature(elements).reshape(BANDS, ROWS)
            key = np.full(BANDS, 0, np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                key = _mix(key ^ signature[:, row])
            bands.append(key.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sizes, pa.int64())],
            ["doc_id", "text_key", "node", "bands", "n_shingles"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for batch in batches:
        sets = [shingles(words.of(split_words(text.as_py()))).view(np.int64) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")]


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``src, dst``) whose shingle sets have at least this Jaccard similarity."""
    left = sets.select(F.col("node").alias("src"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("_b"))
    both = pairs.join(left, "src").join(right, "dst").withColumn("_common", F.size(F.array_intersect("_a", "_b")))
    joined = F.size("_a") + F.size("_b") - F.col("_common")
    return both.where(F.col("_common") / joined >= similarity).select("src", "dst")


def _links(small: DataFrame, large: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between nodes that share a bucket: all links within ``small`` buckets, and in
    ``large`` ones those to the most central nodes, which meet the most others over all
    bands, such as the original of many variants."""
    pairs = small.join(small.select("band", F.col("node").alias("other")), "band").where("node < other")
    central = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("met"), "node"))
    met = large.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = large.join(met, "node").withColumn("_place", central).where(F.col("_place") <= HUBS)
    spokes = large.join(hubs.select("band", F.col("node").alias("hub")), "band").where("node != hub")
    both = pairs.select(*_ordered("node", "other")).unionByName(spokes.select(*_ordered("node", "hub")))
    return cut_lineage(_similar(both.distinct(), sets, similarity), "links")


def common_shingles(sets: pa.ListArray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``rows`` shares with each of ``columns``; no place is in both."""
    owner = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))
    _, shingle, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = times[shingle] > 1
    owner, shingle = owner[shared], (np.cumsum(times > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, WIDTH):
        part = slice(*np.searchsorted(shingle, [start, start + WIDTH]))
        holds = np.zeros((len(sets), WIDTH), np.float32)
        holds[owner[part], shingle[part] - start] = 1
        common += holds[rows] @ holds[columns].T
    return common


def _joined_groups(similarity: float):
    """Task function for two blocks of a bucket: the pairs of groups that a link joins."""

    def run(table: pa.Table) -> pa.Table:
        group = table["component"].combine_chunks().dictionary_encode()
        sets, aside = table["shingles"].combine_chunks(), table["aside"].to_numpy()
        rows, columns = np.flatnonzero(aside), np.flatnonzero(~aside)
        size, own = np.diff(sets.offsets.to_numpy()), group.indices.to_numpy()
        common = common_shingles(sets, rows, columns).astype(np.float64)
        near = common / (size[rows, None] + size[columns] - common) >= similarity
        i, j = np.nonzero(near & (own[rows, None] != own[columns]))
        found = np.unique(np.stack([own[rows[i]], own[columns[j]]]), axis=1)
        return pa.table({"src": group.dictionary.take(pa.array(found[0])), "dst": group.dictionary.take(pa.array(found[1]))})

    return run


def links_between_groups(large: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of groups (``src, dst``) with a link between them inside a large bucket.

    All members outside a bucket's largest group are compared with all members.  Both sides
    are cut into blocks, and a task compares two blocks by matrix products, so the rows
    that are shuffled grow with the members times the blocks, not with the pairs.
    """
    rows = large.select("band", "node", "n_shingles").join(groups.withColumnRenamed("vertex", "node"), "node")
    parts = rows.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("long"))
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK, F.sum("long") / BLOCK_SHINGLES)).cast("int")
    mixed = parts.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"), blocks.alias("blocks"), F.count(F.lit(1)).alias("kinds"))
    rows = rows.join(mixed.where("kinds > 1"), "band")
    own, every = F.pmod(F.xxhash64("node"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    aside = rows.where("component != main").select("band", "node", "component", F.lit(True).alias("aside"), own.alias("x"), every.alias("y"))
    whole = rows.select("band", "node", "component", F.lit(False).alias("aside"), every.alias("x"), own.alias("y"))
    met = aside.unionByName(whole).join(sets, "node").select("band", "x", "y", "aside", "component", "shingles")
    return met.groupBy("band", "x", "y").applyInArrow(_joined_groups(similarity), "src binary, dst binary").distinct()


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, group_id, group_size, kept,
    text_key`` (a hash that tells texts with the same id apart).

    Two texts are linked when their sets of ``SHINGLE``-word shingles have a Jaccard
    similarity of ``similarity`` or more; a group is everything that links connect, and
    its smallest ``doc_id`` names it and stays.  Texts of fewer words are one shingle.
    Null and empty texts have none and are one group.  Groups whose ids are all null have
    a null ``group_id`` and keep their rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    signed = cut_lineage(
        rows.mapInArrow(_sign, "doc_id long, text_key long, node binary, bands array<long>, n_shingles long"), "signatures"
    )
    nodes = signed.groupBy("node").agg(F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
    members = nodes.where("bands is not null").select("node", "n_shingles", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = cut_lineage(members.join(sizes, "band"), "members")
    # One text for each node that shares a bucket.
    one = F.min(F.struct("doc_id", "text_key")).alias("one")
    chosen = signed.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(one)
    chosen = chosen.select("node", F.col("one.doc_id").alias("_id"), F.col("one.text_key").alias("_key"))
    same = (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    texts = rows.join(chosen, same).select("node", "text").dropDuplicates(["node"])
    sets = cut_lineage(texts.mapInArrow(_shingle_sets, "node binary, shingles array<long>"), "shingles")
    small, large = shared.where(F.col("size") <= SMALL), shared.where(F.col("size") > SMALL)
    groups = connected_components(nodes.select(F.col("node").alias("id")), _links(small, large, sets, similarity))
    if not large.isEmpty():
        groups = cut_lineage(groups, "groups")
        between = cut_lineage(links_between_groups(large, groups, sets, similarity), "links-between")
        merged = connected_components(groups.select(F.col("component").alias("id")), between)
        groups = groups.join(merged.toDF("component", "whole"), "component").select("vertex", F.col("whole").alias("component"))
    named = signed.select("doc_id", "text_key", "node").join(groups.withColumnRenamed("vertex", "node"), "node")
    sizes = named.groupBy("component").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return named.join(sizes, "component").select(
        "doc_id", "group_id", "group_size", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"), "text_key"
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one document of each group."""
    stays = group_near_duplicates(docs, similarity).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")
    )
    same = (F.xxhash64(docs["text"]) == F.col("_key")) & docs["doc_id"].cast("long").eqNullSafe(F.col("_id"))
    return docs.join(stays, same, "left_semi")
