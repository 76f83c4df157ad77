"""Near-duplicate embeddings by NN-descent.

A neighbour graph starts from random hyperplane tables and is refined by joining each
vector with the neighbours of its neighbours, until a round finds hardly anything new.
Links above the threshold form components.  A list that is full of links is enlarged to
its whole component and to every component near it, which are compared exactly, block by
block.  An audit then compares sample vectors with all others; a link it finds between two
components is added and the search goes on with new tables, until an audit finds none.

Equal vectors are one node with a weight.  Only sketches, lists of ``NEIGHBOURS`` and
counts are shuffled, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telesight.operators.graph import connected_components
from telesight.session import cut_lineage

COSINE = 0.95
#: Lists keep neighbours from this cosine; unrelated vectors have empty lists.
EXPLORE = 0.85
NEIGHBOURS = 8
#: Least number of hyperplane tables, and the vectors after each that it is compared with.
TABLES, AHEAD = 32, 3
#: Most of the linked pairs that may share no bucket in any table.
UNSEEN = 0.01
#: Sign bits that estimate a cosine before any vector is moved.
SKETCH_BITS = 256
#: Vectors of an audit of up to 10,000, compared with all others.  Audits grow with the
#: square root of the table, and the driver holds at most about ``PART`` vectors of one.
AUDIT, PART = 1000, 16_384
#: Vectors in a block of a component.
BLOCK = 1024


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def unit_nodes(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors of ``vec_id, embedding``: ``node, embedding, unit, copies``.
    Nulls, zero vectors and null or non-finite components are left out."""
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(doubles, F.lit(0.0), lambda total, x: total + x * x))
    grouped = vectors.groupBy("embedding").agg(F.count(F.lit(1)).alias("copies")).withColumn("_norm", norm)
    usable = grouped.where("_norm > 0 and _norm < double('infinity')")
    return usable.select(
        F.monotonically_increasing_id().alias("node"), "embedding",
        F.transform(doubles, lambda x: x / F.col("_norm")).alias("unit"), "copies",
    )


def table_shape(count: int, cosine: float = COSINE) -> tuple[int, int]:
    """Sign bits of a bucket key and number of tables for ``count`` vectors.

    Keys grow with the table, so that buckets do not.  Longer keys part more linked pairs,
    which more tables make up for.
    """
    bits = min(30, max(4, math.ceil(math.log2(count + 1)) - 2))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(TABLES, math.ceil(math.log(UNSEEN) / math.log1p(-together)))


def _sketches(width: int, bits: int, tables: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(seed)
        planes, shared = random.standard_normal((width, tables * bits)), random.standard_normal((width, SKETCH_BITS))
        weights = (1 << np.arange(bits)).astype(np.int64)
        for batch in batches:
            unit, n = _matrix(batch["unit"]), len(batch)
            if not n:
                continue
            keys = ((unit @ planes > 0).reshape(n, tables, bits) * weights).sum(axis=2) + (np.arange(tables) << bits)
            signs = np.packbits(unit @ shared > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.repeat(batch["node"].to_numpy(), tables)),
                 pa.array([s.tobytes() for s in signs for _ in range(tables)], pa.binary())],
                ["bucket", "node", "signs"],
            )

    return run


def _close_in_bucket(explore: float):
    """Task function over sorted sketches: neighbours in a bucket whose signs agree enough."""
    expected = SKETCH_BITS * math.acos(explore) / math.pi
    most = expected + 4 * math.sqrt(expected)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, node = np.zeros(0, np.int64), np.zeros(0, np.int64)
        signs = np.zeros((0, SKETCH_BITS // 8), np.uint8)
        for batch in batches:
            if not len(batch):
                continue
            bucket = np.concatenate([bucket[-AHEAD:], batch["bucket"].to_numpy()])
            node = np.concatenate([node[-AHEAD:], batch["node"].to_numpy()])
            fresh = np.frombuffer(b"".join(batch["signs"].to_pylist()), np.uint8).reshape(len(batch), -1)
            signs = np.concatenate([signs[-AHEAD:], fresh])
            for ahead in range(1, AHEAD + 1):
                if len(node) <= ahead:
                    break
                differ = np.bitwise_count(signs[ahead:] ^ signs[:-ahead]).sum(axis=1)
                at = np.flatnonzero((bucket[ahead:] == bucket[:-ahead]) & (node[ahead:] != node[:-ahead]) & (differ <= most))
                a, b = node[at], node[at + ahead]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["src", "dst"])

    return run


def _measured(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """``src, dst, cosine`` of the pairs with at least this cosine."""
    a = nodes.select(F.col("node").alias("src"), F.col("unit").alias("_a"))
    b = nodes.select(F.col("node").alias("dst"), F.col("unit").alias("_b"))
    found = pairs.join(a, "src").join(b, "dst").select("src", "dst", _dot("_a", "_b").alias("cosine"))
    return found.where(F.col("cosine") >= least)


def hyperplane_tables(nodes: DataFrame, width: int, count: int, seed: int, cosine: float = COSINE) -> DataFrame:
    """``bucket, node, signs``: the bucket of every vector in each table, and its sketch."""
    task = _sketches(width, *table_shape(count, cosine), seed)
    return nodes.select("node", "unit").mapInArrow(task, "bucket long, node long, signs binary")


def first_lists(sketches: DataFrame, nodes: DataFrame, explore: float) -> DataFrame:
    """Neighbours found by sorting the vectors into the buckets of hyperplane tables."""
    # A range partitioning also splits a bucket that holds a large share of all vectors.
    ordered = sketches.repartitionByRange("bucket", "signs", "node").sortWithinPartitions("bucket", "signs", "node")
    return _measured(ordered.mapInArrow(_close_in_bucket(explore), "src long, dst long").distinct(), nodes, explore)


def descend(edges: DataFrame, nodes: DataFrame, explore: float, cosine: float) -> DataFrame:
    """One round: measure each vector with the neighbours of its ``NEIGHBOURS`` nearest.
    Returns the edges that are new.

    A vector whose list is full of links is left to ``links_between_components`` and
    ``links_per_node``, which compare it with whole components instead of longer lists.
    """
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "cosine"))
    nearest = F.row_number().over(Window.partitionBy("src").orderBy(F.desc("cosine"), "dst"))
    lists = both.withColumn("_place", nearest).where(F.col("_place") <= NEIGHBOURS)
    links = F.count_if(F.col("cosine") >= cosine).over(Window.partitionBy("src"))
    lists = lists.select("src", "dst", links.alias("_links"))
    onward = lists.select(F.col("src").alias("dst"), F.col("dst").alias("next"))
    pairs = lists.where(F.col("_links") < NEIGHBOURS).join(onward, "dst").select(F.least("src", "next").alias("src"), F.greatest("src", "next").alias("dst"))
    fresh = pairs.where("src < dst").distinct().join(edges.select("src", "dst"), ["src", "dst"], "left_anti")
    return _measured(fresh, nodes, explore)


def _near_components(cosine: float):
    """Task function over buckets: which vectors may have a link into which larger component."""
    expected = SKETCH_BITS * math.acos(cosine) / math.pi
    most = expected + 4 * math.sqrt(expected)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        bucket, node, component, size, own = (table[c].to_numpy() for c in ("bucket", "node", "component", "members", "own"))
        signs = np.frombuffer(b"".join(table["signs"].to_pylist()), np.uint64).reshape(len(table), -1)
        across = table["lo"][0].as_py() != table["hi"][0].as_py()
        at, ahead, found = np.arange(len(table)), 0, [np.zeros((0, 2), np.int64)]
        while len(at):
            ahead += 1
            at = at[at + ahead < len(table)]
            at = at[bucket[at] == bucket[at + ahead]]
            a = at[(component[at] != component[at + ahead]) & (np.maximum(size[at], size[at + ahead]) > NEIGHBOURS)]
            if across:
                a = a[own[a] != own[a + ahead]]
            a = a[np.bitwise_count(signs[a] ^ signs[a + ahead]).sum(axis=1) <= most]
            b = a + ahead
            first = (size[a] > size[b]) | ((size[a] == size[b]) & (component[a] > component[b]))
            found.append(np.stack([np.where(first, node[b], node[a]), np.where(first, component[a], component[b])], axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"node": pairs[:, 0], "host": pairs[:, 1]})

    return run


def _link_into_host(cosine: float):
    """Task function for a block of guests and one of their host: a link of each guest that has any."""

    def run(table: pa.Table) -> pa.Table:
        node, guest = table["node"].to_numpy(), table["guest"].to_numpy(zero_copy_only=False)
        unit = table["unit"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        a, b = node[guest], node[~guest]
        if not len(a) or not len(b):
            return pa.table({"src": a[:0], "dst": a[:0]})
        cosines = unit[guest] @ unit[~guest].T
        best = cosines.argmax(axis=1)
        linked = cosines[np.arange(len(a)), best] >= cosine
        a, b = a[linked], b[best[linked]]
        return pa.table({"src": np.minimum(a, b), "dst": np.maximum(a, b)})

    return run


def links_between_components(sketches: DataFrame, members: DataFrame, count: int, cosine: float) -> DataFrame:
    """Links (``src, dst``) that join a component of more than ``NEIGHBOURS`` vectors to others.

    All members of a bucket are compared by their sketches.  A vector that may be linked
    with one member of a larger component is then compared with all its members.  Both steps
    cut large groups into blocks, so the rows that are shuffled grow with the members times
    the blocks, not with the pairs.
    """
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    rows = sketches.join(members.select("node", "component").join(sizes, "component"), "node")
    rows = cut_lineage(rows, "buckets")
    mixed = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.max("members").alias("_most"), F.min("component").alias("_a"), F.max("component").alias("_b")
    ).where((F.col("_most") > NEIGHBOURS) & (F.col("_a") != F.col("_b")))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    spread = max(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4, count * table_shape(count, cosine)[1] // 50_000)
    group = F.when(F.col("size") > BLOCK // 4, F.col("bucket")).otherwise(-1 - F.pmod(F.xxhash64("bucket"), F.lit(spread)))
    rows = rows.join(mixed.select("bucket", "size"), "bucket").withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "bucket", "node", "signs", "component", "members", "own", group.alias("g"),
        F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"),
    )
    near = rows.groupBy("g", "lo", "hi").applyInArrow(_near_components(cosine), "node long, host long")
    near = cut_lineage(near.distinct(), "near")

    hosts = near.groupBy("host").agg(F.count(F.lit(1)).alias("guests")).join(sizes.withColumnRenamed("component", "host"), "host")
    hosts = hosts.select("host", F.ceil(F.col("guests") / BLOCK).cast("int").alias("_x"), F.ceil(F.col("members") / BLOCK).cast("int").alias("_y"))
    part = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    guests = near.join(hosts, "host").join(members.select("node", "unit"), "node")
    guests = guests.select("host", "node", "unit", F.lit(True).alias("guest"), part("_x").alias("x"), every("_y").alias("y"))
    own = members.select(F.col("component").alias("host"), "node", "unit").join(hosts, "host")
    own = own.select("host", "node", "unit", F.lit(False).alias("guest"), every("_x").alias("x"), part("_y").alias("y"))
    return guests.unionByName(own).groupBy("host", "x", "y").applyInArrow(_link_into_host(cosine), "src long, dst long")


def links_per_node(members: DataFrame, cosine: float) -> DataFrame:
    """``node, others``: exact number of linked vectors of other nodes, from rows of
    ``node, component, unit, copies``.

    Every link lies within a component.  Large components are cut into blocks and each
    pair of blocks is compared in its own task; small ones share a task.
    """
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rows = members.join(sizes, "component")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    spread = max(1, int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4)
    group = F.when(F.col("size") > BLOCK // 4, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(spread)))
    rows = rows.select("node", "component", "unit", "copies", "own", group.alias("g"),
                       F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))

    def count(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, lo, hi = key
        found = np.zeros(len(frame), np.int64)
        unit, copies, component = np.stack(frame["unit"].to_numpy()), frame["copies"].to_numpy(), frame["component"].to_numpy()
        node, side = frame["node"].to_numpy(), frame["own"].to_numpy()
        columns = np.arange(len(frame)) if lo == hi else None
        for at in range(0, len(frame), BLOCK):
            part = slice(at, at + BLOCK)
            near = (unit[part] @ unit.T >= cosine) & (component[part, None] == component) & (node[part, None] != node)
            if columns is None:
                near &= side[part, None] != side
            found[part] = near @ copies
        return pd.DataFrame({"node": node, "others": found})

    counted = rows.groupBy("g", "lo", "hi").applyInPandas(count, "node long, others long")
    return counted.groupBy("node").agg(F.sum("others").alias("others"))


def missed_links(members: DataFrame, count: int, cosine: float, seed: int) -> DataFrame:
    """Links between components (``src, dst``) that sample vectors have to any other.

    Large samples are compared part by part, so that no process holds more than one part.
    """
    size = min(count, math.ceil(AUDIT * max(1.0, math.sqrt(count / 10_000))))
    parts = math.ceil(size / PART)
    slices = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(max(1, count * parts // size)))
    found = [_links_of_sample(members, members.where(slices == part), cosine) for part in range(parts)]
    return reduce(DataFrame.unionByName, found).distinct()


def _links_of_sample(members: DataFrame, chosen: DataFrame, cosine: float) -> DataFrame:
    """Links of the vectors in ``chosen`` to members of other components."""
    sample = chosen.select("node", "component", "unit").toPandas()
    node, component = sample["node"].to_numpy(), sample["component"].to_numpy()
    units = np.stack(sample["unit"].to_numpy()) if len(sample) else np.zeros((0, 0))
    shared = members.sparkSession.sparkContext.broadcast(units)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch) if len(node) else 0, BLOCK):
                rows = batch.slice(at, BLOCK)
                other, unit = rows["component"].to_numpy(), _matrix(rows["unit"])
                for start in range(0, len(node), 4 * BLOCK):
                    part = slice(start, start + 4 * BLOCK)
                    i, j = np.nonzero((unit @ shared.value[part].T >= cosine) & (other[:, None] != component[part]))
                    a, b = rows["node"].to_numpy()[i], node[part][j]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["src", "dst"])

    links = cut_lineage(members.select("node", "component", "unit").mapInArrow(compare, "src long, dst long"), "missed")
    shared.unpersist()
    return links


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the ``component`` that ``links`` put them in."""
    found = connected_components(nodes.select(F.col("node").alias("id")), links).withColumnRenamed("vertex", "node")
    return cut_lineage(nodes.join(found, "node").select("node", "component", "unit", "copies"), "members")


def link_vectors(vectors: DataFrame, cosine: float = COSINE, explore: float = EXPLORE) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id, embedding``): ``vec_id, n_links,
    component_id, kept``.

    ``n_links`` counts the other vectors with at least this cosine, in double precision;
    ``component_id`` is the smallest id that links reach, and that row stays.  Vectors
    that are null, zero or hold null or non-finite numbers link with nothing.  A vector
    listed twice is linked with itself.  All vectors have the same length.
    """
    nodes = cut_lineage(unit_nodes(vectors), "vectors")
    shape = nodes.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("unit")).alias("width")).first()
    links = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst")).where("false")
    members, seed = None, 0
    while shape["n"]:
        sketches = cut_lineage(hyperplane_tables(nodes, shape["width"], shape["n"], seed, cosine), "sketches")
        edges = cut_lineage(first_lists(sketches, nodes, explore), "neighbours")
        known = edges.count()
        while known:
            fresh = cut_lineage(descend(edges, nodes, explore, cosine), "neighbours")
            found = fresh.count()
            edges, known = edges.unionByName(fresh), known + found
            if found <= 0.01 * known:
                break
        links = links.unionByName(edges.where(F.col("cosine") >= cosine).select("src", "dst"))
        members = _components(nodes, links)
        between = cut_lineage(links_between_components(sketches, members, shape["n"], cosine), "between")
        if not between.isEmpty():
            links = links.unionByName(between)
            members = _components(nodes, links)
        missed = missed_links(members, shape["n"], cosine, seed)
        if missed.isEmpty():
            break
        links, seed = links.unionByName(missed), seed + 1

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    if members is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    counted = members.select("node", "component", "copies").join(links_per_node(members, cosine), "node", "left")
    known = nodes.select("node", "embedding").join(counted, "node").select(
        "embedding", "component", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    joined = cut_lineage(rows.join(known, "embedding", "left").select("vec_id", "component", "n_links"), "linked")
    names = joined.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    component_id = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return joined.join(names, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
