"""Packing tokenised documents into as few training sequences as possible.

A sequence holds up to ``CAPACITY`` tokens.  Longer documents are cut into full pieces;
the rest, at their start, is packed like a short document.  Lengths are whole numbers up
to the capacity, so the number of pieces of each length describes the whole problem,
whatever the size of the corpus.  Bin completion solves it on these counts.  A first plan
takes the fullest sequence around the largest length left, as often as its lengths last.
Unless it meets the lower bound, branch and bound over the undominated fillings looks for
plans with fewer sequences.  The plan is then dealt out to the pieces by their rank among
pieces of the same length, on all executors.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telesight.llm.bpe import SPLIT
from telesight.session import cut_lineage

CAPACITY = 1024
END = 2
#: Fillings tried for plans that are better than the first one.
SEARCH = 5_000
#: Ranks within a length are counted in this many parts, so a very common length is shared out.
PARTS = 64


def read_special_tokens(path: str) -> dict[str, int]:
    """Texts and ids of the special tokens of a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def tokenise(docs: DataFrame, ranks: dict[bytes, int], special: dict[str, int] | None = None,
             capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, token_ids``.

    ``token_ids`` is binary, little-endian unsigned 32-bit.  ``end`` closes each document,
    so a null or empty text is one piece of one token.  A text that holds one of the
    ``special`` tokens gets its id there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens=special or {}).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array(encode(text.as_py() or "", allowed_special="all") + [end], "<u4")
                first = (len(ids) - 1) % capacity + 1
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, k, lo, hi - lo, ids[lo:hi].tobytes()) for k, (lo, hi) in enumerate(zip(cuts, cuts[1:]))]
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "token_ids"]
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, token_ids binary")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32`` in place of ``token_ids``."""
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def fillings(room: int, counts: np.ndarray) -> Iterator[list[int]]:
    """All ways to fill ``room`` from the pieces left, as lengths, largest first.

    The fullest come first, and of the same size those with larger members, which leave
    the small pieces that are easier to place.
    """
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    reach = [1]  # bit s: the smallest lengths up to here can add up to s
    for length in lengths:
        sums, n, step = reach[-1], min(int(counts[length]), room // length), 1
        while n:
            step = min(step, n)
            sums |= sums << (length * step)
            n, step = n - step, step * 2
        reach.append(sums & ((2 << room) - 1))
    for size in range(room, -1, -1):
        stack = [(len(lengths), size, [])] if reach[-1] >> size & 1 else []
        while stack:
            at, left, chosen = stack.pop()
            if not left:
                yield chosen
                continue
            length = lengths[at - 1]
            for n in range(min(int(counts[length]), left // length) + 1):
                if reach[at - 1] >> (left - n * length) & 1:
                    stack.append((at - 1, left - n * length, chosen + [length] * n))


def dominated(filling: list[int], room: int, counts: np.ndarray) -> bool:
    """Whether a piece that is left out could take the place of some members (or of none).
    They fit wherever that piece would go, so the exchange never needs more sequences."""
    slack, one, more = room - sum(filling), 0, 0
    for length in filling:
        more |= (one | more) << length
        one |= 1 << length
    out = counts.copy()
    np.subtract.at(out, filling, 1)
    spare = sum(1 << x for x in np.flatnonzero(out[: room + 1]).tolist())
    # An equal piece in place of one member changes nothing.
    return any(spare & ((more | 1) << d | (one << d if d else 0)) for d in range(slack + 1))


def least_sequences(counts: np.ndarray) -> int:
    """Lower bound on the sequences for ``counts`` (Martello and Toth's L2).

    Pieces over half the capacity need one each.  For every k, those of more than capacity
    - k have no room for pieces of k or more, which only fit beside the others.
    """
    capacity = len(counts) - 1
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half, k = capacity // 2, np.arange(1, capacity // 2 + 1)
    beside = (number[capacity - k] - number[half]) * capacity - (total[capacity - k] - total[half])
    extra = -(-(total[half] - total[k - 1] - beside) // capacity)
    return int(number[-1] - number[half] + max(0, extra.max(initial=0)))


def _steps(left: np.ndarray) -> Iterator[tuple[int, list[int]] | None]:
    """Next steps of a plan, ``(how often, lengths)``, around the largest length left; None for
    a dominated one.  First each filling as often as it lasts, then less often."""
    largest = int(np.flatnonzero(left)[-1])
    rest, room = left.copy(), len(left) - 1 - largest
    rest[largest] -= 1
    for fewer in (False, True):
        for filling in fillings(room, rest):
            if dominated(filling, room, rest):
                yield None
                continue
            chosen = [largest, *filling]
            times = min(int(left[x]) // chosen.count(x) for x in set(chosen))
            yield from ((n, chosen) for n in (range(times - 1, 0, -1) if fewer else (times,)))


def _after(left: np.ndarray, times: int, chosen: list[int]) -> np.ndarray:
    left = left.copy()
    np.subtract.at(left, chosen, times)
    return left


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, search: int = SEARCH) -> list[tuple[int, list[int]]]:
    """``(how often, lengths)`` of the sequences that hold ``counts`` pieces of each length.

    The search goes on from the plans that leave the first choice least often, and ends
    when the lower bound is met, nothing is left to try, or after ``search`` fillings.
    """
    start = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        start[length] = n
    left, best = start, []
    while left.any():
        largest = int(np.flatnonzero(left)[-1])
        chosen = [largest, *next(fillings(capacity - largest, _after(left, 1, [largest])))]
        times = min(int(left[x]) // chosen.count(x) for x in set(chosen))
        left = _after(left, times, chosen)
        best.append((times, chosen))
    fewest, bound = sum(n for n, _ in best), least_sequences(start)
    if fewest == bound:
        return best
    # Entries: departures from the first choice, -depth, order, sequences used, pieces left, plan, next steps.
    queue, seen, order = [(0, 0, 0, 0, start, [], _steps(start))], {}, 0
    while queue and fewest > bound and order < search:
        away, depth, _, used, left, plan, steps = heapq.heappop(queue)
        if used + least_sequences(left) >= fewest:
            continue
        step, order = next(steps, False), order + 1
        if step is False:
            continue
        heapq.heappush(queue, (away + (step is not None), depth, order, used, left, plan, steps))
        if step is None:
            continue
        rest, total, longer = _after(left, *step), used + step[0], [*plan, step]
        if not rest.any():
            if total < fewest:
                best, fewest = longer, total
        elif total + least_sequences(rest) < fewest and seen.get(key := rest.tobytes(), fewest) > total:
            seen[key] = total
            order += 1
            heapq.heappush(queue, (away, depth - 1, order, total, rest, longer, _steps(rest)))
    return best


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (its place in the sequence).

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); repeated rows are
    packed as often as they occur.  Sequences are filled from 0 without gaps.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))
    rows = cut_lineage(pieces.withColumn("_part", part), "pieces")
    sizes = rows.groupBy("length", "_part").count()
    counted = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, used, taken = [], 0, {}
    for times, lengths in plan_sequences(counted, capacity):
        offset = 0
        for length in lengths:
            first = taken.get(length, 0)
            slots.append((length, first, first + times, used - first, offset))
            taken[length] = first + times
            offset += length
        used += times
    table = spark.createDataFrame(slots, "length long, _from long, _to long, _shift long, offset long")
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece"))
    ranked = rows.withColumn("_rank", within).join(F.broadcast(before), ["length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before") - 1)
    # At most one row for each length and step of the plan.
    places = F.broadcast(
        table.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("_from", "_to", "_shift", "offset"))).alias("_slots"))
    )
    slot = F.filter("_slots", lambda s: (s["_from"] <= F.col("_rank")) & (F.col("_rank") < s["_to"]))[0]
    placed = ranked.join(places, "length").withColumn("_slot", slot)
    return placed.select(
        *[c for c in pieces.columns],
        (F.col("_rank") + F.col("_slot._shift")).alias("sequence_id"),
        F.col("_slot.offset").alias("offset"),
    )
