"""Removing passages that repeat across a corpus, or within a text.

A window of ``WINDOW`` consecutive words repeats when the same words also start anywhere
else.  Every word covered by a repeating window is removed.

1. Each window is represented by one short phrase inside it, chosen by content alone, so
   equal windows choose equal phrases.  Phrases that occur once rule out their windows.
2. The recurring phrases are sent to the shards of documents that hold them.  Each shard
   compiles its phrases into an Aho-Corasick automaton and streams its documents through
   it, which locates every occurrence.
3. The windows that chose one occurrence lie side by side.  Their whole stretch of words
   is compared over the corpus first, by digest and phrase: inside copied passages that
   settles all its windows at once.  Only stretches that share a phrase but differ, at the
   edges of passages, are compared window by window.

Only short phrases and digests are compared across documents; texts meet nothing but
their own shard's phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telesight.llm.spread import spread_join
from telesight.llm.words import WordHashes, split_words
from telesight.session import cut_lineage

WINDOW = 35
#: Words in a phrase.  Eight 16-bit word symbols are one pair of 64-bit keys.
PHRASE = 8
#: Odd base of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def phrase_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrase that starts at each word, as two 64-bit keys of four word symbols each."""
    symbol = hashes & np.uint64(0xFFFF)
    n = max(0, len(symbol) - PHRASE + 1)
    four = [sum(symbol[j + i : j + i + n] << np.uint64(48 - 16 * i) for i in range(4)) for j in (0, 4)]
    return four[0], four[1]


def chosen_phrases(a: np.ndarray, b: np.ndarray, window: int) -> np.ndarray:
    """For each window, the place of its phrase: the leftmost with the smallest hash."""
    width, n = window - PHRASE + 1, len(a)
    if n < width:
        return np.zeros(0, np.int64)
    mixed = (a * np.uint64(0x9E3779B97F4A7C15)) ^ ((b + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    # Hash above, place below: minima over 1, 2, 4 ... phrases, then two that overlap.
    least, span = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64), 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    windows = n - width + 1
    least = np.minimum(least[:windows], least[width - span : width - span + windows])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _phrases(window: int):
    """Task function: the chosen phrases of each document with its shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found = []
            for text, shard in zip(batch["text"], batch["_shard"].to_pylist()):
                a, b = phrase_keys(words.of(split_words(text.as_py())))
                at = np.unique(chosen_phrases(a, b, window))
                found.append((a[at], b[at], np.full(len(at), shard)))
            if found:
                a, b, shard = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([_signed(a), _signed(b), pa.array(shard, pa.int32())], ["a", "b", "_shard"])

    return run


def _symbols(keys: np.ndarray) -> str:
    """Four hexadecimal digits for each 16-bit word symbol.  The automaton looks through
    the branches of a node one by one, so few letters make it fast."""
    return keys.astype(">u2").tobytes().hex()


def _automaton(a: list[int], b: list[int]) -> ahocorasick.Automaton:
    both = np.stack([np.array(a, np.int64), np.array(b, np.int64)], axis=1).view(np.uint64).astype(">u8")
    text = _symbols(np.frombuffer(both.tobytes(), ">u2"))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for i in range(0, len(text), 4 * PHRASE):
        automaton.add_word(text[i : i + 4 * PHRASE])
    automaton.make_automaton()
    return automaton


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _stretches(text: str | None, automaton, words: WordHashes, window: int) -> tuple | None:
    """The stretches of windows whose phrase the automaton finds: phrase keys, first
    window, number of windows, digest of the stretch, and digests of all their windows."""
    hashes = words.of(split_words(text))
    hit = np.zeros(len(hashes) + 1, bool)
    for end, _ in automaton.iter(_symbols(hashes & np.uint64(0xFFFF))):
        if end % 4 == 3:  # at the end of a word
            hit[end // 4 - PHRASE + 1] = True
    a, b = phrase_keys(hashes)
    chosen = chosen_phrases(a, b, window)
    if not hit[chosen].any():
        return None
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    size = np.diff(first, append=len(chosen))
    recurs = hit[chosen[first]]
    inside = np.repeat(recurs, size)
    n = len(hashes) + 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, n)[:-1], dtype=np.uint64)])
    back = _powers(INVERSE, n)
    digests = (total[window:] - total[:-window]) * back[: n - window]
    first, size = first[recurs], size[recurs]
    stretch = (total[first + size + window - 1] - total[first]) * back[first] + size.astype(np.uint64)
    at = chosen[first]
    return a[at], b[at], first, size, stretch, digests[inside]


def _locate(window: int):
    """Task function over rows sorted by shard, phrases before documents: the stretches of
    windows around every occurrence of a recurring phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, a, b, automaton = WordHashes(), None, [], [], None
        for batch in batches:
            found, owners = [], []
            columns = [batch[c].to_pylist() for c in ("_shard", "a", "b", "doc_id", "_text_key")]
            for i, (own_shard, key_a, key_b, doc_id, text_key) in enumerate(zip(*columns)):
                if own_shard != shard:
                    shard, a, b, automaton = own_shard, [], [], None
                if key_a is not None:
                    a.append(key_a)
                    b.append(key_b)
                elif a:
                    automaton = automaton or _automaton(a, b)
                    stretches = _stretches(batch["text"][i].as_py(), automaton, words, window)
                    if stretches:
                        found.append(stretches)
                        owners.append((doc_id, text_key, len(stretches[0])))
            if found:
                keys_a, keys_b, first, size, stretch, digests = (np.concatenate(x) for x in zip(*found))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), _signed(digests))
                ids = pa.array([i for i, _, n in owners for _ in range(n)], pa.int64())
                texts = pa.array([k for _, k, n in owners for _ in range(n)], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids, texts, pa.array(first, pa.int32()), pa.array(size, pa.int32()), _signed(keys_a), _signed(keys_b),
                     _signed(stretch), lists],
                    ["doc_id", "_text_key", "at", "size", "a", "b", "stretch", "digests"],
                )

    return run


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where repeating windows start: ``doc_id, _text_key, starts`` (array of ``at`` and
    ``size``, the number of windows from there), only for documents that have any.
    ``_text_key`` tells texts with the same id apart."""
    spark = docs.sparkSession
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("_text_key", F.xxhash64("text"))
    keyed = keyed.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "_text_key"), F.lit(shards)).cast("int"))

    phrases = keyed.select("text", "_shard").mapInArrow(_phrases(window), "a long, b long, _shard int")
    recurring = (
        phrases.groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("_shard").alias("shards"))
        .where("n > 1")
        .select(F.explode("shards").alias("_shard"), "a", "b")
    )
    together = recurring.unionByName(keyed, allowMissingColumns=True)
    streams = together.repartition("_shard").sortWithinPartitions("_shard", F.col("a").isNull())
    schema = "doc_id long, _text_key long, at int, size int, a long, b long, stretch long, digests array<long>"
    found = cut_lineage(streams.mapInArrow(_locate(window), schema), "stretches")

    stretch = ["a", "b", "stretch"]
    contents = cut_lineage(found.groupBy(*stretch).agg(F.count(F.lit(1)).alias("n")), "contents")
    whole = contents.where("n > 1").select(*stretch, F.lit(None).cast("array<int>").alias("some"))
    # Phrases with a stretch that occurs once: its windows may still occur in other stretches.
    phrases = contents.groupBy("a", "b").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
    open_phrases = phrases.where("least = 1 and n > 1").select("a", "b", "n")
    edges = spread_join(found.select(*stretch, "digests"), open_phrases.drop("n"), ["a", "b"], open_phrases, F.col("stretch"), "left_semi")
    edges = edges.groupBy("a", "b", "_part", "stretch").agg(F.first("digests").alias("digests"), F.count(F.lit(1)).alias("n"))
    windows = edges.select(*stretch, "n", F.posexplode("digests").alias("place", "digest"))
    windows = cut_lineage(windows, "edge-windows")
    window_keys = ["a", "b", "digest"]
    twice = windows.groupBy(*window_keys).agg(F.count(F.lit(1)).alias("times"), F.count_if(F.col("n") == 1).alias("n"))
    twice = twice.where("times > 1 and n > 0").select(*window_keys, "n")
    partly = spread_join(windows.where("n = 1"), twice.drop("n"), window_keys, twice, F.col("stretch"), "left_semi").groupBy(*stretch)
    settled = whole.unionByName(partly.agg(F.collect_set("place").alias("some")))

    runs = F.when(F.col("some").isNull(), F.array(F.struct("at", "size"))).otherwise(
        F.transform("some", lambda i: F.struct((F.col("at") + i).alias("at"), F.lit(1).alias("size")))
    )
    marked = spread_join(found.drop("digests"), settled, stretch, contents, F.col("doc_id")).select("doc_id", "_text_key", runs.alias("runs"))
    return marked.groupBy("doc_id", "_text_key").agg(F.flatten(F.collect_list("runs")).alias("starts"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words
    joined by one blank).

    Windows are judged on the texts as given, not on what is left.  A null text has no
    words; texts shorter than a window keep all theirs.  A row that is listed twice
    repeats itself, so its words go from both.
    """
    added = StructType().add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    kept = [f for f in docs.schema.fields if f.name not in added.names]
    starts = repeated_windows(docs, window).select(
        F.col("doc_id").alias("_id"), F.col("_text_key").alias("_key"), F.col("starts").alias("_starts")
    )
    rows = docs.select(*[docs[f.name] for f in kept]).withColumn("_text_key", F.xxhash64("text"))
    same = (F.col("_text_key") == F.col("_key")) & F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
    joined = rows.join(starts, same, "left").drop("_id", "_key", "_text_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, at in zip(batch["text"], batch["_starts"]):
                text, at = text.as_py(), at.values if at.is_valid else None
                if at is None:
                    split = split_words(text)
                    out.append((len(split), 0, b" ".join(split)))
                    continue
                split = split_words(text)
                edges = np.zeros(len(split) + 1, np.int64)
                first, size = at.field("at").to_numpy(), at.field("size").to_numpy()
                np.add.at(edges, first, 1)
                np.add.at(edges, first + size + window - 1, -1)
                stays = np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()
                out.append((len(split), len(split) - len(stays), b" ".join([split[i] for i in stays])))
            n, gone, texts = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch[f.name] for f in kept]
                + [pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                [f.name for f in kept] + added.names,
            )

    return joined.mapInArrow(run, StructType(kept + added.fields))
