"""Scoring texts by a bigram language model with deleted interpolation.

The probability of a word after another mixes three estimates: its share of the words that
followed the other one, its share of all words, and an equal share for every word.  How far
each is trusted depends on how often the other word was seen; these weights are learned by
expectation-maximisation on words whose own document is left out of the counts.

Texts travel in chunks of many documents, as arrays of numbers.  A chunk sends each word and
pair of words it holds to the task that counts it, once, and gets the total back.  So a very
common word costs one number for each chunk, and nothing of the corpus is broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.session import cut_lineage

#: Tokens after which a chunk ends with the document at hand.
CHUNK = 500_000
#: About so many different words or pairs are counted by one task at a time.
COUNTED = 1_000_000
#: Added to every count in the plain word model that the score is compared with.
ADDED = 0.5
#: Classes of context frequency (powers of two) and of estimates (powers of a half).
CLASSES = 64
ROUNDS = 200

COUNT_FIELDS = "chunk long, bucket long, totals binary, new_words long"
SCORE_FIELDS = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers in few bytes, to shuffle and store: bytes of equal weight lie together, as most
    of the higher ones are 0."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little") * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def split_chunks(docs: DataFrame) -> DataFrame:
    """Texts (``doc_id, text, training``) as chunks: ids and ends of the documents, hashes of
    the chunk's different words, and the place of every token among them.

    Tokens are runs of anything but blanks and line breaks, with A-Z in lower case, and one
    end for each text.  Null texts are empty.
    """
    fields = "chunk long, doc_ids array<long>, training array<boolean>, ends array<long>, words binary, tokens binary, n_tokens long, n_training long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        places, docs, tokens, length = None, [], [], 0

        def closed() -> pa.RecordBatch:
            ids, training, ends = zip(*docs)
            lengths = np.diff(ends, prepend=0)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, places), np.uint64, len(places))
            values = (number, ids, training, ends, hashes.tobytes(), _pack(np.concatenate(tokens)), length, int(lengths[np.array(training)].sum()))
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64(), pa.int64())
            names = ["chunk", "doc_ids", "training", "ends", "words", "tokens", "n_tokens", "n_training"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for doc_id, training, text in zip(batch["doc_id"].to_pylist(), batch["training"].to_pylist(), batch["text"].cast(pa.binary())):
                if not docs:
                    places = defaultdict()
                    places.default_factory = places.__len__
                    places[b""]  # the end
                words = (text.as_py() or b"").lower().split()
                words.append(b"")
                tokens.append(np.fromiter(map(places.__getitem__, words), np.uint32, len(words)))
                length += len(words)
                docs.append((doc_id, training, length))
                if length >= CHUNK:
                    yield closed()
                    docs, tokens, length, number = [], [], 0, number + 1
        if docs:
            yield closed()

    return docs.mapInArrow(run, fields)


class Chunk:
    """One row of ``split_chunks``, with the pairs that its tokens form with the token before.

    The token before a text is an end, so every token but for the last of the corpus starts
    as many pairs as it occurs.
    """

    def __init__(self, row: dict):
        self.doc_ids, self.training = row["doc_ids"], np.array(row["training"], bool)
        self.ends = np.array(row["ends"], np.int64)
        self.starts = np.r_[0, self.ends[:-1]]
        self.words, self.tokens = np.frombuffer(row["words"], np.uint64), _unpack(row["tokens"], np.uint32)
        self.before = np.r_[np.uint32(0), self.tokens[:-1]]
        self.lengths = np.diff(self.ends, prepend=0)
        pairs = self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.tokens]
        self.pairs, self.pair = np.unique(pairs >> np.uint64(8), return_inverse=True)  # 56 bits tell pairs apart
        self.order = np.argsort(self.words)


def _requests(buckets: int):
    """Each chunk's words and pairs with their counts in training texts, cut into buckets by value."""
    cuts = [np.array([k * 2**bits // buckets for k in range(1, buckets)], np.uint64) for bits in (64, 56)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                chunk = Chunk(row)
                learn = np.repeat(chunk.training, chunk.lengths)
                words = np.bincount(chunk.tokens[learn], minlength=len(chunk.words))[chunk.order]
                pairs = np.bincount(chunk.pair[learn], minlength=len(chunk.pairs))
                rows = []  # even buckets hold words, odd ones pairs
                for kind, (keys, counts) in enumerate(((chunk.words[chunk.order], words), (chunk.pairs, pairs))):
                    ends = np.r_[0, np.searchsorted(keys, cuts[kind]), len(keys)].tolist()
                    rows += [(row["chunk"], 2 * b + kind, _pack(np.diff(keys[lo:hi], prepend=np.uint64(0))), _pack(counts[lo:hi].astype(np.uint32)))
                             for b, (lo, hi) in enumerate(zip(ends, ends[1:])) if lo < hi]
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["chunk", "bucket", "keys", "counts"])

    return run


def _totals(asked: pa.Table) -> pa.Table:
    """Answers to the requests in one bucket: the total of each word or pair over all chunks."""
    keys = [np.cumsum(_unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in asked["keys"]]
    counts = np.concatenate([_unpack(c.as_py(), np.uint32) for c in asked["counts"]])
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, counts, len(found)).astype(np.int64)
    answers = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
    new = [0] * len(keys)
    if asked["bucket"][0].as_py() % 2 == 0:
        new[0] = int((total > 0).sum())
    return pa.table({
        "chunk": asked["chunk"], "bucket": asked["bucket"], "totals": pa.array([_pack(a) for a in answers], pa.binary()),
        "new_words": pa.array(new, pa.int64()),
    })


class Counted(Chunk):
    """A chunk with the total count of each word (``word_n``) and pair (``pair_n``)."""

    def __init__(self, row: dict):
        super().__init__(row)
        answers = sorted(row["answers"], key=lambda a: a["bucket"])
        words, pairs = (np.concatenate([_unpack(a["totals"], np.int64) for a in answers if a["bucket"] % 2 == kind]) for kind in (0, 1))
        self.word_n = np.empty(len(self.words), np.int64)
        self.word_n[self.order] = words
        self.pair_n = pairs


def _divide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros(len(a)), where=b > 0)


def _class(estimate: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(estimate > 0, np.clip(-np.log2(estimate), 0, CLASSES - 2).astype(np.int64), CLASSES - 1)


def _held_out(total: int):
    """For training tokens, the estimates that the counts without their own document give,
    summed by class of context frequency and of both estimates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                c = Counted(batch.slice(k, 1).to_pylist()[0])
                doc = np.repeat(np.arange(len(c.lengths)), c.lengths)
                learn = np.repeat(c.training, c.lengths)
                # Occurrences of each token's word and pair within its own document.
                _, place, n = np.unique(doc * len(c.words) + c.tokens, return_inverse=True, return_counts=True)
                own_word = n[place]
                own_before = np.r_[1, own_word[:-1]]
                own_before[c.starts] = 1
                _, place, n = np.unique(doc * len(c.pairs) + c.pair, return_inverse=True, return_counts=True)
                own_pair = n[place]
                context = (c.word_n[c.before] - own_before)[learn]
                after = _divide((c.pair_n[c.pair] - own_pair)[learn], context)
                alone = _divide((c.word_n[c.tokens] - own_word)[learn], (total - c.lengths[doc])[learn])
                cell = (np.frexp(context.astype(float))[1] * CLASSES + _class(after)) * CLASSES + _class(alone)
                found, place = np.unique(cell, return_inverse=True)
                sums = [np.bincount(place, w, len(found)) for w in (np.ones(len(cell)), after, alone)]
                yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums)], ["cell", "n", "after", "alone"])

    return run


def learn_weights(cells: np.ndarray, equal: float) -> np.ndarray:
    """Weights of the three estimates for each class of context frequency.

    ``cells`` has rows ``cell, n, after, alone`` (sums of the estimates over n tokens);
    ``equal`` is the third estimate.  One imagined token for each estimate keeps every weight
    above 0.  A context never seen has no first estimate, so that weight goes to the others.
    """
    weights = np.full((CLASSES, 3), 1 / 3)
    context = cells[:, 0].astype(np.int64) // CLASSES**2
    for k in range(CLASSES):
        n, after, alone = cells[context == k, 1:].T
        if len(n):
            estimates = np.stack([after / n, alone / n, np.full(len(n), equal)])
            for _ in range(ROUNDS):
                parts = weights[k][:, None] * estimates
                expected = (parts / parts.sum(axis=0) * n).sum(axis=1) + 1
                new = expected / expected.sum()
                done = np.abs(new - weights[k]).max() < 1e-7
                weights[k] = new
                if done:
                    break
    weights[0, 0] = 0
    return weights / weights.sum(axis=1, keepdims=True)


def _scores(total: int, words: int, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                c = Counted(batch.slice(k, 1).to_pylist()[0])
                base = np.log10((c.word_n + ADDED) / (total + ADDED * (words + 1)))
                context = c.word_n[c.before]
                w = weights[np.frexp(context.astype(float))[1]]
                alone = c.word_n / total if total else np.zeros(len(c.words))
                mixed = w[:, 0] * _divide(c.pair_n[c.pair], context) + w[:, 1] * alone[c.tokens] + w[:, 2] / (words + 1)
                if not total:  # only the equal shares are left
                    mixed = np.full(len(c.tokens), 1 / (words + 1))
                values = (c.lengths, (c.word_n > 0)[c.tokens].astype(np.int64), base[c.tokens], np.log10(mixed))
                sums = [values[0], *[np.add.reduceat(v, c.starts) for v in values[1:]]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.doc_ids, pa.int64()), pa.array(c.training), *map(pa.array, sums)],
                    ["doc_id", "training", "n_tokens", "n_known", "base_score", "score"],
                )

    return run


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id, text``), scored by a model of those where
    ``training`` is true: ``doc_id, training, n_tokens, n_known`` (tokens that occur in
    training texts), ``train_tokens, base_score`` (log10 by word counts alone) and ``score``
    (log10 probability of the text, its end included).

    Null texts are empty: one token, the end.  Repeated rows count again.  A training text
    counts in its own score.  Without training texts, every token is equally likely.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    chunks = cut_lineage(split_chunks(rows), "chunks")
    size = chunks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("n_training"), F.lit(0)).alias("training")).first()
    asked = chunks.mapInArrow(_requests(1 + size["tokens"] // COUNTED), "chunk long, bucket long, keys binary, counts binary")
    answers = cut_lineage(asked.groupBy("bucket").applyInArrow(_totals, COUNT_FIELDS), "counts")
    words = answers.agg(F.coalesce(F.sum("new_words"), F.lit(0))).first()[0]
    # At most one number for each word and pair of a chunk.
    returned = answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "totals")).alias("answers"))
    counted = cut_lineage(chunks.join(returned, "chunk"), "counted-chunks")
    cells = counted.where("n_training > 0").mapInArrow(_held_out(size["training"]), "cell long, n double, after double, alone double")
    # At most CLASSES ** 3 rows, whatever the corpus.
    cells = cells.groupBy("cell").agg(F.sum("n"), F.sum("after"), F.sum("alone")).orderBy("cell").collect()
    weights = learn_weights(np.array(cells, float).reshape(-1, 4), 1 / (words + 1))
    scores = counted.mapInArrow(_scores(size["training"], words, weights), SCORE_FIELDS)
    return scores.withColumn("train_tokens", F.lit(size["training"]).cast("long"))
