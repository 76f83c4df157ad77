"""Language identification with a mixture of languages in each document.

Every word belongs to one language of the document's mixture.  Its likelihood in each
language comes from character trigrams, counted over all labelled texts.  Expectation
maximisation estimates the share of each language in a document; the set of languages is
the one with the highest likelihood after a penalty for each language in it, so a few odd
words do not add one.  The language with the largest share is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructType

UNKNOWN = "und"
#: Trigrams are counted in this many buckets.
BUCKETS = 1 << 16
#: Rounds of expectation maximisation; shares barely move after these.
ROUNDS = 12
#: Log-likelihood that one more language must gain, for each unit of log(words).
PENALTY = 3.0
#: Texts are processed together up to about this many characters; longer texts alone.
CHUNK = 1_000_000


def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``CHUNK`` characters, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def trigrams(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket at each letter (with a word's borders), first trigram of each word,
    and the row of each word.  A word is a run of letters, in lower case."""
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    rows = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])
    is_letter = letters[points]
    at = np.flatnonzero(is_letter)
    code = np.where(is_letter, points, 0).astype(np.uint64)
    mixed = (code[at - 1] * 0x9E3779B97F4A7C15) ^ (code[at] * 0xC2B2AE3D27D4EB4F) ^ (code[at + 1] * 0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(29)
    bucket = ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)).astype(np.int64)
    first = np.flatnonzero(~is_letter[at - 1])
    return bucket, first, rows[at[first] - 1]


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-probabilities (``BUCKETS`` x languages) from all
    rows with ``text`` and ``lang``; rows with a null in either are skipped.

    Tasks count; the driver receives one sum per bucket and language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, totals = _letters(), {}
        for batch in batches:
            texts, langs = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), object)
            for lo, hi in _chunks(texts):
                for lang in set(langs[lo:hi]):
                    own = [t for t, x in zip(texts[lo:hi], langs[lo:hi]) if x == lang]
                    found = np.bincount(trigrams(own, letters)[0], minlength=BUCKETS)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(found[used])],
                ["lang", "bucket", "n"],
            )

    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    counted = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    langs = sorted(found["lang"].unique())
    table = np.full((BUCKETS, len(langs)), 0.5)
    table[found["bucket"].to_numpy(), found["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy(int)] += found["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def _shares(likelihood: np.ndarray, words: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood shares of the allowed languages in each document (languages x
    documents), and the log-likelihood.

    ``likelihood``: languages x words, document by document; ``words``: how many each
    document has, at least one.
    """
    starts = np.cumsum(words) - words
    share = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(ROUNDS):
        joint = np.repeat(share, words, axis=1)
        joint *= likelihood
        joint /= joint.sum(axis=0)
        share = np.add.reduceat(joint, starts, axis=1)
        share /= words
    total = np.einsum("ij,ij->j", np.repeat(share, words, axis=1), likelihood)
    return share, np.add.reduceat(np.log(total, dtype=np.float64), starts)


def mixtures(word_logs: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """Language shares of each document (documents x languages) under the penalised
    likelihood; a row of zeros for a document without words.

    The languages are ranked by their share in the mixture of all and added in that order
    for as long as each gains more than its penalty.  The mixture of all bounds what any
    set can gain, so most documents are settled by their best single language.
    """
    k = word_logs.shape[1]
    result = np.zeros((docs, k))
    words = np.bincount(doc, minlength=docs)
    present = np.flatnonzero(words)
    if not len(present):
        return result
    words = words[present]
    logs = np.ascontiguousarray(word_logs.T)
    logs = np.maximum(logs - logs.max(axis=0), -30)  # relative to each word's best language
    likelihood = np.exp(logs)
    full, most = _shares(likelihood, words, np.ones((k, len(words))))
    single = np.add.reduceat(logs, np.cumsum(words) - words, axis=1, dtype=np.float64)
    best = np.zeros((k, len(words)))
    best[single.argmax(axis=0), np.arange(len(words))] = 1
    total, penalty = single.max(axis=0), PENALTY * np.log(np.maximum(words, 2))
    rank = np.argsort(np.argsort(-full, axis=0, kind="stable"), axis=0)
    growing = np.flatnonzero(most - total > penalty)
    for size in range(2, k + 1):
        if not len(growing):
            break
        pick = np.isin(np.repeat(np.arange(len(words)), words), growing)
        share, gained = _shares(likelihood[:, pick], words[growing], rank[:, growing] < size)
        better = gained - total[growing] > penalty[growing]
        growing, share, gained = growing[better], share[:, better], gained[better]
        best[:, growing], total[growing] = share, gained
    result[present] = best.T
    return result


def identify_language(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share, 0 to 1) and ``lang_shares`` (all
    languages of the document with their shares).

    A null text or one without letters is ``und`` with score 0.  Equal shares go to the
    language first in the alphabet.  Only ``text`` is looked at, all of it.
    """
    added = StructType().add("lang_pred", "string").add("score", "double").add("lang_shares", MapType(StringType(), DoubleType()))
    kept = [f for f in docs.schema.fields if f.name not in added.names]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, table = _letters(), shared.value
        for batch in batches:
            texts, found = batch["text"].to_pylist(), []
            for lo, hi in _chunks(texts):
                if not langs:
                    found += [np.zeros(1)] * (hi - lo)
                    continue
                bucket, first, row = trigrams(texts[lo:hi], letters)
                logs = np.add.reduceat(table[bucket], first, axis=0) if len(first) else np.zeros((0, len(langs)))
                found += list(mixtures(logs, row, hi - lo))
            best = [int(np.argmax(x)) if x.any() else -1 for x in found]
            columns = [
                pa.array([langs[b] if b >= 0 else UNKNOWN for b in best], pa.string()),
                pa.array([min(1.0, float(x[b])) if b >= 0 else 0.0 for x, b in zip(found, best)], pa.float64()),
                pa.array([[(langs[j], float(x[j])) for j in np.flatnonzero(x > 1e-6)] for x in found],
                         pa.map_(pa.string(), pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch[f.name] for f in kept] + columns, [f.name for f in kept] + ["lang_pred", "score", "lang_shares"]
            )

    return docs.mapInArrow(predict, StructType(kept + added.fields))
