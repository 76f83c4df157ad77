"""Classifying keywords with a caller-supplied language model, inside Spark tasks.

Distinct keywords are spread over ``partitions`` tasks; each task cuts its
keywords into batches of 50 as they stream in and calls the model on a small
thread pool, so the number of calls in flight is at most
``partitions * threads`` and a task holds at most ``threads`` batches.  A backend is
built on the executor from a picklable factory, once per task.  A call that
raises, or whose reply holds no usable JSON object, is retried with the same
batch up to ``max_attempts`` times.  Every attempt becomes one row shaped like a
recorded model call (``call_id, run_id, called_at, keywords, attempt, reply,
error``), so live results feed the same parsing and dictionary code as
recorded ones.

Because a retried or repeated Spark task would call the model again, callers
write these rows once (:func:`record_calls`) and read them back before use.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight import vocab
from telesight.functions.replies import decode_object

Backend = Callable[[list[str]], str]
BackendFactory = Callable[[], Backend]

CALL_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("called_at", T.TimestampNTZType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])


def build_prompt(keywords: list[str]) -> str:
    """Instruction for a chat model: one genre from the fixed list for each search text."""
    genres = ", ".join(vocab.GENRES)
    hints = "; ".join(f"'{needle}' suggests {genre}" for needle, genre in vocab.SUBSTRING_GENRES)
    listing = json.dumps(keywords, ensure_ascii=False)
    return (
        "You label what viewers of a TV service searched for. Each text may be misspelt, "
        "written without accents or spaces, abbreviated, or only related to a title. "
        f"Choose exactly one genre for each text from: {genres}. "
        f"Hints: {hints}; a country, football club or sports event suggests Sports or News; "
        "a Vietnamese, Chinese or Korean drama title suggests Drama, C Drama or K Drama. "
        "Answer with one JSON object only, whose keys are the texts exactly as given and whose "
        f"values are genres.\nTexts: {listing}"
    )


def chat_backend(complete: Callable[[str], str]) -> Backend:
    """A backend from a function that sends one prompt to a chat model and returns its text."""

    def call(keywords: list[str]) -> str:
        return complete(build_prompt(keywords))

    return call


def rules_backend() -> Backend:
    """Offline stand-in for a model: answers every batch with the offline rule genres."""
    exact = vocab.EXACT_KEYWORD_GENRES

    def genre(keyword: str) -> str:
        if keyword in exact:
            return exact[keyword]
        lowered = keyword.lower()
        for needle, g in vocab.SUBSTRING_GENRES:
            if needle in lowered:
                return g
        return vocab.FALLBACK_GENRE

    def call(keywords: list[str]) -> str:
        return json.dumps({k: genre(k) for k in keywords}, ensure_ascii=False)

    return call


def _usable(reply: str | None) -> bool:
    if reply is None:
        return False
    start, end = reply.find("{"), reply.rfind("}")
    return start != -1 and end >= start and decode_object(reply[start:end + 1]) is not None


def _call_id(run_id: str, keywords: list[str], attempt: int) -> int:
    digest = hashlib.blake2b(json.dumps([run_id, keywords, attempt], ensure_ascii=False).encode("utf-8"), digest_size=8)
    return int.from_bytes(digest.digest(), "big") & ((1 << 63) - 1)


def _calls_for_batch(backend: Backend, run_id: str, batch: list[str], max_attempts: int) -> list[tuple]:
    rows = []
    for attempt in range(1, max_attempts + 1):
        reply, error = None, None
        try:
            reply = backend(list(batch))
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        rows.append((_call_id(run_id, batch, attempt), run_id, datetime.now(), list(batch), attempt, reply, error))
        if error is None and _usable(reply):
            break
    return rows


def _classify_partition(factory: BackendFactory, run_id: str, batch_size: int, max_attempts: int, threads: int):
    """Per task: cut the incoming keywords into batches and call the model on a
    thread pool, ``threads`` batches at a time, so memory holds at most that many
    batches whatever the task's share of keywords."""
    columns = [f.name for f in CALL_SCHEMA.fields]

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[list[str]]:
        pending: list[str] = []
        for pdf in frames:
            for keyword in pdf["keyword"].tolist():
                pending.append(keyword)
                if len(pending) == batch_size:
                    yield pending
                    pending = []
        if pending:
            yield pending

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = None
        wave: list[list[str]] = []
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for batch in batches(frames):
                wave.append(batch)
                if len(wave) < max(1, threads):
                    continue
                backend = backend or factory()
                yield _wave_frame(pool, backend, wave, run_id, max_attempts, columns)
                wave = []
            if wave:
                backend = backend or factory()
                yield _wave_frame(pool, backend, wave, run_id, max_attempts, columns)

    return run


def _wave_frame(pool, backend, wave, run_id, max_attempts, columns) -> pd.DataFrame:
    results = pool.map(lambda b: _calls_for_batch(backend, run_id, b, max_attempts), wave)
    return pd.DataFrame([row for rows in results for row in rows], columns=columns)


def classify_keywords_live(
    keywords: DataFrame,
    backend_factory: BackendFactory,
    run_id: str,
    batch_size: int = vocab.MODEL_BATCH_SIZE,
    max_attempts: int = 3,
    partitions: int = 8,
    threads: int = 4,
) -> DataFrame:
    """Model calls for the distinct non-null values of ``keywords.keyword``.

    Each distinct keyword is sent in exactly one batch (plus its retries); an
    empty input makes no call.  ``partitions`` times ``threads`` bounds the calls
    in flight, whatever the session's settings.
    """
    distinct = keywords.select("keyword").where(F.col("keyword").isNotNull()).distinct()
    # A range partitioning with its own number is neither dropped nor merged by the optimiser.
    spread = distinct.repartitionByRange(partitions, "keyword").sortWithinPartitions("keyword")
    return spread.mapInPandas(
        _classify_partition(backend_factory, run_id, batch_size, max_attempts, threads), CALL_SCHEMA
    )


def record_calls(calls: DataFrame, path: str) -> DataFrame:
    """Append model calls to a stored table once and return the stored rows."""
    calls.write.mode("append").parquet(path)
    return calls.sparkSession.read.parquet(path)
