"""Model replies: per-keyword genres and statuses, call audits and the keyword dictionary.

A recorded call has ``call_id, run_id, called_at, keywords, attempt, reply, error``.
Each sent keyword gets a status:

* ``failed``   the call raised (``error`` set) or returned nothing;
* ``unparsed`` no ``{...}`` span, or the span is not one valid JSON object;
* ``missing``  the object has no key equal to the keyword (exact text);
* ``invalid``  the value is not exactly one of the 14 genres (JSON null included);
* ``ok``       the value is a genre.

Every status but ``ok`` gives the genre ``Other``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight import vocab
from telesight.functions.genres import is_valid_genre
from telesight.functions.replies import object_text, parse_json_object


def parsed_calls(replies: DataFrame) -> DataFrame:
    """Calls with ``call_status`` and the decoded object as parallel ``keys``/``values``."""
    failed = F.col("error").isNotNull() | F.col("reply").isNull()
    with_obj = replies.withColumn(
        "obj", F.when(~failed, parse_json_object(object_text(F.col("reply"))))
    )
    status = (
        F.when(failed, F.lit("failed"))
        .when(F.col("obj.keys").isNull(), F.lit("unparsed"))
        .otherwise(F.lit("parsed"))
    )
    return with_obj.select(
        "call_id", "run_id", "called_at", "keywords", "attempt",
        status.alias("call_status"),
        F.col("obj.keys").alias("keys"),
        F.col("obj.values").alias("values"),
    )


def keyword_answers(calls: DataFrame) -> DataFrame:
    """One row per call and 1-based position in ``keywords``, with genre and status."""
    exploded = calls.select(
        "call_id", "called_at", "call_status", "keys", "values",
        F.posexplode("keywords").alias("pos0", "keyword"),
    )
    idx = F.array_position(F.col("keys"), F.col("keyword"))
    value = F.when(idx > 0, F.element_at(F.col("values"), idx.cast("int")))
    status = (
        F.when(F.col("call_status") != "parsed", F.col("call_status"))
        .when(idx == 0, F.lit("missing"))
        .when(~is_valid_genre(value), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
    with_status = exploded.select(
        "call_id", "called_at",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "keyword",
        value.alias("value"),
        status.alias("status"),
    )
    return with_status.select(
        "call_id", "called_at", "position", "keyword",
        F.when(F.col("status") == "ok", F.col("value")).otherwise(F.lit(vocab.FALLBACK_GENRE)).alias("genre"),
        "status",
    )


def parse_model_reply(replies: DataFrame) -> DataFrame:
    """Genre and status of every keyword position of every call."""
    return keyword_answers(parsed_calls(replies)).select("call_id", "position", "keyword", "genre", "status")


def model_reply_audit(replies: DataFrame) -> DataFrame:
    """Per call: whether the reply was usable and how many answers were ok, missing or invalid."""
    calls = parsed_calls(replies)
    answers = keyword_answers(calls).groupBy("call_id").agg(
        F.count_if(F.col("status") == "ok").cast("int").alias("ok"),
        F.count_if(F.col("status") == "missing").cast("int").alias("missing"),
        F.count_if(F.col("status") == "invalid").cast("int").alias("invalid"),
    )
    extra = F.when(
        F.col("call_status") == "parsed",
        F.size(F.array_except(F.col("keys"), F.col("keywords"))),
    ).otherwise(F.lit(0))
    per_call = calls.select(
        "call_id", "run_id", "attempt", "call_status",
        F.size("keywords").cast("int").alias("keywords"),
        extra.cast("int").alias("extra_keys"),
    )
    return per_call.join(answers, "call_id", "left").select(
        "call_id", "run_id", "attempt", "call_status", "keywords",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("ok", "missing", "invalid")],
        "extra_keys",
    )


def retry_effectiveness(replies: DataFrame) -> DataFrame:
    """Calls and keywords sent per attempt number and call status."""
    return (
        parsed_calls(replies)
        .groupBy("attempt", "call_status")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum(F.size("keywords")).cast("bigint").alias("keywords"))
    )


DICTIONARY_COLUMNS = ("keyword", "genre", "status", "call_id")


def _choice_key() -> F.Column:
    """Preference among a keyword's answers: ok first, then later call, then larger call id."""
    return F.struct(
        (F.col("status") == "ok").alias("is_ok"),
        F.col("called_at").alias("called_at"),
        F.col("call_id").alias("call_id"),
        F.col("genre").alias("genre"),
        F.col("status").alias("status"),
    )


def best_answers(answers: DataFrame) -> DataFrame:
    """One row per keyword: the preferred answer, with ``called_at`` kept for later merges.

    Choosing the maximum of a total order is associative, commutative and
    idempotent, so merging calls in batches, in any order and with repeats, gives
    the same dictionary as one pass over all calls.
    """
    best = answers.groupBy("keyword").agg(F.max(_choice_key()).alias("b"))
    return best.select(
        "keyword",
        F.col("b.genre").alias("genre"),
        F.col("b.status").alias("status"),
        F.col("b.call_id").alias("call_id"),
        F.col("b.called_at").alias("called_at"),
    )


def keyword_dictionary(replies: DataFrame) -> DataFrame:
    """One genre per keyword from all recorded calls (see :func:`best_answers`)."""
    return best_answers(keyword_answers(parsed_calls(replies)))


def merge_dictionary(stored: DataFrame | None, replies: DataFrame) -> DataFrame:
    """The stored dictionary (with ``called_at``) merged with new calls."""
    fresh = keyword_answers(parsed_calls(replies)).select("keyword", "genre", "status", "call_id", "called_at")
    if stored is None:
        return best_answers(fresh)
    return best_answers(stored.select(*fresh.columns).unionByName(fresh))
