"""Reply parsing, call audits and the keyword dictionary, checked against plain Python."""

import json
import os

import pytest
from pyspark.sql import types as T

from telesight import vocab
from telesight.operators import replies as R

REPLY_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("called_at", T.TimestampNTZType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])


def expected_answers(keywords, reply, error):
    """Plain-Python statement of the reply rules."""
    if error is not None or reply is None:
        return [("Other", "failed")] * len(keywords)
    start, end = reply.find("{"), reply.rfind("}")
    parsed = None
    if start != -1 and end != -1 and end >= start:
        try:
            pairs = json.loads(reply[start:end + 1], object_pairs_hook=lambda kv: kv,
                               parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            if isinstance(pairs, list):
                parsed = {}
                for k, v in pairs:
                    parsed.setdefault(k, v)
        except ValueError:
            parsed = None
    if parsed is None:
        return [("Other", "unparsed")] * len(keywords)
    out = []
    for kw in keywords:
        if kw not in parsed:
            out.append(("Other", "missing"))
        elif isinstance(parsed[kw], str) and parsed[kw] in vocab.GENRES:
            out.append((parsed[kw], "ok"))
        else:
            out.append(("Other", "invalid"))
    return out


CASES = [
    ('{"a": "Drama", "b": "News"}', None, [("Drama", "ok"), ("News", "ok")]),
    ('Here: {"a": "Drama"} done', None, [("Drama", "ok"), ("Other", "missing")]),
    ('{"a": "Drama", "z": "Music"}', None, [("Drama", "ok"), ("Other", "missing")]),
    ("no json", None, [("Other", "unparsed")] * 2),
    ("{bad}", None, [("Other", "unparsed")] * 2),
    ('{"a": "Fantasy", "b": null}', None, [("Other", "invalid")] * 2),
    (None, "APITimeoutError: made up for the test", [("Other", "failed")] * 2),
    ('{"a": "Drama", "a": "News", "b": 3}', None, [("Drama", "ok"), ("Other", "invalid")]),
    ('} {"a": "Drama"}', None, [("Drama", "ok"), ("Other", "missing")]),
    ("}{", None, [("Other", "unparsed")] * 2),
    ('{"a": NaN}', None, [("Other", "unparsed")] * 2),
    ("", None, [("Other", "unparsed")] * 2),
]


def test_reply_cases(spark):
    rows = [(i, "202206", None, ["a", "b"], 1, reply, err) for i, (reply, err, _) in enumerate(CASES)]
    got = R.parse_model_reply(spark.createDataFrame(rows, REPLY_SCHEMA)).collect()
    by_call = {}
    for r in got:
        by_call.setdefault(r["call_id"], {})[r["position"]] = (r["genre"], r["status"])
    for i, (_, _, expected) in enumerate(CASES):
        assert [by_call[i][p] for p in (1, 2)] == expected, CASES[i]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python_on_recorded_calls(spark, data_root, folder):
    replies = spark.read.parquet(os.path.join(data_root, folder, "model_replies.parquet"))
    got = {(r["call_id"], r["position"]): (r["keyword"], r["genre"], r["status"])
           for r in R.parse_model_reply(replies).collect()}
    expected = {}
    for row in replies.collect():
        for pos, (kw, ans) in enumerate(zip(row["keywords"], expected_answers(row["keywords"], row["reply"], row["error"])), 1):
            expected[(row["call_id"], pos)] = (kw, *ans)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dictionary_and_audit_match_python(spark, data_root, folder):
    replies = spark.read.parquet(os.path.join(data_root, folder, "model_replies.parquet"))
    calls = replies.collect()
    best = {}
    audit = {}
    for row in calls:
        answers = expected_answers(row["keywords"], row["reply"], row["error"])
        statuses = [s for _, s in answers]
        if row["error"] is not None or row["reply"] is None:
            call_status = "failed"
        else:
            call_status = _object_status(row["reply"])
        audit[row["call_id"]] = (call_status, statuses.count("ok"), statuses.count("missing"), statuses.count("invalid"))
        for kw, (genre, status) in zip(row["keywords"], answers):
            key = (status == "ok", row["called_at"], row["call_id"])
            if kw not in best or key > best[kw][0]:
                best[kw] = (key, genre, status, row["call_id"])
    got = {r["keyword"]: (r["genre"], r["status"], r["call_id"]) for r in R.keyword_dictionary(replies).collect()}
    assert got == {k: v[1:] for k, v in best.items()}
    got_audit = {r["call_id"]: (r["call_status"], r["ok"], r["missing"], r["invalid"])
                 for r in R.model_reply_audit(replies).collect()}
    assert got_audit == audit


def _object_status(reply):
    start, end = reply.find("{"), reply.rfind("}")
    if start == -1 or end == -1 or end < start:
        return "unparsed"
    try:
        value = json.loads(reply[start:end + 1], parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "unparsed"
    return "parsed" if isinstance(value, dict) else "unparsed"


def test_dictionary_merge_in_batches_equals_one_pass(spark, data_root):
    replies = spark.read.parquet(os.path.join(data_root, "odd", "model_replies.parquet"))
    whole = sorted(tuple(r) for r in R.keyword_dictionary(replies).collect())
    ids = [r["call_id"] for r in replies.select("call_id").collect()]
    thirds = [ids[i::3] for i in range(3)]
    stored = None
    for part in [thirds[2], thirds[0], thirds[2], thirds[1]]:
        stored = R.merge_dictionary(stored, replies.where(replies.call_id.isin(part)))
        stored = spark.createDataFrame(stored.collect(), stored.schema)
    assert sorted(tuple(r) for r in stored.collect()) == whole


def _python_dictionary(calls):
    best = {}
    for row in calls:
        for kw, (genre, status) in zip(row["keywords"], expected_answers(row["keywords"], row["reply"], row["error"])):
            key = (status == "ok", row["called_at"], row["call_id"])
            if kw not in best or key > best[kw][0]:
                best[kw] = (key, genre, status)
    return {k: (v[1], v[2]) for k, v in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extra_keys_and_retry_counts(spark, data_root, folder):
    replies = spark.read.parquet(os.path.join(data_root, folder, "model_replies.parquet"))
    calls = replies.collect()
    extra, per_attempt = {}, {}
    for row in calls:
        status = "failed" if row["error"] is not None or row["reply"] is None else _object_status(row["reply"])
        n_extra = 0
        if status == "parsed":
            reply = row["reply"]
            obj = json.loads(reply[reply.find("{"):reply.rfind("}") + 1], object_pairs_hook=lambda kv: kv)
            n_extra = len({k for k, _ in obj} - set(row["keywords"]))
        extra[row["call_id"]] = n_extra
        key = (row["attempt"], status)
        calls_n, kw_n = per_attempt.get(key, (0, 0))
        per_attempt[key] = (calls_n + 1, kw_n + len(row["keywords"]))
    from telesight.plans import queries as Q

    root = os.path.join(data_root, folder)
    assert {r["call_id"]: r["extra_keys"] for r in Q.model_reply_audit(spark, root).collect()} == extra
    assert {(r["attempt"], r["call_status"]): (r["calls"], r["keywords"])
            for r in Q.retry_effectiveness(spark, root).collect()} == per_attempt
