"""Live classification with fake model backends: batching, retries, failures and bad replies."""

import json

from pyspark.sql import functions as F

from telesight.operators import live as L
from telesight.operators import replies as R


class Recorder:
    """Fake backend that answers from a script; replies are made up for the test."""

    def __init__(self, script):
        self.script = script

    def __call__(self):
        script = self.script

        def call(batch):
            return script(batch)

        return call


def keywords_frame(spark, n):
    return spark.createDataFrame([(f"kw{i:03d}",) for i in range(n)] + [(None,), ("kw000",)], "keyword string")


def test_batches_of_fifty_and_each_keyword_once(spark):
    calls = L.classify_keywords_live(
        keywords_frame(spark, 120), L.rules_backend, run_id="r", partitions=1, threads=3
    ).collect()
    sizes = sorted(len(c["keywords"]) for c in calls)
    assert sizes == [20, 50, 50]
    sent = [k for c in calls for k in c["keywords"]]
    assert sorted(sent) == [f"kw{i:03d}" for i in range(120)]
    assert all(c["attempt"] == 1 and c["error"] is None for c in calls)


def test_empty_input_makes_no_call(spark):
    calls = L.classify_keywords_live(
        spark.createDataFrame([(None,)], "keyword string"), L.rules_backend, run_id="r", partitions=2
    )
    assert calls.count() == 0


def test_retries_until_usable_then_statuses(spark):
    state = {}

    def flaky(batch):
        key = tuple(batch)
        state[key] = state.get(key, 0) + 1
        if state[key] == 1:
            raise TimeoutError("made up for the test")
        if state[key] == 2:
            return "sorry, no json here"
        return "ok: " + json.dumps({batch[0]: "Drama", batch[1]: "Fantasy"}) + " bye"

    calls = L.classify_keywords_live(
        spark.createDataFrame([("a",), ("b",), ("c",)], "keyword string"),
        Recorder(flaky), run_id="r", partitions=1, threads=1,
    )
    rows = calls.collect()
    assert sorted(r["attempt"] for r in rows) == [1, 2, 3]
    first = [r for r in rows if r["attempt"] == 1][0]
    assert first["reply"] is None and "TimeoutError" in first["error"]
    stored = spark.createDataFrame(rows, L.CALL_SCHEMA)
    got = {r["keyword"]: (r["genre"], r["status"]) for r in R.keyword_dictionary(stored).collect()}
    assert got == {"a": ("Drama", "ok"), "b": ("Other", "invalid"), "c": ("Other", "missing")}


def test_failed_batch_after_all_attempts(spark):
    def broken(batch):
        raise RuntimeError("made up for the test")

    calls = L.classify_keywords_live(
        spark.createDataFrame([("a",)], "keyword string"), Recorder(broken), run_id="r", max_attempts=2, partitions=1,
    )
    got = R.keyword_dictionary(calls).collect()
    assert [(r["keyword"], r["genre"], r["status"]) for r in got] == [("a", "Other", "failed")]


def test_rules_backend_matches_rule_expression(spark, data_root):
    import os

    from telesight.functions.genres import rule_genre

    search = spark.read.parquet(os.path.join(data_root, "odd", "search_log.parquet"))
    calls = L.classify_keywords_live(search, L.rules_backend, run_id="r", partitions=4)
    live = {r["keyword"]: r["genre"] for r in R.keyword_dictionary(calls).collect()}
    rules = {r["keyword"]: r["g"] for r in search.where("keyword IS NOT NULL").select(
        "keyword", rule_genre(F.col("keyword")).alias("g")).distinct().collect()}
    assert live == rules


def test_prompt_lists_genres_and_texts():
    prompt = L.build_prompt(["vtv3 thời sự", "love 2"])
    assert "K Drama" in prompt and '"vtv3 thời sự"' in prompt
