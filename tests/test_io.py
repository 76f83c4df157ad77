"""Sources and sinks: daily files, CSV fidelity, per-period overwrite, tables kept by key and publishing."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight.operators import search as S
from telesight.sources.search import read_search_files
from telesight.sources.keyed import KeyedTable
from telesight.sources.viewing import day_range, read_viewing_files


def write_lines(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def record(contract, app, duration, doc="d", **extra):
    return json.dumps({"_index": "history", "_id": doc, "_source": {"Contract": contract, "AppName": app,
                                                                      "TotalDuration": duration, **extra}})


@pytest.fixture()
def viewing_dir(tmp_dir):
    root = os.path.join(tmp_dir, "viewing")
    os.makedirs(root)
    write_lines(os.path.join(root, "20220430.json"), [record("A", "CHANNEL", 1, "a1"), "not json", record("B", "VOD", 2, "b1")])
    # the next day adds a payload field and lacks another
    write_lines(os.path.join(root, "20220501.json"), [json.dumps({"_id": "a2", "_source": {
        "Contract": "A", "TotalDuration": 5, "AppName": "SPORT", "Extra": "x"}}),
        json.dumps({"_id": "c1", "_source": {"Contract": "C", "AppName": "RELAX"}})])
    write_lines(os.path.join(root, "20220502.json"), [record("A", "CHANNEL", 4, "a3")])
    write_lines(os.path.join(root, "notes.txt"), ["stray"])
    return root


def test_day_range():
    assert day_range("20220430", "20220502") == ["20220430", "20220501", "20220502"]
    with pytest.raises(ValueError):
        day_range("20220502", "20220430")
    with pytest.raises(ValueError):
        day_range("2022-04-30", "20220502")


def test_json_range_reads_its_files_with_dates(spark, viewing_dir):
    raw = read_viewing_files(spark, viewing_dir, "20220430", "20220501")
    rows = raw.select("_id", "_source.Contract", "_source.AppName", "_source.TotalDuration", "source_file").collect()
    assert sorted((r[0] or "", r[4]) for r in rows) == [
        ("", "20220430.json"), ("a1", "20220430.json"), ("a2", "20220501.json"),
        ("b1", "20220430.json"), ("c1", "20220501.json")]
    corrupt = [r for r in rows if r[0] is None]
    assert len(corrupt) == 1 and corrupt[0][1] is None
    drift = {r[0]: (r[2], r[3]) for r in rows if r[0] in ("a2", "c1")}
    assert drift == {"a2": ("SPORT", 5), "c1": ("RELAX", None)}


def test_json_missing_day_fails_unless_skipped(spark, viewing_dir):
    with pytest.raises(Exception):
        read_viewing_files(spark, viewing_dir, "20220502", "20220504").count()
    raw = read_viewing_files(spark, viewing_dir, "20220502", "20220504", skip_missing=True)
    assert raw.count() == 1


def test_json_folder_ignores_stray_entries(spark, viewing_dir):
    raw = read_viewing_files(spark, viewing_dir)
    assert raw.count() == 6
    assert {r["source_file"] for r in raw.collect()} == {"20220430.json", "20220501.json", "20220502.json"}


SEARCH_ROWS = [
    ("e1", None, "u1", "VTV3", "web", "wifi"),
    ("e2", None, "u1", "VTV3", "web", "wifi"),
    ("e3", None, "u2", "love", "ios", "4g"),
]


def test_search_days_from_paths(spark, tmp_dir):
    root = os.path.join(tmp_dir, "search")
    schema = "event_id string, event_time timestamp_ntz, user_id string, keyword string, platform string, network_type string"
    df = spark.createDataFrame(SEARCH_ROWS, schema)
    # July written first: listing order must not matter
    df.limit(1).write.parquet(os.path.join(root, "20220701"))
    df.write.parquet(os.path.join(root, "20220615"))
    df.write.parquet(os.path.join(root, "misc"))
    got = read_search_files(spark, root)
    days = sorted((r["source_day"], r["event_id"]) for r in got.collect())
    assert days == [("20220615", "e1"), ("20220615", "e2"), ("20220615", "e3"), ("20220701", "e1")]
    top = {(r["period"], r["user_id"]): r["most_search"] for r in S.monthly_top_keyword(got).collect()}
    assert top == {("202206", "u1"): "VTV3", ("202206", "u2"): "love", ("202207", "u1"): "VTV3"}


TRICKY = [
    ("202206", "007", "  padded  "),
    ("202206", "008", ""),
    ("202206", "009", None),
    ("202206", None, 'quote "and", comma'),
    ("202207", "010", "line\nbreak"),
    ("202207", "011", "\\N literal? no: text"),
]


def test_upsert_replaces_by_key_and_rewrites_only_its_folders(spark, tmp_dir):
    first = spark.range(200).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    table = KeyedTable(spark, os.path.join(tmp_dir, "keyed"), first.schema, keys=["k"])
    assert table.read().collect() == []
    table.upsert(first.limit(0))
    assert table.read().collect() == []
    table.upsert(first)

    def files():
        return {os.path.join(at, f) for at, _, names in os.walk(table.path) for f in names if f.endswith(".parquet")}

    before = files()
    change = spark.createDataFrame([(None, 3), ("7", 4)], "k string, v int")
    for _ in range(2):  # a replayed batch changes nothing
        table.upsert(change)
        expected = {str(i): 1 for i in range(200)} | {"7": 4, None: 3}
        rows = table.read().collect()
        assert len(rows) == 201 and {r.k: r.v for r in rows} == expected
    assert len(before) == 32 and len(before & files()) >= 30
    assert {r.k for r in table.read_like(change).collect()} == {None, "7"}


def test_upsert_finishes_what_a_stopped_run_left(spark, tmp_dir, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    table = KeyedTable(spark, os.path.join(tmp_dir, "keyed"), rows.schema, keys=["k"])
    with monkeypatch.context() as stopped:
        stopped.setattr(KeyedTable, "_put_in_place", lambda self: None)
        table.upsert(rows)
    assert table.read().count() == 0
    table.upsert(spark.createDataFrame([("b", 3)], "k string, v int"))
    assert {r.k: r.v for r in table.read().collect()} == {"a": 1, "b": 3}


def test_incremental_profile_resubmit_and_resume(spark, data_root, tmp_dir):
    from telesight.operators import viewing as V
    from telesight.plans.incremental import IncrementalProfile

    raw = spark.read.parquet(os.path.join(data_root, "odd", "viewing_log.parquet"))
    store = os.path.join(tmp_dir, "incremental")
    job = IncrementalProfile(spark, store)
    job.process(raw, ["20220410", "20220402", "20220420"])
    job.process(raw, ["20220402", "20220403"])
    assert job.processed_days() == ["20220402", "20220403", "20220410", "20220420"]
    # a new instance stands for a restart: it resumes from the stored record
    again = IncrementalProfile(spark, store)
    batches = again.resume(raw, batch_size=10)
    assert sum(len(b) for b in batches) == 26
    again.process(raw, ["20220415"])
    expected = sorted(V.viewing_profile(raw).collect(), key=str)
    assert sorted(again.publish().collect(), key=str) == expected


def test_union_by_name_aligns_drifted_days(spark):
    from telesight.sources.tables import union_by_name

    day1 = spark.createDataFrame([("A", "VOD", 1)], "Contract string, AppName string, TotalDuration bigint")
    day2 = spark.createDataFrame([(2, "B", "x")], "TotalDuration bigint, Contract string, Extra string")
    got = union_by_name([day1, day2]).collect()
    assert [(r["Contract"], r["AppName"], r["TotalDuration"], r["Extra"]) for r in got] == [
        ("A", "VOD", 1, None), ("B", None, 2, "x")]


def test_all_days_missing_and_skipped_gives_empty_profile(spark, viewing_dir):
    from telesight.operators import viewing as V
    from telesight.sources.viewing import RAW_VIEWING_SCHEMA

    before = RAW_VIEWING_SCHEMA.fieldNames()
    for _ in range(2):
        raw = read_viewing_files(spark, viewing_dir, "20220601", "20220603", skip_missing=True)
        assert raw.count() == 0
    assert RAW_VIEWING_SCHEMA.fieldNames() == before
    assert V.viewing_profile(raw, "20220601", "20220603").count() == 0
