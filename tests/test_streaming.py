"""Streaming jobs fed daily files in two batches with a restart equal the batch jobs."""

import os
import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from telesight.operators import quality as QL
from telesight.operators import search as S
from telesight.operators import viewing as V
from telesight.streaming import jobs as ST


def split_by(table_path, column, out_dir, names):
    """Write one Parquet file per distinct value of ``column``; return the file names."""
    table = pq.read_table(table_path)
    written = []
    for value in sorted(set(table.column(column).to_pylist()), key=str):
        part = table.filter(pc.equal(table.column(column), value))
        name = names(value)
        pq.write_table(part, os.path.join(out_dir, name))
        written.append(name)
    return written


def staged(src_dir, files, dest_dir, names):
    for name in names:
        os.link(os.path.join(src_dir, name), os.path.join(dest_dir, name))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def daily_files(spark, data_root, tmp_path_factory):
    base = tmp_path_factory.mktemp("daily")
    root = os.path.join(data_root, "sf0.001")
    viewing_dir = os.path.join(base, "viewing_all")
    search_dir = os.path.join(base, "search_all")
    os.makedirs(viewing_dir)
    os.makedirs(search_dir)
    viewing = split_by(os.path.join(root, "viewing_log.parquet"), "source_file", viewing_dir,
                       lambda v: f"{v[:8]}.parquet")
    search = split_by(os.path.join(root, "search_log.parquet"), "source_day", search_dir,
                      lambda v: f"{v}.parquet")
    return root, base, viewing_dir, viewing, search_dir, search


def run_twice(base, name, src_dir, files, start_job, shuffle=True):
    """Stage half of the files, run, stage the rest, run again with the same checkpoint."""
    order = list(files)
    if shuffle:
        random.Random(7).shuffle(order)
    feed = os.path.join(base, f"feed_{name}")
    os.makedirs(feed)
    paths = ST.StreamPaths(os.path.join(base, f"work_{name}"))
    half = len(order) // 2
    staged(src_dir, files, feed, order[:half])
    start_job(feed, paths)
    staged(src_dir, files, feed, order[half:])
    return start_job(feed, paths)


def test_streaming_viewing_profile(spark, daily_files):
    root, base, vdir, vfiles, _, _ = daily_files

    def job(feed, paths):
        return ST.viewing_profile_stream(ST.viewing_stream(spark, feed, max_files_per_trigger=5), paths)

    table = run_twice(base, "profile", vdir, vfiles, job)
    expected = V.viewing_profile(spark.read.parquet(os.path.join(root, "viewing_log.parquet")))
    assert rows(table.read()) == rows(expected)


def test_streaming_daily_active_and_totals(spark, daily_files):
    root, base, vdir, vfiles, _, _ = daily_files
    raw = spark.read.parquet(os.path.join(root, "viewing_log.parquet"))
    days = run_twice(base, "days", vdir, vfiles,
                     lambda feed, paths: ST.daily_active_contracts_stream(ST.viewing_stream(spark, feed), paths))
    assert rows(days.read().select("event_date", "contracts", "records")) == rows(V.daily_active_contracts(raw))
    totals = run_twice(base, "totals", vdir, vfiles,
                       lambda feed, paths: ST.viewing_totals_stream(ST.viewing_stream(spark, feed), paths))
    from telesight.sources.viewing import flatten

    expected = flatten(raw).groupBy("contract").agg(
        F.count(F.lit(1)).alias("records"), F.sum("total_duration").alias("total_duration"),
        F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day"))
    assert rows(totals.read()) == rows(expected)


def test_streaming_search_jobs(spark, daily_files):
    root, base, _, _, sdir, sfiles = daily_files
    search = spark.read.parquet(os.path.join(root, "search_log.parquet"))
    top = run_twice(base, "top", sdir, sfiles,
                    lambda feed, paths: ST.top_keyword_stream(ST.search_stream(spark, feed, max_files_per_trigger=7), paths))
    assert rows(top.read()) == rows(S.monthly_top_keyword(search))
    late = run_twice(base, "late", sdir, sfiles,
                     lambda feed, paths: ST.late_event_monitor_stream(ST.search_stream(spark, feed), paths))
    assert rows(late.read()) == rows(QL.late_search_events(search))
    dedup_dirs = []

    def dedup(feed, paths):
        out = ST.search_dedup_stream(ST.search_stream(spark, feed, max_files_per_trigger=9), paths)
        dedup_dirs.append(out)
        return out

    out = run_twice(base, "dedup", sdir, sfiles, dedup)
    emitted = spark.read.parquet(out)
    assert emitted.count() == emitted.select("event_id").distinct().count()
    assert rows(emitted) == rows(QL.search_log_dedup(search))


def test_streaming_hourly_counts_in_arrival_order(spark, daily_files):
    root, base, _, _, sdir, sfiles = daily_files
    search = spark.read.parquet(os.path.join(root, "search_log.parquet"))
    hourly = run_twice(
        base, "hourly", sdir, sorted(sfiles),
        lambda feed, paths: ST.keyword_counts_hourly_stream(ST.search_stream(spark, feed, max_files_per_trigger=3), paths),
        shuffle=False,
    )
    expected = (
        search.where("event_time IS NOT NULL AND keyword IS NOT NULL")
        .groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"), "keyword")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    assert rows(hourly.read()) == rows(expected)


def test_streaming_profile_from_daily_json_files(spark, tmp_path):
    import json

    from tests.test_golden import EXPECTED_PROFILE, GOLDEN_VIEWING

    feed = tmp_path / "json_feed"
    feed.mkdir()
    by_day = {}
    for i, (contract, app, duration, days) in enumerate(GOLDEN_VIEWING):
        for d in days:
            line = json.dumps({"_id": f"{i}-{d}", "_source": {"Contract": contract, "AppName": app, "TotalDuration": duration}})
            by_day.setdefault(f"202204{d:02d}.json", []).append(line)
    names = sorted(by_day)
    paths = ST.StreamPaths(str(tmp_path / "work"))
    for batch in (names[::2], names[1::2]):
        for name in batch:
            (feed / name).write_text("\n".join(by_day[name]) + "\n", encoding="utf-8")
        table = ST.viewing_profile_stream(ST.viewing_stream(spark, str(feed), file_format="json"), paths)
    got = {r["contract"]: tuple(r)[1:] for r in table.read().collect()}
    assert got == EXPECTED_PROFILE
