"""Tables of several files, wrong clocks, odd text and session settings change no result."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from telesight.operators import keywords, learning, live, viewing
from telesight.plans import queries
from telesight.plans.incremental import IncrementalProfile
from telesight.sources import search as search_source
from telesight.streaming import jobs


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", ["streaming_viewing_totals", "streaming_keyword_counts_hourly", "streaming_search_dedup"])
def test_stream_reads_a_table_of_several_files(spark, data_root, tmp_dir, name):
    root = os.path.join(data_root, "sf0.001")
    for table in ("viewing_log", "search_log"):
        spark.read.parquet(f"{root}/{table}.parquet").repartition(3).write.parquet(f"{tmp_dir}/{table}.parquet")
    job = getattr(queries, name)
    columns = ["event_id"] if name == "streaming_search_dedup" else job(spark, root).columns
    assert rows(job(spark, root).select(*columns)) == rows(job(spark, tmp_dir).select(*columns))


def test_hourly_counts_survive_a_clock_that_is_ahead(spark, tmp_dir):
    schema = "event_id string, source_day string, event_time timestamp_ntz, user_id string, keyword string, platform string, network_type string"
    at = datetime.datetime(2022, 6, 1, 10, 40)
    for i, time in enumerate([at + datetime.timedelta(days=40), at, at]):
        spark.createDataFrame([(str(i), "20220601", time, "1", "news", "web", "4g")], schema).write.mode("append").parquet(f"{tmp_dir}/in")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        stream = jobs.search_stream(spark, f"{tmp_dir}/in", max_files_per_trigger=1)
        found = jobs.keyword_counts_hourly_stream(stream, jobs.StreamPaths(f"{tmp_dir}/out")).read().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {(r.window_start, r.searches) for r in found} == {
        (datetime.datetime(2022, 6, 1, 10), 2), (datetime.datetime(2022, 7, 11, 10), 1)
    }


def test_model_calls_use_several_tasks(spark):
    keywords = spark.range(900).select(F.concat(F.lit("title "), "id").alias("keyword"))
    calls = live.classify_keywords_live(keywords, live.rules_backend, run_id="x")
    found = calls.withColumn("task", F.spark_partition_id()).agg(F.countDistinct("task"), F.sum(F.size("keywords"))).first()
    assert found[0] == 8 and found[1] == 900


def test_holdout_does_not_depend_on_partitions(spark):
    labels = spark.range(500).select(F.col("id").cast("string").alias("keyword"))
    held = [rows(learning.split_keywords(labels.repartition(n))[1]) for n in (2, 7)]
    assert held[0] == held[1] and 60 < len(held[0]) < 140


def test_days_that_are_no_date_are_ignored(spark, tmp_dir):
    for day in ("20220601", "20229999"):
        spark.createDataFrame([("a", None, "1", "x", "web", "4g")], search_source.SEARCH_SCHEMA).write.parquet(f"{tmp_dir}/{day}")
    assert [r.source_day for r in search_source.read_search_files(spark, tmp_dir).collect()] == ["20220601"]


def test_day_sent_again_without_records_loses_its_totals(spark, data_root, tmp_dir):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "viewing_log.parquet"))
    job = IncrementalProfile(spark, tmp_dir)
    job.process(raw, job.days)
    left = raw.where(F.col("source_file") != "20220405.json")
    job.process(left, ["20220405"])
    assert rows(job.publish()) == rows(viewing.viewing_profile(left))
    job.process(raw, ["20220405"])
    assert rows(job.publish()) == rows(viewing.viewing_profile(raw))


def test_spelling_clusters_are_chains_of_single_edits(spark):
    words = ["naruto", "narutoo", "narito", "boruto", "x" * 3000, "x" * 3001, "frozen", "frozen", None, "abcd", "abce"]
    search = spark.createDataFrame([(w,) for w in words], "keyword string")
    found = {r.normal_form[:9]: (r.cluster[:9], r.cluster_size) for r in keywords.keyword_spelling_clusters(search).collect()
             if len(r.normal_form) < 3001}
    assert found == {"naruto": ("narito", 3), "narutoo": ("narito", 3), "narito": ("narito", 3), "boruto": ("boruto", 1),
                     "x" * 9: ("x" * 9, 2), "frozen": ("frozen", 1)}
