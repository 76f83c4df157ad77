"""The command line lists and runs jobs; recommended settings scale with the cluster."""

import os

import pytest

from telesight.__main__ import jobs, main
from telesight.session import checkpoint_root, recommended_conf


def test_cli_writes_a_job_result(spark, data_root, tmp_dir):
    out = os.path.join(tmp_dir, "share")
    main(["activity_share", os.path.join(data_root, "sf0.001"), "--output", out])
    assert {r["active"] for r in spark.read.parquet(out).collect()} <= {"High", "Low"}


def test_cli_passes_the_day_range(spark, data_root, tmp_dir):
    root, out = os.path.join(data_root, "sf0.001"), os.path.join(tmp_dir, "days")
    main(["active_days", root, "--start", "20220410", "--end", "20220412", "--output", out])
    raw = spark.read.parquet(f"{root}/viewing_log.parquet").where("source_file between '20220410.json' and '20220412.json'")
    expected = {}
    for r in raw.where("_source is not null").select("_source.Contract", "source_file").distinct().collect():
        expected[r[0]] = expected.get(r[0], 0) + 1
    found = {r[0]: r[1] for r in spark.read.parquet(out).collect()}
    assert expected and {c: n for c, n in found.items() if c} == {c: n for c, n in expected.items() if c}


def test_cli_publishes_raw_search_files(spark, tmp_dir):
    logs, out = os.path.join(tmp_dir, "search"), os.path.join(tmp_dir, "published")
    rows = spark.sql("select 'e' event_id, timestamp_ntz'2023-01-02 10:00:00' event_time, '1' user_id, 'film' keyword, 'web' platform, 'wifi' network_type")
    rows.write.parquet(f"{logs}/20230102")
    main(["publish_monthly_top_keyword", logs, "--output", out])
    assert any("202301" in name for name in os.listdir(out))


def test_cli_refuses_options_a_job_does_not_take():
    for line in (["keyword_counts", "/data", "--k", "3"], ["publish_viewing_profile", "/logs"]):
        with pytest.raises(SystemExit):
            main(line)


def test_recommended_conf_scales_with_slots():
    small, large = recommended_conf(10, 4), recommended_conf(1000, 4)
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * int(small["spark.sql.shuffle.partitions"])
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_checkpoint_root_reads_the_session(spark):
    assert checkpoint_root(spark)
