"""Physical plans have the intended shape: pushed filters, pruned columns, no needless shuffles."""

import os

import pytest

from telesight.plans import queries as Q


def plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_viewing_profile_is_one_scan_two_aggregations_no_join(spark, root):
    text = plan(Q.viewing_profile(spark, root))
    assert text.count("FileScan parquet") == 1
    assert "Join" not in text
    assert "Pivot" not in text
    assert text.count("Exchange hashpartitioning") == 2
    assert "PushedFilters: [In(source_file" in text
    assert "ReadSchema: struct<_source:struct<Contract:string,AppName:string,TotalDuration:bigint>,source_file:string>" in text


def test_top_keyword_has_no_range_shuffle_and_combines_map_side(spark, root):
    text = plan(Q.monthly_top_keyword(spark, root))
    assert "rangepartitioning" not in text
    assert "partial_count" in text and "partial_min" in text


def test_top_k_per_user_uses_partial_group_limit(spark, root):
    text = plan(Q.top_keywords_per_user(spark, root))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_interest_shift_pushes_the_month_range_to_the_scan(spark, root):
    text = plan(Q.interest_shift(spark, root))
    assert "GreaterThanOrEqual(source_day,20220600)" in text
    assert "LessThanOrEqual(source_day,20220799)" in text


def test_python_runs_only_on_distinct_keywords_in_variant_groups(spark, root):
    from telesight.operators.keywords import tagged_keyword_users

    search = spark.read.parquet(os.path.join(root, "search_log.parquet"))
    lines = plan(tagged_keyword_users(search)).splitlines()
    python = [i for i, line in enumerate(lines) if "ArrowEvalPython" in line]
    assert len(python) == 1
    # the Python step sits above (is fed by) the aggregation that makes keywords distinct
    assert any("HashAggregate" in line for line in lines[python[0] + 1:])
    assert not any("FileScan" in line for line in lines[python[0] + 1:python[0] + 2])


def test_only_reply_parsing_runs_python_in_enrichment(spark, root):
    text = plan(Q.genre_enrichment(spark, root))
    assert text.count("ArrowEvalPython") == 1
    assert "parse_json_object" in text


def test_no_job_plans_a_cross_join(spark, data_root):
    from telesight.__main__ import jobs

    root = os.path.join(data_root, "sf0.001")
    offenders = []
    for name, job in sorted(jobs().items()):
        text = plan(job(spark, root))
        if "CartesianProduct" in text or "BroadcastNestedLoopJoin" in text:
            offenders.append(name)
    assert offenders == []
