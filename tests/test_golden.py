"""Small hand-built inputs with known results for the viewing and search pipelines."""

import unicodedata

from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight.operators import genres as G
from telesight.operators import search as S
from telesight.operators import trends as TR
from telesight.operators import viewing as V
from telesight.sources.viewing import PAYLOAD_SCHEMA

RAW_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("_index", T.StringType()),
    T.StructField("_source", PAYLOAD_SCHEMA),
    T.StructField("source_file", T.StringType()),
])


def viewing_rows(spec):
    """spec: (contract, app, duration, days) -> one record per day of April 2022."""
    rows = []
    for contract, app, duration, days in spec:
        for d in days:
            rows.append((f"id{len(rows)}", "history", (contract, "AABBCCDDEEFF", app, duration), f"202204{d:02d}.json"))
    return rows


GOLDEN_VIEWING = [
    ("A", "CHANNEL", 10, range(1, 16)),
    ("B", "VOD", 10, range(1, 15)),
    ("B", "SPORT", 5, [14]),
    ("C", "RELAX", 7, [1]),
    ("C", "CHILD", 7, [1]),
    ("C", "SPORT", 7, [1]),
    ("D", "kplus", 9, [1]),
    ("D", None, 1, [2]),
    ("E", "CHILD", 0, [1]),
    ("E", "VOD", None, [1]),
    ("F", "FIMS", 1, [1]),
    ("F", "XYZ", 100, range(2, 16)),
    (None, "APP", 3, [1]),
]

TV, MOVIES, SPORTS, KIDS, ENT = "Truyền Hình", "Phim Truyện", "Thể Thao", "Thiếu Nhi", "Giải Trí"

EXPECTED_PROFILE = {
    # contract: (error, entertainment, movies, kids, sports, tv, active, most_watch, taste)
    "A": (None, None, None, None, None, 150, "High", TV, TV),
    "B": (None, None, 140, None, 5, None, "Low", MOVIES, f"{MOVIES}-{SPORTS}"),
    "C": (None, 7, None, 7, 7, None, "Low", SPORTS, f"{ENT}-{SPORTS}-{KIDS}"),
    "D": (10, None, None, None, None, None, "Low", None, ""),
    "E": (None, None, None, 0, None, None, "Low", KIDS, KIDS),
    "F": (1400, None, 1, None, None, None, "High", MOVIES, MOVIES),
    None: (None, None, None, None, None, 3, None, TV, TV),
}


def test_viewing_profile_golden(spark):
    raw = spark.createDataFrame(viewing_rows(GOLDEN_VIEWING), RAW_SCHEMA)
    got = {r["contract"]: tuple(r)[1:] for r in V.viewing_profile(raw).collect()}
    assert got == EXPECTED_PROFILE


def test_single_contract_still_has_all_columns(spark):
    raw = spark.createDataFrame(viewing_rows(GOLDEN_VIEWING[:1]), RAW_SCHEMA)
    df = V.viewing_profile(raw)
    assert df.columns == [
        "contract", "error", "entertainment", "movies", "kids", "sports", "tv", "active", "most_watch", "taste",
    ]
    assert [tuple(r) for r in df.collect()] == [("A",) + EXPECTED_PROFILE["A"]]


def test_range_reads_only_its_days(spark):
    rows = [
        ("x1", "history", ("A", "M", "CHANNEL", 1), "20220430.json"),
        ("x2", "history", ("A", "M", "CHANNEL", 2), "20220501.json"),
        ("x3", "history", ("A", "M", "CHANNEL", 4), "20220502.json"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = V.viewing_profile(raw, "20220430", "20220501").collect()
    assert [(r["contract"], r["tv"]) for r in got] == [("A", 3)]


def test_reversed_range_is_an_error(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    try:
        V.viewing_profile(raw, "20220502", "20220401")
    except ValueError as exc:
        assert "after" in str(exc)
    else:
        raise AssertionError("expected a ValueError")


SEARCH_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("source_day", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("network_type", T.StringType()),
])

GOLDEN_SEARCH = {
    "u1": (["VTV3", "VTV3", "love story"], ["HTV7"]),
    "u2": (["running man", "harry potter"], ["love story"]),
    "u3": ([None, None, "VTV3"], ["xyz"]),
    "u4": (["VTV3"], []),
    "u5": (["love", "Love", "xyz", "xyz"], [None, "master key"]),
    None: (["VTV3"], ["VTV3"]),
}


def search_frame(spark):
    rows = []
    for user, (june, july) in GOLDEN_SEARCH.items():
        for day, keywords in (("20220610", june), ("20220710", july)):
            for kw in keywords:
                rows.append((f"e{len(rows)}", day, None, user, kw, "web", "wifi"))
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def test_top_keyword_and_interest_shift_golden(spark):
    top = S.monthly_top_keyword(search_frame(spark))
    got_top = {(r["period"], r["user_id"]): r["most_search"] for r in top.collect()}
    assert got_top[("202206", "u2")] == "harry potter"
    assert got_top[("202206", "u3")] is None
    assert got_top[("202206", "u5")] == "xyz"
    assert got_top[("202207", "u5")] == "master key"
    assert len(got_top) == 11

    shift = TR.interest_shift(G.enrich_with_rules(top))
    got = {r["user_id"]: tuple(r)[1:] for r in shift.collect()}
    assert got == {
        "u1": ("VTV3", "TV Channel", "HTV7", "TV Channel", "Unchanged", "Unchanged"),
        "u2": ("harry potter", "Drama", "love story", "Romance", "Changed", "Drama - Romance"),
        "u3": (None, "Other", "xyz", "Other", "Unchanged", "Unchanged"),
        "u5": ("xyz", "Other", "master key", "Reality Show", "Changed", "Other - Reality Show"),
    }


def test_null_genres_are_changed(spark):
    rows = [("202206", "a", "k", "Drama"), ("202207", "a", "k", None),
            ("202206", "b", "k", None), ("202207", "b", "k", "Drama"),
            ("202206", "c", "k", None), ("202207", "c", "k", None)]
    enriched = spark.createDataFrame(rows, "period string, user_id string, most_search string, genre string")
    got = {r["user_id"]: (r["trending_type"], r["previous"]) for r in TR.interest_shift(enriched).collect()}
    assert got == {"a": ("Changed", "Drama"), "b": ("Changed", "Drama"), "c": ("Changed", "")}


def test_period_suffixes():
    assert TR.period_suffixes("202206", "202207") == ("t6", "t7")
    assert TR.period_suffixes("202206", "202306") == ("t202206", "t202306")


def test_rule_genres(spark):
    cases = {
        "HTV love 4": "TV Channel", "nhật ký 5": "Other", "nhật ký": "Drama", "PENT": "C Drama",
        "pent": "Other", "Harry Potter 3": "Drama", "my ROMANTIC day": "Romance", "": "Other",
    }
    # the decomposed spelling of an exact keyword does not match the exact rule
    cases[unicodedata.normalize("NFD", "nhật ký")] = "Other"
    df = spark.createDataFrame([(k,) for k in cases], "keyword string")
    from telesight.functions.genres import rule_genre

    got = {r["keyword"]: r["g"] for r in df.select("keyword", rule_genre(F.col("keyword")).alias("g")).collect()}
    assert got == cases


def test_align_three_periods_keeps_users_in_all(spark):
    rows = [("202205", "a", "x", "Drama"), ("202206", "a", "y", "News"), ("202207", "a", "z", "Other"),
            ("202206", "b", "y", "News"), ("202207", "b", "z", "Other"), ("202205", None, "x", "Drama"),
            ("202206", None, "x", "Drama"), ("202207", None, "x", "Drama")]
    enriched = spark.createDataFrame(rows, "period string, user_id string, most_search string, genre string")
    wide = TR.align_periods(enriched, ["202205", "202206", "202207"])
    assert wide.columns == ["user_id", "most_searched_t5", "category_t5", "most_searched_t6", "category_t6",
                            "most_searched_t7", "category_t7"]
    assert [tuple(r) for r in wide.collect()] == [("a", "x", "Drama", "y", "News", "z", "Other")]
    same_month = TR.align_periods(enriched, ["202206", "202207"]).columns
    assert same_month[1] == "most_searched_t6"
    assert TR.suffixes_for(["202206", "202306"]) == ["t202206", "t202306"]
