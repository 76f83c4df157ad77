"""Property tests: random small logs against a plain-Python statement of the rules."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telesight import vocab
from telesight.operators import genres as G
from telesight.operators import search as S
from telesight.operators import viewing as V
from tests.test_golden import RAW_SCHEMA, SEARCH_SCHEMA

CODES = ["CHANNEL", "KPlus", "kplus", "VOD", " VOD", "RELAX", "CHILD", "SPORT", "XYZ", "", None]
CONTRACTS = ["A", "B", "B ", "C", None]
DAYS = [f"202204{d:02d}.json" for d in (1, 2, 3, 15, 30)] + ["20220331.json", "20220501.json"]

viewing_rows = st.lists(
    st.tuples(
        st.sampled_from(CONTRACTS),
        st.sampled_from(CODES),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=50)),
        st.sampled_from(DAYS),
        st.booleans(),
    ),
    min_size=1,
    max_size=40,
)


def python_profile(rows, threshold):
    code_category = {c: cat for cat, codes in vocab.CATEGORY_CODES.items() for c in codes}
    sums = defaultdict(lambda: {c: None for c in vocab.ALL_CATEGORIES})
    days = defaultdict(set)
    for contract, code, duration, day, payload in rows:
        if day < "20220401.json" or day > "20220430.json":
            continue
        if not payload:
            contract, code, duration = None, None, None
        category = code_category.get(code, "error") if code is not None else "error"
        days[contract].add(day)
        if duration is not None:
            current = sums[contract][category]
            sums[contract][category] = duration if current is None else current + duration
        else:
            sums[contract][category] = sums[contract][category]
    out = {}
    for contract in days:
        s = sums[contract]
        watched = [c for c in vocab.FAVOURITE_TIE_ORDER if s[c] is not None]
        favourite = None
        if watched:
            top = max(s[c] for c in watched)
            favourite = vocab.CATEGORY_LABELS[next(c for c in vocab.FAVOURITE_TIE_ORDER if s[c] == top)]
        taste = "-".join(vocab.CATEGORY_LABELS[c] for c in vocab.TASTE_ORDER if s[c] is not None)
        active = None if contract is None else ("High" if len(days[contract]) >= threshold else "Low")
        out[contract] = (*[s[c] for c in vocab.PROFILE_CATEGORY_COLUMNS], active, favourite, taste)
    return out


def to_raw(spark, rows, partitions):
    data = [
        (f"d{i}", "history", (c, "MAC", a, d) if payload else None, f)
        for i, (c, a, d, f, payload) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_SCHEMA).repartition(partitions)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=viewing_rows, partitions=st.integers(min_value=1, max_value=5), threshold=st.integers(min_value=1, max_value=3))
def test_profile_matches_python(spark, rows, partitions, threshold):
    raw = to_raw(spark, rows, partitions)
    got = {r["contract"]: tuple(r)[1:] for r in V.viewing_profile(raw, threshold=threshold).collect()}
    assert got == python_profile(rows, threshold)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=viewing_rows)
def test_profile_equals_its_parts_and_totals_add_up(spark, rows):
    raw = to_raw(spark, rows, 3)
    profile = {r["contract"]: r for r in V.viewing_profile(raw).collect()}
    long = defaultdict(dict)
    for r in V.duration_by_category(raw).collect():
        long[r["contract"]][r["category"]] = r["total_duration"]
    days = {r["contract"]: r["active_days"] for r in V.active_days(raw).collect()}
    assert set(profile) == set(long) == set(days)
    for contract, row in profile.items():
        for c in vocab.ALL_CATEGORIES:
            assert row[c] == long[contract].get(c)
        if contract is not None:
            assert row["active"] == ("High" if days[contract] >= vocab.ACTIVE_DAYS_THRESHOLD else "Low")
    in_range = [d for c, a, d, f, p in rows if p and d is not None and "20220401.json" <= f <= "20220430.json"]
    totals = [row[c] for row in profile.values() for c in vocab.ALL_CATEGORIES if row[c] is not None]
    assert sum(totals) == sum(in_range)


KEYWORDS = ["VTV3", "vtv3", "love", "Love ", "", "nhật ký", None]
search_rows = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2", "007", None]),
        st.sampled_from(KEYWORDS),
        st.sampled_from(["20220601", "20220615", "20220701", "20220731"]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=search_rows, partitions=st.integers(min_value=1, max_value=4))
def test_top_keyword_matches_python_and_enrichment_keeps_rows(spark, rows, partitions):
    data = [(f"e{i}", day, None, user, kw, "web", "wifi") for i, (user, kw, day) in enumerate(rows)]
    search = spark.createDataFrame(data, SEARCH_SCHEMA).repartition(partitions)
    counts = Counter((day[:6], user, kw) for user, kw, day in rows)
    best = {}
    for (period, user, kw), n in counts.items():
        key = (-n, kw is None, (kw or "").encode("utf-8"))
        if (period, user) not in best or key < best[(period, user)][0]:
            best[(period, user)] = (key, kw)
    top = S.monthly_top_keyword(search)
    assert {(r["period"], r["user_id"]): r["most_search"] for r in top.collect()} == {k: v[1] for k, v in best.items()}
    assert sum(r["searches"] for r in S.keyword_counts(search).collect()) == len(rows)
    empty = search.sparkSession.createDataFrame([], "keyword string, genre string")
    assert G.enrich_with_dictionary(top, empty).count() == top.count()
    assert G.enrich_with_dictionary(top, empty).where(F.col("genre") != "Other").count() == 0
