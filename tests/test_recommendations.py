"""Suggested and related titles.  Users and searches are made up for the tests."""

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from telesight.functions.text import normal_form
from telesight.operators import recommendations as R


@pytest.fixture(scope="module")
def search(spark):
    """Two groups of users with tastes of their own, an account that searches everything,
    repeated searches, other spellings, and rows that do not count."""
    random = np.random.default_rng(4)
    rows = []
    for user in range(150):
        own = range(0, 20) if user % 2 else range(20, 40)
        rows += [(f"u{user:03}", f"Phim {t}" if random.random() < 0.5 else f"phím{t}") for t in random.choice(own, 8)]
    rows += [("robot", f"phim {t}") for t in range(39)] * 3 + [("one", "phim 3"), (None, "phim 99"), ("none", None), ("none", " ")]
    return spark.createDataFrame(rows, "user_id string, keyword string").cache()


@pytest.fixture(scope="module")
def owned(search):
    titles = defaultdict(set)
    for r in search.collect():
        if r.user_id and normal_form(r.keyword):
            titles[r.user_id].add(normal_form(r.keyword))
    return titles


def suggested(search, k=5):
    counts = R.user_titles(search)
    return R.recommend_titles(R.fit_titles(counts), counts, k).orderBy("user_id", "rank").collect()


def test_suggestions_are_new_titles_in_order(search, owned):
    every = set().union(*owned.values())
    found = defaultdict(list)
    for r in suggested(search):
        found[r.user_id].append(r)
    for user, titles in owned.items():
        rows = found[user]
        assert [r["rank"] for r in rows] == list(range(1, min(5, len(every - titles)) + 1))
        assert len({r.title for r in rows}) == len(rows) and {r.title for r in rows} <= every - titles
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    assert len(found["robot"]) == 1 and set(found) == set(owned)


def test_suggestions_do_not_depend_on_partitions_or_blocks(spark, search, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in (4, 16):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(suggested(search.repartition(n)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
    monkeypatch.setattr(R, "BLOCK", 7)
    counts = R.user_titles(search)
    model = R.fit_titles(counts)
    small = R.TitleModel(*[t.drop("block", "place").join(R.numbered(t, c, 7).drop("number"), c)
                           for t, c in ((model.users, "user_id"), (model.titles, "title"))])
    assert small.titles.agg(F.max("block")).first()[0] > 1
    assert R.recommend_titles(small, counts, 5).orderBy("user_id", "rank").collect() == R.recommend_titles(model, counts, 5).orderBy("user_id", "rank").collect()


def test_hidden_titles_are_found_more_often_than_by_chance(search):
    row = R.evaluate_titles(R.user_titles(search), k=5).first()
    assert row.users == 151 and row.hit_rate > 1.3 * row.random_rate > 0


def test_no_cross_join_and_stored_model(spark, search, tmp_dir):
    counts = R.user_titles(search)
    model = R.fit_titles(counts)
    model.save(f"{tmp_dir}/model")
    found = R.recommend_titles(R.TitleModel.load(spark, f"{tmp_dir}/model"), counts, 3)
    plan = found._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
    assert found.count() == 3 * 152 - 2


@pytest.mark.parametrize("share", [0.001, 0.1])
def test_related_titles_equal_brute_force(search, owned, share):
    users = defaultdict(set)
    for user, titles in owned.items():
        for title in titles:
            users[title].add(user)
    expected = {}
    for a, b in itertools.combinations(sorted(users), 2):
        both = len(users[a] & users[b])
        if both and both >= share * len(owned) - 1e-9:
            expected[a, b] = (both, len(users[a]), len(users[b]), both * len(owned) / (len(users[a]) * len(users[b])))
    found = R.titles_searched_together(search, share).collect()
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r)[2:] == pytest.approx(expected[r.title_a, r.title_b])


def test_no_searches(search):
    assert R.titles_searched_together(search.limit(0)).count() == 0
    assert suggested(search.limit(0)) == []
