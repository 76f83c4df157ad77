"""Approximate results within their stated bounds, and spelling operators against brute force."""

import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from telesight.functions.text import normal_form
from telesight.plans import queries as Q

FOLDERS = ["sf0.01", "odd"]


def test_normal_form_examples():
    assert normal_form(" Đào  Con ") == "daocon"
    assert normal_form(unicodedata.normalize("NFD", "nhật ký")) == normal_form("NHẬT KÝ") == "nhatky"
    assert normal_form("") == ""
    assert normal_form(None) is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_variant_groups_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = [r for r in spark.read.parquet(os.path.join(root, "search_log.parquet")).collect() if r["keyword"] is not None]
    per_kw = Counter(r["keyword"] for r in rows)
    groups = defaultdict(lambda: {"variants": set(), "searches": 0, "users": set()})
    for r in rows:
        g = groups[normal_form(r["keyword"])]
        g["variants"].add(r["keyword"])
        g["searches"] += 1
        if r["user_id"] is not None:
            g["users"].add(r["user_id"])
    expected = {}
    for nf, g in groups.items():
        if nf == "":
            continue
        top = sorted(g["variants"], key=lambda k: (-per_kw[k], k.encode("utf-8")))[0]
        expected[nf] = (len(g["variants"]), g["searches"], len(g["users"]), top)
    got = {r["normal_form"]: (r["variants"], r["searches"], r["users"], r["top_variant"])
           for r in Q.keyword_variant_groups(spark, root).collect()}
    assert got == expected


def _levenshtein_one(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spelling_clusters_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    keywords = {r["keyword"] for r in spark.read.parquet(os.path.join(root, "search_log.parquet")).collect()
                if r["keyword"] is not None}
    nodes = sorted({normal_form(k) for k in keywords if len(normal_form(k)) >= 5})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_length = defaultdict(list)
    for n in nodes:
        by_length[len(n)].append(n)
    for i, a in enumerate(nodes):
        for b in by_length[len(a)] + by_length[len(a) + 1]:
            if a < b and _levenshtein_one(a, b) or (len(b) == len(a) + 1 and _levenshtein_one(a, b)):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = {}
    for group in members.values():
        smallest = min(group)
        for n in group:
            expected[n] = (smallest, len(group))
    got = {r["normal_form"]: (r["cluster"], r["cluster_size"]) for r in Q.keyword_spelling_clusters(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalized_top_title_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = spark.read.parquet(os.path.join(root, "search_log.parquet")).collect()
    counts = Counter((r["source_day"][:6], r["user_id"], normal_form(r["keyword"])) for r in rows)
    best = {}
    for (period, user, nf), n in counts.items():
        key = (-n, nf is None, (nf or "").encode("utf-8"))
        if (period, user) not in best or key < best[(period, user)][0]:
            best[(period, user)] = (key, nf, n)
    expected = {k: (v[1], v[2]) for k, v in best.items()}
    got = {(r["period"], r["user_id"]): (r["most_search_normal"], r["searches"])
           for r in Q.monthly_top_title_normalized(spark, root).collect()}
    assert got == expected


def test_normalized_top_title_ignores_case_accents_spacing(spark, data_root):
    from pyspark.sql import functions as F

    from telesight.operators.keywords import monthly_top_title_normalized

    search = spark.read.parquet(os.path.join(data_root, "sf0.001", "search_log.parquet"))
    # the same searches with every keyword upper-cased, decomposed and re-spaced
    @F.pandas_udf("string")
    def disguise(s):
        return s.map(lambda k: None if k is None else "  " + unicodedata.normalize("NFD", k.upper()).replace(" ", " \t "))

    changed = search.withColumn("keyword", disguise("keyword"))
    a = sorted(monthly_top_title_normalized(search).collect(), key=str)
    b = sorted(monthly_top_title_normalized(changed).collect(), key=str)
    assert a == b
