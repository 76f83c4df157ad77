"""Reports over the dictionary, the interest shift and the customer bridge, recomputed in
plain Python from their (separately checked) inputs."""

import os
from collections import Counter

import pytest

from telesight.plans import queries as Q

FOLDERS = ["sf0.01", "odd"]


def close(a, b):
    return a == b or (a is not None and b is not None and abs(a - b) < 1e-9)


def as_map(df, key_cols):
    return {tuple(r[c] for c in key_cols): r for r in df.collect()}


@pytest.fixture(scope="module", params=FOLDERS)
def base(request, spark, data_root):
    root = os.path.join(data_root, request.param)
    return {
        "root": root,
        "top": Q.monthly_top_keyword(spark, root).collect(),
        "dictionary": {r["keyword"]: r for r in Q.keyword_dictionary(spark, root).collect()},
        "enriched": Q.genre_enrichment(spark, root).collect(),
        "shift": Q.interest_shift(spark, root).collect(),
        "consensus": {r["keyword"]: r["genre"] for r in Q.label_consensus(spark, root).collect()},
        "profile": Q.viewing_profile(spark, root).collect(),
        "bridge": {r["contract"]: r["user_id"] for r in Q.contract_link_current(spark, root).collect()},
    }


def test_dictionary_reports(spark, base):
    root, top, dic = base["root"], base["top"], base["dictionary"]
    users = Counter(r["most_search"] for r in top if r["most_search"] is not None)
    want = {k: n for k, n in users.items() if k not in dic or dic[k]["status"] != "ok"}
    assert {r["keyword"]: r["users"] for r in Q.keywords_to_classify(spark, root).collect()} == want
    per = {}
    for r in top:
        entry = dic.get(r["most_search"]) if r["most_search"] is not None else None
        kind = "absent" if entry is None else ("covered" if entry["status"] == "ok" else "fallback")
        per.setdefault(r["period"], Counter())[kind] += 1
    got = as_map(Q.dictionary_coverage(spark, root), ["period"])
    assert set(got) == {(p,) for p in per}
    for p, c in per.items():
        row = got[(p,)]
        n = sum(c.values())
        assert (row["users"], row["covered"], row["fallback"], row["absent"]) == (n, c["covered"], c["fallback"], c["absent"])
        assert close(row["covered_pct"], 100.0 * c["covered"] / n)
    agree = {}
    for kw, genre in base["consensus"].items():
        if genre is not None and kw in dic and dic[kw]["status"] == "ok":
            k, a = agree.get(genre, (0, 0))
            agree[genre] = (k + 1, a + (dic[kw]["genre"] == genre))
    got = {r["genre"]: (r["keywords"], r["agree"], r["accuracy"]) for r in Q.model_label_agreement(spark, root).collect()}
    assert {g: v[:2] for g, v in got.items()} == agree
    assert all(close(v[2], v[1] / v[0]) for v in got.values())


def test_shift_reports(spark, base):
    root, shift = base["root"], base["shift"]
    changed = [r for r in shift if r["trending_type"] == "Changed"]
    rate = Q.change_rate(spark, root).first()
    assert (rate["returning_users"], rate["changed"], rate["unchanged"]) == (len(shift), len(changed), len(shift) - len(changed))
    transitions = Counter(r["previous"] for r in changed)
    ordered = sorted(transitions.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = [(r["rank"], r["previous"], r["users"]) for r in Q.top_transitions(spark, root).orderBy("rank").collect()]
    assert got == [(i + 1, p, n) for i, (p, n) in enumerate(ordered)]
    pairs = Counter((r["category_t6"], r["category_t7"]) for r in shift)
    got = {(r["genre_from"], r["genre_to"]): (r["users"], r["share_pct"]) for r in Q.genre_transition_matrix(spark, root).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(pairs)
    assert all(close(v[1], 100.0 * v[0] / len(shift)) for v in got.values())


def test_genre_ranking_and_consecutive(spark, base):
    root, enriched = base["root"], base["enriched"]
    counts = Counter((r["period"], r["genre"]) for r in enriched)
    totals = Counter(r["period"] for r in enriched)
    got = {(r["period"], r["genre"]): (r["users"], r["rank"], r["share_pct"]) for r in Q.genre_ranking(spark, root).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(counts)
    for (p, g), (n, rank, share) in got.items():
        assert rank == 1 + sum(1 for (p2, _), m in counts.items() if p2 == p and m > n)
        assert close(share, 100.0 * n / totals[p])
    months = sorted({r["period"] for r in enriched})
    by_user = {}
    for r in enriched:
        if r["user_id"] is not None:
            by_user.setdefault(r["user_id"], {})[r["period"]] = (r["most_search"], r["genre"])
    want = {}
    for user, sides in by_user.items():
        for a, b in zip(months, months[1:]):
            if a in sides and b in sides:
                (k1, g1), (k2, g2) = sides[a], sides[b]
                same = g1 is not None and g2 is not None and g1 == g2
                prev = "Unchanged" if same else " - ".join(g for g in (g1, g2) if g is not None)
                want[(user, a)] = (b, k1, g1, k2, g2, "Unchanged" if same else "Changed", prev)
    got = {(r["user_id"], r["period_from"]): (r["period_to"], r["keyword_from"], r["genre_from"], r["keyword_to"],
                                              r["genre_to"], r["trending_type"], r["previous"])
           for r in Q.interest_shift_consecutive(spark, root).collect()}
    assert got == want


def test_customer_reports(spark, base):
    root, profile, bridge = base["root"], base["profile"], base["bridge"]
    shift = {r["user_id"]: r for r in base["shift"]}
    want = {}
    for p in profile:
        if p["contract"] is None:
            continue
        user = bridge.get(p["contract"])
        s = shift.get(user) if user is not None else None
        want[p["contract"]] = (p["active"], p["most_watch"], p["taste"], user,
                               s["category_t6"] if s else None, s["category_t7"] if s else None,
                               s["trending_type"] if s else None)
    unified = {r["contract"]: tuple(r)[1:] for r in Q.unified_profile(spark, root).collect()}
    assert unified == want
    searchers = {r["user_id"] for r in spark.read.parquet(os.path.join(root, "search_log.parquet")).select("user_id").collect()}
    linked = [c for c in want if bridge.get(c) is not None]
    cov = Q.bridge_coverage(spark, root).first()
    assert (cov["contracts"], cov["linked"], cov["searching"], cov["returning"]) == (
        len(want), len(linked), sum(1 for c in linked if bridge[c] in searchers), sum(1 for c in linked if bridge[c] in shift))
    rows = [v for v in want.values() if v[6] is not None]
    by_active = {}
    for v in rows:
        n, c = by_active.get(v[0], (0, 0))
        by_active[v[0]] = (n + 1, c + (v[6] == "Changed"))
    got = {r["active"]: (r["contracts"], r["changed"]) for r in Q.change_rate_by_activity(spark, root).collect()}
    assert got == by_active
    pairs = Counter((v[1], v[5]) for v in rows)
    got = {(r["most_watch"], r["search_genre"]): r["contracts"] for r in Q.watch_vs_search_genre(spark, root).collect()}
    assert got == dict(pairs)


def test_live_rule_backend_equals_rule_enrichment(spark, base):
    root = base["root"]
    live = sorted((tuple(r) for r in Q.genre_enrichment_live(spark, root).collect()), key=str)
    rules = sorted((tuple(r) for r in Q.genre_enrichment_rules(spark, root).collect()), key=str)
    assert live == rules
