"""Jobs on customers and their interests against plain loops: platforms, genre paths,
households, lapse risk, spelling repair and the monthly refresh.  Small tables here are
made up for the tests."""

import datetime
import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from telesight.functions.text import normal_form
from telesight.operators import keywords as K
from telesight.operators import learning as ML
from telesight.operators import trends as T
from telesight.plans import catalog, queries


def top_text(counts):
    """Most frequent text; ties to the first by code points, None last."""
    return min(counts, key=lambda t: (-counts[t], t is None, t or ""), default=None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shift_by_platform(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    used = defaultdict(Counter)
    for r in catalog.search_log(spark, root).where("source_day like '202207%'").collect():
        used[r.user_id][r.platform] += 1
    expected = defaultdict(Counter)
    for r in queries.interest_shift(spark, root).collect():
        expected[top_text(used[r.user_id])][r.trending_type] += 1
    found = {r.platform: r for r in queries.genre_shift_by_platform(spark, root).collect()}
    assert {p: (r.changed, r.unchanged) for p, r in found.items()} == {p: (c["Changed"], c["Unchanged"]) for p, c in expected.items()}
    assert all(r.changed_pct == pytest.approx(100 * r.changed / r.returning_users) for r in found.values())


def test_genre_paths_equal_brute_force(spark):
    random = np.random.default_rng(8)
    histories = [[str(g) for g in random.choice(["Drama", "News", "Other"], random.integers(1, 7))] for _ in range(100)]
    expected = Counter()
    for h in histories:
        expected.update({tuple(h[i] for i in at) for n in range(2, 7) for at in itertools.combinations(range(len(h)), n)})
    rows = spark.createDataFrame([(str(i), h) for i, h in enumerate(histories)], "user_id string, genres array<string>")
    found = T.genre_paths(rows, "0.07").collect()
    assert {(r.path, r.length, r.users) for r in found} == {(" - ".join(p), len(p), n) for p, n in expected.items() if n >= 7}
    assert any(r.users == 7 for r in found) and all(r.share_pct == pytest.approx(r.users) for r in found)
    assert T.genre_paths(rows.limit(0)).count() == 0


@pytest.mark.parametrize("step", ["week", "month"])
def test_genre_histories(spark, data_root, step):
    root = os.path.join(data_root, "odd")
    counts = defaultdict(Counter)
    for r in catalog.search_log(spark, root).where("user_id is not null").collect():
        try:
            day = datetime.datetime.strptime(r.source_day, "%Y%m%d").date()
        except ValueError:
            continue
        first = day.replace(day=1) if step == "month" else day - datetime.timedelta(days=day.weekday())
        counts[r.user_id, first][r.keyword] += 1
    dictionary = queries.keyword_dictionary(spark, root)
    genres = {r.keyword: r.genre for r in dictionary.collect()}
    expected = defaultdict(list)
    for user, first in sorted(counts):
        expected[user].append(genres.get(top_text(counts[user, first]), "Other"))
    assert {r.user_id: r.genres for r in T.genre_histories(catalog.search_log(spark, root), dictionary, step).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_households(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    links, search = catalog.contract_accounts(spark, root).collect(), catalog.search_log(spark, root).collect()
    profile = {r.contract: r for r in queries.viewing_profile(spark, root).collect() if r.contract is not None}
    group = {("c", c): {("c", c)} for c in {*profile, *(r.contract for r in links)}}
    for r in links:
        if r.user_id is not None:
            a, b = group[("c", r.contract)], group.setdefault(("u", r.user_id), {("u", r.user_id)})
            if a is not b:
                a |= b
                group.update({x: a for x in b})
    searches = defaultdict(Counter)
    for r in search:
        searches[r.user_id][r.keyword] += 1
    expected = {}
    for members in {id(g): g for g in group.values()}.values():
        contracts, accounts = (sorted(k for kind, k in members if kind == x) for x in "cu")
        words = sum((searches[u] for u in accounts), Counter())
        expected[contracts[0]] = (len(contracts), len(accounts), sum(words.values()), top_text(words))
    found = {r.household: r for r in queries.household_profile(spark, root).collect()}
    assert {h: (r.contracts, r.accounts, r.searches, r.most_search) for h, r in found.items()} == expected
    alone = [h for h, r in found.items() if r.contracts == 1]
    assert alone and all(
        (found[h].active, found[h].most_watch, found[h].taste) == ((profile[h].active, profile[h].most_watch, profile[h].taste) if h in profile else (None,) * 3)
        for h in alone
    )


def ordered(score, lapsed):
    """How often a lapsed contract scores above a watching one, equal scores counting half."""
    a, b = score[lapsed][:, None], score[~lapsed]
    return ((a > b) + 0.5 * (a == b)).mean()


def test_lapse_risk_beats_silence_and_the_average(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    later = {r.contract for r in queries.active_days(spark, root, "20220424", "20220430").collect()}
    rows = queries.lapse_risk(spark, root, "20220401", "20220423").join(queries.viewing_lapses(spark, root, "20220401", "20220423"), "contract").collect()
    lapsed = np.array([r.contract not in later for r in rows])
    risk, silent = (np.array([r[c] for r in rows], float) for c in ("risk", "silent_days"))
    assert 0 < lapsed.mean() < 1 and ((risk >= 0) & (risk <= 1)).all()
    assert ordered(risk, lapsed) > ordered(silent, lapsed)
    assert ((risk - lapsed) ** 2).mean() < lapsed.mean() * (1 - lapsed.mean())
    with pytest.raises(ValueError, match="earlier week"):
        queries.lapse_risk(spark, root, "20220401", "20220407")
    assert ML.lapse_risk(catalog.viewing_log(spark, root).limit(0), "20220401", "20220430").count() == 0


def one_error(random, form):
    i, letter = int(random.integers(len(form))), str(random.choice(list("abcdeghiklmnopqrstuvxy")))
    return [form[:i] + letter + form[i + 1 :], form[:i] + form[i + 1 :], form[:i] + letter + form[i:],
            form[:i] + form[i + 1 : i + 2] + form[i] + form[i + 2 :]][int(random.integers(4))]


def test_typing_errors_get_their_title(spark, data_root):
    search = catalog.search_log(spark, os.path.join(data_root, "sf0.01")).select("user_id", "keyword")
    groups = {r.normal_form: r for r in K.keyword_variant_groups(search).collect()}
    random, rows, planted = np.random.default_rng(6), [], {}
    for r in search.orderBy("user_id", "keyword").collect():
        form = normal_form(r.keyword)
        keyword = r.keyword
        if form and len(form) >= 6 and groups[form].users >= 5 and random.random() < 0.02:
            keyword = one_error(random, form)
            if keyword not in groups:
                planted[keyword] = form
        rows.append((r.user_id, keyword))
    changed = spark.createDataFrame(rows, "user_id string, keyword string")
    now = {r.normal_form: r for r in K.keyword_variant_groups(changed).collect()}
    found = {r.keyword: r.title for r in K.keyword_spelling_repair(changed).collect()}
    assert set(found) == {k for _, k in rows if k is not None}
    members = defaultdict(list)
    clusters = {r.normal_form: r.cluster for r in K.keyword_spelling_clusters(changed).collect()}
    for form, cluster in clusters.items():
        members[cluster].append(form)
    by_cluster = {k: max(members[clusters[k]], key=lambda f: (now[f].users, f)) if k in clusters else k for k in planted}
    repaired = sum(found[k] == now[form].top_variant for k, form in planted.items())
    assert len(planted) > 50 and repaired > sum(by_cluster[k] == form for k, form in planted.items())
    assert repaired > 0.9 * len(planted)
    for keyword, title in found.items():
        form, other = normal_form(keyword), normal_form(title)
        assert (title is None) == (form == "")
        if title is not None:
            assert now[other].users >= now[form].users and title == found[now[form].top_variant]
            assert [c for c in form if c.isdigit()] == [c for c in other if c.isdigit()]


def test_repair_of_single_errors(spark):
    users = {"doctorwho": 50, "doctrowho": 2, "docttorwho": 2, "doctorwh": 2, "doktorwho": 2, "dcotowrho": 2, "doctorwho2": 2, "doctorwhy": 40}
    groups = spark.createDataFrame(list(users.items()), "normal_form string, users long")
    assert {r.normal_form: r.intended for r in K.intended_forms(groups).collect()} == {
        k: "doctorwho" for k in ("doctrowho", "docttorwho", "doctorwh", "doktorwho")
    }
