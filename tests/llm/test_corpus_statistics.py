"""Language model scores, differences between sources and spelling variants, on small
tables and against plain loops.  All texts are made up for the tests."""

import itertools
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from telesight.llm import divergence, interpolation, queries, spelling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long"


def prose(random, n: int) -> str:
    stems = ["water", "Waters", "wateR", "stone", "stine", "stones", "été", "éte", "leaf", "leaff", "ab", "grösse", "gr÷sse", "x一y"]
    blanks = [" ", "\n", "\t", "  ", ". ", " ", "-"]
    return "".join(random.choice(stems) + random.choice(blanks) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Stored documents with null, empty and long texts, null groups, copies and an extra column."""
    random = np.random.default_rng(5)
    rows = [(i, prose(random, int(random.integers(1, 40))), str(random.choice(["en", "de"])), str(random.choice(["a", "b", "c"])), 0, 7) for i in range(300)]
    rows += [(300, None, "en", "a", 0, 7), (301, "", None, "a", 0, 7), (302, "...", "en", None, 0, 7), (303, prose(random, 5000), "en", "b", 0, 7)]
    rows += [(304 + i, rows[3][1], "en", "d", 0, 7) for i in range(40)] + [(400, "lone words", "fr", "a", 0, 7), (401, None, "fr", "b", 0, 7)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def rows(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet").orderBy("doc_id").collect()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def fold(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


# ---------------------------------------------------------------- language model


def tokens_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text or "")) + [None]


def test_scores_equal_the_formula_for_given_weights(spark, root, rows, monkeypatch):
    fixed = np.tile([0.5, 0.3, 0.2], (interpolation.CLASSES, 1))
    fixed[0] = [0, 0.6, 0.4]
    monkeypatch.setattr(interpolation, "learn_weights", lambda cells, equal: fixed)
    monkeypatch.setattr(interpolation, "CHUNK", 700)
    monkeypatch.setattr(interpolation, "COUNTED", 900)
    texts = {r.doc_id: tokens_of(r.text) for r in rows}
    seen, pairs = Counter(), Counter()
    for doc_id, tokens in texts.items():
        if fold(doc_id, 5) != 1:
            seen.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
    total, kinds = sum(seen.values()), len(seen)
    found = queries.document_scores(spark, root).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        tokens = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (fold(r.doc_id, 5) == 1, len(tokens), total)
        assert r.n_known == sum(t in seen for t in tokens)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens))
        score = 0
        for before, token in zip([None, *tokens], tokens):
            a, b, c = fixed[1 if seen[before] else 0]
            score += math.log10(a * (pairs[before, token] / seen[before] if seen[before] else 0) + b * seen[token] / total + c / (kinds + 1))
        assert r.score == pytest.approx(score)


def test_learned_weights_beat_word_counts_on_new_texts(spark):
    random = np.random.default_rng(1)
    follow = {w: random.permutation(60)[:4] for w in range(60)}

    def walk():
        word, out = 0, []
        for _ in range(60):
            word = int(random.choice(follow[word]))
            out.append(f"w{word}")
        return " ".join(out)

    docs = spark.createDataFrame([(i, walk()) for i in range(200)], "doc_id long, text string")
    held = interpolation.score_texts(docs, F.col("doc_id") % 5 != 0).where("not training")
    score, base, n = held.agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert n == 40 and score > 0.5 * base  # four successors of 60 words: log10(4) against log10(60)


def test_weights_are_those_of_the_mixture():
    # One class of contexts; 70% of tokens are only explained by the pair, 30% only by the word.
    cell = 5 * interpolation.CLASSES**2
    weights = interpolation.learn_weights(np.array([[cell, 7000, 7000 * 0.5, 0], [cell + 1, 3000, 0, 3000 * 0.5]]), 1e-9)
    assert weights[5] == pytest.approx([0.7, 0.3, 0], abs=1e-3)
    assert weights[0, 0] == 0 and weights.sum(axis=1) == pytest.approx(1)


def test_scores_without_rows_or_training_texts(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert interpolation.score_texts(docs.limit(0), F.lit(True)).count() == 0
    alone = interpolation.score_texts(docs.where("doc_id < 3"), F.lit(None).cast("boolean")).collect()
    assert [(r.n_known, r.train_tokens, r.score, r.base_score) for r in alone] == [(0, 0, 0, 0)] * 3


# ---------------------------------------------------------------- differences between sources


def expected_differences(rows, least=30):
    occurs, within = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(r.text or ""))
        occurs[r.lang or "", r.source or ""].update(terms)
        within[r.lang or ""].update(set(terms))
    out = set()
    for lang in {g[0] for g in occurs}:
        kept = [t for t, n in within[lang].items() if n >= least]
        groups = {s: c for (l, s), c in occurs.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, counts in groups.items():
            pairs = {o: sum(abs(p[s][t] - p[o][t]) for t in kept) for o in groups if o != s}
            terms = {t: p[s][t] - q[t] for t in kept if counts[t] and p[s][t] > q[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, 50)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return out


def test_differences_equal_brute_force(spark, root, rows):
    found = queries.source_differences(spark, root).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == expected_differences(rows)


def test_many_terms_fill_several_bitmaps(spark):
    random = np.random.default_rng(2)
    names = ["".join(x) for x in itertools.product("abcdefgh", repeat=4)][:2000]
    weight = 1 / np.arange(1, 2001)
    rows = [(i, " ".join(random.choice(names, 300, p=weight / weight.sum())), "en", str(i % 3), 0, 0) for i in range(90)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert set(map(tuple, divergence.compare_sources(docs, 2).collect())) == expected_differences(docs.collect(), 2)
    assert divergence.compare_sources(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- spelling variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(counts):
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def test_variants_equal_brute_force(spark, root, rows):
    counts = Counter()
    for r in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", r.text or ""):
            run = lower(run)
            h = zlib.crc32(f"{r.doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert set(map(tuple, queries.word_variants(spark, root).collect())) == expected_variants(counts)


def test_variants_of_random_words_and_long_chains(spark):
    random = np.random.default_rng(3)
    counts = {"".join(random.choice(list("abÿ"), random.integers(1, 9))): int(random.integers(1, 2000)) for _ in range(700)}
    counts |= {"z" * (10 + k): 2 ** (20 - k) for k in range(15)} | {"q" * 3000: 5, "q" * 2999: 20}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(7)
    assert set(map(tuple, spelling.group_variants(words).collect())) == expected_variants(counts)
    assert spelling.group_variants(words.limit(0)).count() == 0
