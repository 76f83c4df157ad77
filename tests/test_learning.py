"""Learned genres beat the rules on held-out keywords; segments and propagation are well formed."""

import os

import pytest

from telesight import vocab
from telesight.operators import learning as ML
from telesight.plans import queries as Q


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_classifier_beats_rules_on_held_out_keywords(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    labels = spark.read.parquet(os.path.join(root, "keyword_labels.parquet"))
    model, report = ML.train_genre_model(labels, Q.label_consensus(spark, root))
    assert report["held_out_keywords"] > 0
    assert report["model_agreement"] > report["rules_agreement"]


def test_classifier_output_and_reuse(spark, data_root, tmp_dir):
    root = os.path.join(data_root, "odd")
    got = Q.keyword_genre_classifier(spark, root)
    rows = got.collect()
    top = {r["most_search"] for r in Q.monthly_top_keyword(spark, root).collect() if r["most_search"] is not None}
    assert {r["keyword"] for r in rows} == top
    assert len(rows) == len(top)
    assert {r["genre"] for r in rows} <= set(vocab.GENRES)
    labels = spark.read.parquet(os.path.join(root, "keyword_labels.parquet"))
    model, report = ML.train_genre_model(labels, Q.label_consensus(spark, root))
    ML.save_genre_model(spark, model, report, tmp_dir)
    again = ML.predict_genres(ML.load_genre_model(tmp_dir), Q.monthly_top_keyword(spark, root), "most_search")
    assert sorted(again.collect()) == sorted(rows)


def test_segments_cover_each_contract_once(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    seg = Q.viewing_segments(spark, root).collect()
    contracts = [r["contract"] for r in Q.category_share_per_contract(spark, root).collect()]
    assert sorted(r["contract"] for r in seg) == sorted(contracts)


def test_propagation_keeps_labels_and_only_adds(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    out = {r["keyword"]: r for r in Q.keyword_genre_propagation(spark, root).collect()}
    consensus = {r["keyword"]: r["genre"] for r in Q.label_consensus(spark, root).collect() if r["genre"] is not None}
    for kw, genre in consensus.items():
        assert out[kw]["genre"] == genre and out[kw]["source"] == "label"
    searched = {r["keyword"] for r in spark.read.parquet(os.path.join(root, "search_log.parquet")).collect()}
    for kw, r in out.items():
        if r["source"] == "propagated":
            assert kw in searched and r["hop"] >= 1 and r["genre"] in vocab.GENRES


def test_classifier_is_repeatable(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    first = sorted(Q.keyword_genre_classifier(spark, root).collect())
    second = sorted(Q.keyword_genre_classifier(spark, root).collect())
    assert first == second


def test_segments_are_repeatable(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    first = sorted(Q.viewing_segments(spark, root).select("contract", "segment", "segment_label").collect())
    second = sorted(Q.viewing_segments(spark, root).select("contract", "segment", "segment_label").collect())
    assert first == second
