"""Learned models: a keyword-to-genre classifier trained on human labels, viewing segments
clustered from category shares, and the risk that a contract stops watching.

The first two train and score as distributed Spark ML pipelines; only the per-keyword
text folding (accent removal) runs in an Arrow-batched pandas UDF, once per
distinct keyword.
"""

from __future__ import annotations

import json
from datetime import timedelta

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telesight import vocab
from telesight.functions.genres import is_valid_genre, rule_genre
from telesight.functions.text import folded_text_udf
from telesight.operators.viewing import active_day_lists
from telesight.session import cut_lineage
from telesight.sources.viewing import parse_day

WORD_FEATURES = 1 << 14
CHAR_FEATURES = 1 << 14


def with_text(df: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """Add ``text``: the keyword folded (no accents, lower case, single blanks), framed
    by ``^`` and ``$`` so character n-grams see word and text boundaries."""
    folded = df.select(F.col(keyword_col).alias("keyword")).where(F.col("keyword").isNotNull()).distinct()
    folded = folded.withColumn("text", F.concat(F.lit("^"), folded_text_udf(F.col("keyword")), F.lit("$")))
    return df.join(folded, df[keyword_col] == folded["keyword"]).drop(folded["keyword"])


def genre_pipeline(seed: int = 42) -> Pipeline:
    """Words and character trigrams, hashed, into multinomial naive Bayes.

    Naive Bayes trains in one aggregation pass over the labels, where an
    iterative model needs one distributed job per iteration for a similar
    held-out agreement on this task.
    """
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\s^$]+", toLowercase=False)
    chars = RegexTokenizer(inputCol="text", outputCol="chars", pattern=".", gaps=False, toLowercase=False)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=WORD_FEATURES)
    tf_chars = HashingTF(inputCol="trigrams", outputCol="tf_chars", numFeatures=CHAR_FEATURES)
    features = VectorAssembler(inputCols=["tf_words", "tf_chars"], outputCol="features")
    labels = StringIndexer(inputCol="genre", outputCol="label", stringOrderType="alphabetAsc")
    model = NaiveBayes(modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[words, chars, trigrams, tf_words, tf_chars, features, labels, model])


def training_rows(labels: DataFrame) -> DataFrame:
    """Human labels whose genre is exactly one of the 14 genres."""
    return labels.where(is_valid_genre(F.col("genre"))).select("keyword", "genre")


def split_keywords(labels: DataFrame, holdout: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Distinct labelled keywords split into training and held-out keywords.

    The split depends on keyword and seed alone, not on how the rows are partitioned.
    """
    place = F.pmod(F.xxhash64("keyword", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    keywords = labels.select("keyword").distinct()
    return keywords.where(place >= holdout), keywords.where(~F.coalesce(place >= holdout, F.lit(False)))


def predict_genres(model: PipelineModel, keywords: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """``(keyword, genre)`` for the distinct non-null keywords, by the trained model."""
    distinct = keywords.select(F.col(keyword_col).alias("keyword")).where(F.col("keyword").isNotNull()).distinct()
    scored = model.transform(with_text(distinct))
    labels = model.stages[-2].labels
    to_genre = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_genre.transform(scored).select("keyword", F.col("predicted").alias("genre"))


def train_genre_model(labels: DataFrame, consensus: DataFrame, holdout: float = 0.2, seed: int = 42):
    """Train on the labels of training keywords and evaluate on held-out keywords.

    Returns the model fitted on training keywords and a report comparing its
    agreement with the human consensus against the offline rules on the same
    held-out keywords.
    """
    rows = training_rows(labels)
    train_kw, held_kw = split_keywords(rows, holdout, seed)
    train = with_text(rows.join(train_kw, "keyword"))
    model = genre_pipeline(seed).fit(train)
    held = consensus.where(F.col("genre").isNotNull()).join(held_kw, "keyword").select("keyword", "genre")
    predicted = predict_genres(model, held).withColumnRenamed("genre", "predicted")
    scored = held.join(predicted, "keyword").withColumn("rules", rule_genre(F.col("keyword")))
    report = scored.agg(
        F.count(F.lit(1)).alias("held_out_keywords"),
        F.avg((F.col("predicted") == F.col("genre")).cast("double")).alias("model_agreement"),
        F.avg((F.col("rules") == F.col("genre")).cast("double")).alias("rules_agreement"),
    ).first().asDict()
    report["seed"] = seed
    report["holdout"] = holdout
    return model, report


def save_genre_model(spark: SparkSession, model: PipelineModel, report: dict, path: str) -> None:
    """Store the model and its held-out report side by side."""
    model.write().overwrite().save(f"{path.rstrip('/')}/model")
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").json(
        f"{path.rstrip('/')}/report"
    )


def load_genre_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path.rstrip('/')}/model")


SHARE_COLUMNS = ("tv_share", "movies_share", "sports_share", "kids_share", "entertainment_share")


def viewing_segments(shares: DataFrame, k: int = 6, seed: int = 42, rounds: int = 20, tasks: int = 32) -> DataFrame:
    """Cluster contracts by their five category shares (k-means, fixed seed).

    At most ``rounds`` rounds move the centres.  The rows are dealt to ``tasks`` tasks in a
    fixed order and the segments are numbered by their centres, so the same data give
    the same segments under any session settings.

    Contracts without a positive total have no shares and form segment ``-1``.
    Each segment is named by the category with the largest mean share.
    """
    usable = shares.where(F.col("total") > 0).select(
        "contract", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SHARE_COLUMNS]
    )
    dealt = usable.repartition(tasks, "contract").sortWithinPartitions("contract", *SHARE_COLUMNS)
    assembled = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="features").transform(dealt)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=rounds, tol=1e-4).fit(assembled)
    found = [[round(float(x), 9) for x in centre] for centre in model.clusterCenters()]
    number = {i: n for n, i in enumerate(sorted(range(len(found)), key=found.__getitem__, reverse=True))}
    segment = F.element_at(F.array(*[F.lit(number[i]) for i in range(len(found))]), F.col("cluster") + 1)
    labelled = model.transform(assembled).withColumn("segment", segment).select("contract", "segment", *SHARE_COLUMNS)
    names = [vocab.CATEGORY_LABELS[c.replace("_share", "")] for c in SHARE_COLUMNS]
    centres = [
        (number[i], names[max(range(len(centre)), key=lambda j: centre[j])], *centre)
        for i, centre in enumerate(found)
    ]
    centre_df = shares.sparkSession.createDataFrame(
        centres, ["segment", "segment_label", *[f"centre_{c}" for c in SHARE_COLUMNS]]
    )
    rest = shares.where(~(F.coalesce(F.col("total"), F.lit(0)) > 0)).select(
        "contract", F.lit(-1).alias("segment"), *[F.lit(None).cast("double").alias(c) for c in SHARE_COLUMNS]
    )
    return (
        labelled.join(F.broadcast(centre_df.select("segment", "segment_label")), "segment", "left")
        .unionByName(rest.withColumn("segment_label", F.lit("none")))
        .select("contract", "segment", "segment_label", *SHARE_COLUMNS)
    )


#: Days ahead that a lapse is predicted for, and days back that predict it.
AHEAD, BACK = 7, 28


def _recent_activity(days: Column, end) -> list[Column]:
    """What a contract did up to the day ``end``, as whole numbers: silent days at the end, and
    active days in the last week, the week before and the last four weeks."""
    ago = F.filter(F.transform(days, lambda d: F.datediff(F.lit(end), d)), lambda n: n >= 0)
    within = lambda lo, hi: F.size(F.filter(ago, lambda n: (n >= lo) & (n < hi)))
    return [F.least(F.array_min(ago), F.lit(BACK)).alias("silent"), within(0, 7).alias("week"), within(7, 14).alias("before"), within(0, BACK).alias("recent")]


def fit_lapse_weights(rows: np.ndarray) -> np.ndarray:
    """Logistic regression from rows of four activity numbers, contracts and lapsed contracts."""
    x = np.c_[np.ones(len(rows)), rows[:, :4]]
    n, lapsed = rows[:, 4], rows[:, 5]
    weights, penalty = np.zeros(5), np.array([1e-3, 0.1, 0.1, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (lapsed - n * p) - penalty * weights
        weights = weights + np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return weights


def lapse_risk(raw: DataFrame, start: str, end: str) -> DataFrame:
    """``contract, risk``: how likely each contract has no record in the week after ``end``.

    The model learns from the same range cut a week earlier, where that week is known.  Contracts
    with equal activity are counted together, so the driver gets at most a few ten thousand
    rows, whatever the number of contracts, and the result does not depend on partitions.
    """
    last = parse_day(end)
    cut = last - timedelta(days=AHEAD)
    if cut < parse_day(start):
        raise ValueError(f"{start} to {end} holds no earlier week to learn from; give more than {AHEAD} days")
    active = cut_lineage(active_day_lists(raw, start, end), "active-days")
    names = ["silent", "week", "before", "recent"]
    known = active.where(F.get("days", 0) <= F.lit(cut)).select(*_recent_activity(F.col("days"), cut), (F.element_at("days", -1) <= F.lit(cut)).alias("lapsed"))
    counts = known.groupBy(*names).agg(F.count(F.lit(1)), F.count_if("lapsed")).orderBy(*names).collect()
    weights = fit_lapse_weights(np.array(counts, float).reshape(-1, 6))
    odds = sum((F.lit(float(w)) * F.col(c) for w, c in zip(weights[1:], names)), F.lit(float(weights[0])))
    return active.select("contract", *_recent_activity(F.col("days"), last)).select("contract", (1 / (1 + F.exp(-odds))).alias("risk"))
