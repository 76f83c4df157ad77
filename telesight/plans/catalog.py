"""Access to the stored input tables of a data root (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telesight.sources.tables import load_table

VIEWING_LOG = "viewing_log"
SEARCH_LOG = "search_log"
KEYWORD_LABELS = "keyword_labels"
MODEL_REPLIES = "model_replies"
CONTRACT_ACCOUNTS = "contract_accounts"


def viewing_log(spark: SparkSession, root: str) -> DataFrame:
    """Raw viewing records: ``_id, _index, _source, source_file``."""
    return load_table(spark, root, VIEWING_LOG)


def search_log(spark: SparkSession, root: str) -> DataFrame:
    """Raw search events: ``event_id, source_day, event_time, user_id, keyword, ...``."""
    return load_table(spark, root, SEARCH_LOG)


def keyword_labels(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, KEYWORD_LABELS)


def model_replies(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, MODEL_REPLIES)


def contract_accounts(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, CONTRACT_ACCOUNTS)
