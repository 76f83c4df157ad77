"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept and returns the columns of ``documents``;
the last returns the layout of the training sequences.  ``run`` applies all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesight.llm import bpe, exact, language, neardup, packing, secret_scan
from telesight.session import cut_lineage


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified: null texts and texts
    without letters.  A missing ``lang`` is filled in."""
    langs, model = language.learn_languages(docs)
    found = language.identify_language(docs, langs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return neardup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    model = secret_scan.train_character_model(secret_scan.labelled_samples(docs))
    masked = secret_scan.mask_secrets(secret_scan.find_secrets(docs, model))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay out the tokens of all documents in as few training sequences as possible."""
    folder = os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    special = packing.read_special_tokens(os.path.join(folder, "byte_bpe_50k.json"))
    return packing.pack(packing.with_checksum(packing.tokenise(docs, ranks, special)))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
