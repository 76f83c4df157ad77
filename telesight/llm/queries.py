"""Corpus jobs on stored tables.  Each takes the session and the folder of the tables.

``documents`` holds ``doc_id, text, lang, source, n_chars``; ``pages`` holds ``page_id,
url, html``; ``embeddings`` holds ``vec_id, embedding``.  Vocabulary files are read from
``tokenizers``, by default the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesight.llm import (
    bpe, divergence, exact, interpolation, language, licenses, neardup, packing, passages, secret_scan, spelling, vectors, warc,
)
from telesight.session import cut_lineage, scratch_path

RANKS = "byte_bpe_50k.tiktoken"
#: The same vocabulary with its special tokens.
SPECIAL = "byte_bpe_50k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _ranks(tokenizers: str | None) -> dict[bytes, int]:
    return bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))


def document_and_page_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence of every document and web page, to decide what may be trained on.

    A document's path is its source and id, a page's path is its URL.
    """
    documents = _table(spark, root, "documents").select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), F.concat_ws("/", F.lit("documents"), "source", "doc_id").alias("path"), "text"
    )
    pages = _table(spark, root, "pages").select(
        F.lit(None).cast("long").alias("doc_id"), "page_id", licenses.url_path(F.col("url")).alias("path"), F.col("html").alias("text")
    )
    files = documents.unionByName(pages)
    return files.drop("text").join(licenses.find_licences(files), "path", "left")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds credentials, with counts and digests to compare scans."""
    docs = _table(spark, root, "documents")
    model = secret_scan.train_character_model(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs.select("doc_id", "text"), model)

    def count(kind: int):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secret_spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one stays of all with the same text."""
    return exact.mark_copies(_table(spark, root, "documents"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left without the passages that repeat."""
    kept = passages.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3))
    docs = _table(spark, root, "documents").withColumn("held_out", F.coalesce(fold == 1, F.lit(False)))
    langs, model = language.learn_languages(docs.where(fold != 1))
    found = language.identify_language(docs.select("doc_id", "held_out", "text"), langs, model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang_shares")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one that stays."""
    return neardup.group_near_duplicates(_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding."""
    return vectors.link_vectors(_table(spark, root, "embeddings"))


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    ranks = _ranks(tokenizers)
    return bpe.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), ranks, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its WARC archive holds it, after writing the archive and reading it back."""
    path = scratch_path(spark, "warc")
    pages = _table(spark, root, "pages")
    warc.write_archives(pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload")), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, with_payload=False))
    page_id = F.try_element_at(F.col("metadata")[0]["fields"], F.lit("capture-id")).cast("long")
    captures = cut_lineage(captures.select("capture_id", page_id.alias("page_id"), *[
        f"response.{c}" for c in ("payload_bytes", "payload_digest", "type", "refers_to")
    ]), "captures")
    originals = captures.where("type = 'response'").join(captures.select(F.col("refers_to").alias("capture_id")).distinct(), "capture_id", "left_semi")
    originals = originals.groupBy(F.col("capture_id").alias("refers_to")).agg(F.max("page_id").alias("original"))
    return captures.join(originals, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("original").alias("refers_to")
    )


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = packing.tokenise(_table(spark, root, "documents"), _ranks(tokenizers), packing.read_special_tokens(os.path.join(folder, SPECIAL)))
    return packing.pack(packing.with_checksum(pieces))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model learned from four fifths of the documents finds each of them."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1, F.lit(False))
    return interpolation.score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words each uses more."""
    return divergence.compare_sources(_table(spark, root, "documents"))


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """The common form of every word, after planting a typing error in one of 97 words."""
    return spelling.spelling_variants(_table(spark, root, "documents"), typo_every=97)
