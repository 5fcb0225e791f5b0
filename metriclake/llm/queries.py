"""The operators applied to whole tables of a folder; each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metriclake.llm import (
    byte_bpe,
    decontamination,
    html_text,
    language_id,
    license_scan,
    line_dedup,
    packing,
    quality_model,
    simhash,
    topk,
    url_filter,
)

URL_RULES = (
    url_filter.Rule("org/", "allow"),
    url_filter.Rule("example.org/es/", "block"),
    url_filter.Rule("example.org/en/1", "block"),
    url_filter.Rule("com/fr/", "allow"),
    url_filter.Rule("com/de/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def _held_out() -> Column:
    """The quarter of documents that no model learns languages from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    documents = _table(spark, folder, "documents")
    learned = language_id.fit_languages(documents.where(~_held_out()), sample_by=F.col("doc_id"))
    found = language_id.identify_languages(documents, learned)
    return found.withColumn("held_out", _held_out())


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that no earlier line resembles, and how many were dropped."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "lines_dropped")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that is the text or notice of a known licence."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good and not toxic."""
    good = _table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return quality_model.score_quality(_table(spark, folder, "documents"), good)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint (hexadecimal) and the smallest id of its group."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"), words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by host and path rules, else by wildcard patterns."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences, with a checksum of the ids of each piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_examples(_table(spark, folder, "documents"), tokenizer, end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of the byte-level BPE ids of every document and of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, folder, "documents"), ranks)
    hashed = encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_bpe.decode_ids(hashed, ranks).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")
