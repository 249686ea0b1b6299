"""The corpus operators applied to whole tables; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmpulse.llm import alignment, bpe, personal_data, quality_rules, secret_scan, simhash
from harmpulse.llm.importance_resampling import classify_quality
from harmpulse.llm.order_minhash import compare_with_next
from harmpulse.llm.packing import pack_documents
from harmpulse.llm.sharding import assign_shards
from harmpulse.llm.spans import as_text
from harmpulse.llm.warc_index import archive_and_read_back
from harmpulse.llm.whitening import whiten
from harmpulse.sources.tables import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def importance_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents resemble those labelled good: log-importance, sampling key and verdict per document."""
    found = classify_quality(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))
    return found.select("doc_id", "log_importance", "key", "kept")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of known formats and random-looking strings in every document, as counts and spans."""
    found = secret_scan.scan_secrets(_read(spark, tables_dir, "documents"), keep=["doc_id"])
    counts = [_count("base", kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("base")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read it back through the capture index."""
    return archive_and_read_back(_read(spark, tables_dir, "pages"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the word-level vocabulary and decode it again, as lengths and digests."""
    source = bpe.read_vocabulary()
    encoded = _read(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text"), source).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), source))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality ledger of every document with the verdicts of the base and the standard policy."""
    ledger = quality_rules.rule_ledger(_read(spark, tables_dir, "documents"), keep=["doc_id"])
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = ~quality_rules.fails(quality_rules.STANDARD)
    return ledger.select("doc_id", *measures, quality_rules.fails(quality_rules.BASE).alias("base_failed"), kept.alias("kept"), "failure_bits")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, F.lit("0"))).alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and words that disclose it, as counts and spans."""
    found = personal_data.scan_personal_data(_read(spark, tables_dir, "documents"), keep=["doc_id"])
    counts = [_count("base", kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("base")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the fingerprint of every document compares with those of an edited copy and of the next document."""
    return compare_with_next(_read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_documents(_read(spark, tables_dir, "documents"), bpe.read_vocabulary())


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, none of them above 16 MB of text."""
    return assign_shards(_read(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading components of every embedding, whitened."""
    return whiten(_read(spark, tables_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary fall together in every document."""
    vocabularies = alignment.read_vocabularies(os.environ["TOKENIZER_DIR"])
    found = alignment.align_and_weigh(_read(spark, tables_dir, "documents"), *vocabularies)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
