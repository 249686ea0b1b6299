"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame that is
stored before the next one starts. All but the last return documents with the
columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmpulse.llm.bpe import read_vocabulary
from harmpulse.llm.importance_resampling import classify_quality
from harmpulse.llm.packing import pack_documents
from harmpulse.llm.quality_rules import STANDARD, fails, rule_ledger
from harmpulse.llm.secret_scan import redact_secrets
from harmpulse.llm.simhash import drop_near_duplicates
from harmpulse.sources.tables import store_table, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled bad more than the good ones."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return classify_quality(docs, labels).where("kept").select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the standard policy."""
    ledger = rule_ledger(docs.withColumn("_document", F.struct(*docs.columns)), keep=["_document"])
    return ledger.where(~fails(STANDARD)).select("_document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the smallest id of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kinds."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", keep_one_of_each),
    ("secret scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
