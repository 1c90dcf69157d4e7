"""Turn raw documents into tokens for training: filter, deduplicate, decontaminate, mask, encode.

Each stage takes (spark, docs, folder) and works on all that the one before kept.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedway.llm import contamination, jaccard, pieces, repetition, secrets
from feedway.llm.text import written
from feedway.session import ensure_importable
from feedway.tables import table_path


def reject_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    ensure_importable(spark)
    return docs.where(repetition.acceptable(repetition.repetition(F.col("text"))))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    groups = jaccard.near_duplicates(docs)
    return _without(docs, groups.where("doc <> component_id").select("doc"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return _without(docs, contamination.contaminated(docs, benchmark).select(F.col("doc_id").alias("doc")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; documents without any stay as they are."""
    found = secrets.scan(docs)
    changed = F.size("secrets") > 0
    masked = F.when(changed, secrets.masked(F.col("text"), F.col("secrets"))).otherwise(F.col("text"))
    found = found.withColumn("text", masked).withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast("bigint"))
    return found.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, with an end id."""
    ensure_importable(spark)
    coded = docs.select("doc_id", "lang", "source", pieces.encode(F.col("text"), pieces.model_bytes()).alias("ids"))
    return coded.withColumn("n_tokens", F.size("ids"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    dropped = written(dropped.select(F.col("doc").alias("_dropped_doc")).distinct(), "dropped-documents")
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped_doc"), "left_anti")


STAGES = [
    ("quality rules", reject_repetitive),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
