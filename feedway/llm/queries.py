"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedway.llm import (
    contamination, filter_audit, jaccard, language, packing, passages, pieces, repetition, secrets, site_style, substrings, url_rules,
    vector_codes,
)
from feedway.llm.text import written
from feedway.session import ensure_importable
from feedway.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to fetch each page, by listed sites and by rules mined from the labels."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    labels = read(spark, folder, "labels").select("doc_id", "quality", "toxic")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", F.coalesce(bad, F.lit(False)).alias("bad"))
    return url_rules.judge(pages, labelled).select("page_id", "verdict.*")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts per kind and the places of all of them."""
    found = secrets.scan(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda x: x["kind"].isin(*secrets.BASE))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [count(kind) for kind in secrets.BASE]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are kept: long enough and without much repetition."""
    ensure_importable(spark)
    docs = read(spark, folder, "documents")
    found = docs.select("doc_id", repetition.repetition(F.col("text")).alias("r"),
                        *[c.alias(n) for n, c in repetition.line_and_character_counts(F.col("text")).items()])
    r = F.col("r")
    return found.select("doc_id", "r.n_words", "word_chars", "n_symbols", "n_dup_lines", "r.n_repeat_words",
                        repetition.base_failed(r).alias("base_failed"), repetition.acceptable(r).alias("kept"),
                        "r.n_long_repeat_words", "r.longest_repeat")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, in order or rearranged."""
    return contamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token ids and the text decoded from them, as counts and digests."""
    ensure_importable(spark)
    proto = pieces.model_bytes()
    coded = read(spark, folder, "documents").select("doc_id", pieces.encode(F.col("text"), proto).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(pieces.decode(F.col("ids"), proto), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    found = site_style.main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("bigint").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language as its text shows it; a fifth of the documents is never learned from."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.rejected")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that a document shares with an earlier one, even if some words differ."""
    found = passages.repeated_passages(read(spark, folder, "documents"))
    return found.withColumnsRenamed({"doc": "doc_id", "source": "source_doc_id"})


def substring_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already say, and a digest of what stays."""
    found = substrings.deduplicated(read(spark, folder, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return jaccard.near_duplicates(read(spark, folder, "documents")).withColumnRenamed("doc", "doc_id")


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as four bytes, how far its codebook entries are from it, and that summed per label."""
    coded, codebooks = vector_codes.compressed(read(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = written(coded, "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, at each step of each order."""
    return filter_audit.audited(read(spark, folder, "documents"), read(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4,096 tokens."""
    docs = read(spark, folder, "documents")
    pieces = packing.token_pieces(docs, packing.tokenizer_json()).select(
        "doc_id", "piece", "start", F.size("ids").cast("bigint").alias("length"), packing.checksum(F.col("ids")).alias("ids_crc32"))
    return packing.packed(pieces.repartition(packing.packing_tasks(docs)), "length")
