"""Ready-to-run jobs over a folder of Parquet tables: each takes
``(spark, data_dir)`` and returns the whole result of one operator."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webfunnel.jobs import work_dir
from webfunnel.llm import decontamination, jaccard_join, language_id, lattice_model, lexical_search, license_scan, line_quality, near_duplicates, packing, warc_archive


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int, key: str = "doc_id") -> Column:
    """Fold of a row, fixed by its id, so that training and held-out rows never mix."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def line_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; two folds of three train the line model."""
    documents = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(fold(3) != 1)
    model = line_quality.train(documents, labels)
    scored = documents.select("doc_id", (fold(3) == 1).alias("held_out"), line_quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; three folds of four train the model."""
    documents = table(spark, data_dir, "documents")
    model = language_id.train(documents.where(fold(4) != 2))
    found = documents.select("doc_id", (fold(4) == 2).alias("held_out"), language_id.identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def warc_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the archive's records as read back."""
    pages = table(spark, data_dir, "pages")
    folder = work_dir(spark, "warc")
    warc_archive.write_archive(pages.select(F.col("page_id").alias("record_id"), "url", F.encode("html", "UTF-8").alias("payload")), folder)
    return warc_archive.read_archive(spark, folder).select(
        F.col("record_id").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def benchmark_decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in every document, and how many of its words they cover."""
    wanted = decontamination.phrases(table(spark, data_dir, "benchmark"))
    found = table(spark, data_dir, "documents").select("doc_id", decontamination.contamination("text", wanted).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return packing.tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into windows of 4096 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), default_tokenizer(), separator=2, known_words=1_500_000)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the
    first document of each group is kept."""
    documents = table(spark, data_dir, "documents")
    found = near_duplicates.near_duplicates(documents, work_dir(spark, "near-duplicates"), width=3, threshold=0.85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def lattice_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; nine folds of ten train the model."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    documents = table(spark, data_dir, "documents").select("doc_id", "text", (fold(10) != 0).alias("learn"))
    return lattice_model.score_documents(documents, model, work_dir(spark, "lattice"))


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.license_notices(table(spark, data_dir, "documents"))


def lexical_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of every benchmark item."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), work_dir(spark, "search"))


def jaccard_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    return jaccard_join.similar_documents(table(spark, data_dir, "documents"), work_dir(spark, "jaccard"), width=3, threshold=0.9)
