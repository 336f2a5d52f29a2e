"""From the table of documents to packed training windows.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns pieces of packed windows. Stages
are written as Parquet in between, so that a lost executor or a failed stage
never costs more than the work of that stage.

Documents may have nulls in any column but ``doc_id``, which should be unique,
and further columns, which stay. Where there is nothing to learn from, the
quality and language stages keep what they cannot judge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webfunnel.functions.key_bits import split_by_keys
from webfunnel.jobs import work_dir
from webfunnel.llm import decontamination, language_id, line_quality, near_duplicates, packing
from webfunnel.llm.components import stored
from webfunnel.llm.queries import default_tokenizer, table


def keep_good_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines are more likely good than bad."""
    model = line_quality.train(docs, table(spark, data_dir, "labels"))
    return docs.where(line_quality.quality_score("text", model) >= 0.5)


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters that are more likely in one known language than in all others."""
    model = language_id.train(docs)
    return docs.where(language_id.identify("text", model)["score"] >= 0.5) if model.languages else docs


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    folder = work_dir(spark, "pipeline-groups")
    found = near_duplicates.near_duplicates(docs, folder, chunks=20)
    repeated = stored(found.where("doc_id <> component_id").select("doc_id"), f"{folder}/repeated")
    # Texts that are certainly not repeated need no shuffle.
    maybe, once = split_by_keys(docs, F.xxhash64(F.col("doc_id").cast("long")), repeated, F.xxhash64("doc_id"))
    return once.union(maybe.join(repeated, "doc_id", "left_anti").select(docs.columns))


def cut_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without their benchmark passages; a text that was nothing else goes."""
    wanted = decontamination.phrases(table(spark, data_dir, "benchmark"))
    found = docs.select("*", decontamination.contamination("text", wanted, clean=True).alias("benchmark found"))
    hit, words = F.col("benchmark found.n_hit"), F.col("benchmark found.n_words")
    text = F.when(hit > 0, F.col("benchmark found.text")).otherwise(F.col("text"))
    changed = {"text": text, "n_chars": F.when(hit > 0, F.length(text)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)}
    return found.where((hit == 0) | (hit < words)).select(*(changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of all documents in windows of 4096."""
    return packing.pack(docs, default_tokenizer(), separator=2)


STAGES = [
    ("quality", keep_good_lines),
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmarks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, folder = table(spark, data_dir, "documents"), work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
