"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack it.

Each stage takes the session, the documents that the stage before kept, and the folder
with the other tables. All but the last return documents with the columns they were
given. ``run`` writes what each stage returns and reads it again for the next one, so a
lost executor never costs more than the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm import decontamination, line_dedup, packing, shingle_join, toxicity
from stowage.session import write_and_reread


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = toxicity.train(docs, labels, toxicity.learning_fold(F.col("doc_id")))
    return toxicity.score(docs, model).filter(F.col("predicted") == 0).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that others hold too; ``n_chars`` follows the text."""
    kept = line_dedup.drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, with the smallest id, of each group of near duplicates; those without an id are all kept."""
    unnamed = docs.filter(F.col("doc_id").isNull())
    groups = shingle_join.near_duplicate_components(docs.filter(F.col("doc_id").isNotNull()))
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]).unionByName(unnamed)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packing."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, source_dir), f"corpus_{name}")
    return docs
