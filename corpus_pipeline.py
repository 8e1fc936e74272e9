"""The training corpus, step by step: each stage works on what the one before it kept."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from histolog.llm.decontaminate import drop_contaminated
from histolog.llm.line_dedup import drop_repeated_lines
from histolog.llm.mixture import take_mix
from histolog.llm.quality import keep_good_documents
from histolog.llm.rows import read_table
from histolog.llm.simhash import drop_near_duplicates
from histolog.session import shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects short, repetitive and depleted documents and removes lines common on a source."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that repeat an earlier line, and documents of which nothing is left."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents, some twice (``copies``), so that sources weigh 5, 2, 1 in turn."""
    return take_mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` in ``sf_dir``; each result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), os.path.join(shared_dir(spark), "corpus", uuid.uuid4().hex)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
