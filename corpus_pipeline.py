"""Turns raw documents into packed training sequences.

Poor texts go first, so that no later stage counts them. Lines that many documents
share are dropped before near duplicates are sought, as they make different
documents alike. Benchmark passages are cut from what is left, and the rest is
packed. Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseflow.llm import contamination, lines, packing, quality, simhash
from leaseflow.llm.encoding import tokenizer_file
from leaseflow.session import write_scratch


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, if there is one, as the length of the new texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines found in ten documents or more."""
    return _measured(lines.drop_common_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate component."""
    return simhash.one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages out, and drops documents that hold little else."""
    return _measured(contamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs token ids into sequences of at most 4096: one row per piece."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
