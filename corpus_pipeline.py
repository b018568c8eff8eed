"""The corpus pipeline: from raw documents to token ids.

Toxic documents go first, then exact copies, near-duplicates and documents that
hold benchmark passages. What is left is tokenised. Each stage reads what the one
before kept from a table in the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cdcweave.llm import benchmark_overlap, byte_bpe, exact_dedup, near_dedup, toxicity
from cdcweave.llm.frames import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of documents with equal text."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each component of near-duplicates (5-word shingles, similarity of 0.8 or more)."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with too many words in benchmark passages."""
    return benchmark_overlap.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document under the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return byte_bpe.encode_documents(docs, byte_bpe.ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return what the last one makes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
