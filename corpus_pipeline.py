"""From raw documents to training sequences, one written table after the other.

Each stage takes all rows that the one before it kept and returns documents again; the last one
returns the packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from playlake.llm import mixing, packing, pii, quality, similar
from playlake.llm.queries import VOCABULARY
from playlake.llm.tokens import vocabulary
from playlake.session import scratch_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its shingles."""
    return similar.one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share by weight, some documents twice."""
    return mixing.mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences of at most 2048 tokens without padding; ``length`` names the bucket."""
    return packing.pack(docs, vocabulary(VOCABULARY), end_id=1)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each writes Parquet that the next one reads."""
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
