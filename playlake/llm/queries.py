"""The corpus operators over a folder's ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import (
    collocations,
    decontamination,
    mixing,
    packing,
    pii,
    quality,
    similar,
    tokencounts,
    tokenfiles,
    topk,
    toxicity,
    warc,
    whitening,
)
from playlake.llm.tokens import vocabulary
from playlake.session import scratch_root

VOCABULARY = "word_bpe_49k.json"
CRAWL_DATE = "2024-04-01T00:00:00Z"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar.similar_groups(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files; return place, size and checksum of each as read back."""
    path = _new_folder(spark, "token-files")
    tokenfiles.write_token_files(_table(spark, folder, "documents"), path, vocabulary(VOCABULARY), end_id=2)
    docs = tokenfiles.read_token_files(spark, path)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.personal_data(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> F.Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    kinds = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(of(*kinds)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a field that a fifth of the labels had no part in."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    field = toxicity.train(docs, _table(spark, folder, "labels"), ~held_out)
    scored = toxicity.toxicity(docs, field)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted, "toxic_spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality(_table(spark, folder, "documents")).drop("lang", "source")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives; return what the records say when read back."""
    path = _new_folder(spark, "web-archive")
    warc.write_warc(_table(spark, folder, "pages"), path, CRAWL_DATE)
    records = warc.read_warc(spark, path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pieces of all documents, at most 2048 tokens each, in buckets of one length; return them as read back."""
    path = _new_folder(spark, "packed-sequences")
    pieces = packing.pack(_table(spark, folder, "documents"), vocabulary(VOCABULARY), end_id=1, longest=2048)
    packing.write_buckets(pieces, path)
    return packing.read_buckets(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    histogram = tokencounts.length_histogram(_table(spark, folder, "documents"), vocabulary(VOCABULARY))
    return tokencounts.token_counts(histogram)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mixture of the sources takes from every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).drop("text", "source")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations.collocations(_table(spark, folder, "documents"), least=30, top=2000)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first 16 uncorrelated components."""
    found = whitening.whitened(_table(spark, folder, "embeddings"), most=16)
    return found.withColumn("deviation", F.col("deviation").cast("long"))
