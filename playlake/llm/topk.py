"""Exact search for the vectors with the highest integer inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.session import scratch_root

#: Candidates and queries of one block; a task holds one score for each pair of the two.
CANDIDATES, QUERIES = 4096, 1024


def quantized(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component as integers; null where one is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def _dense(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of scores, the columns of its k highest, ties to the smaller of ``ids`` (ascending)."""
    k = min(k, scores.shape[1])
    for row, (line, query) in enumerate(zip(scores, own, strict=True)):
        others = np.flatnonzero(ids != query)
        values = line[others]
        if len(values) > k:
            least = np.partition(values, len(values) - k)[len(values) - k]
            above = np.flatnonzero(values > least)
            chosen = np.concatenate([above, np.flatnonzero(values == least)[: k - len(above)]])
        else:
            chosen = np.arange(len(values))
        yield row, others[chosen]


def _block(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of a block of candidates for each query of a block of queries."""
    queries, docs = (rows[rows["is_query"] == flag].sort_values("vec_id") for flag in (True, False))
    if queries.empty or docs.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    width = max(map(len, rows["vector"]))
    wanted, weights = _dense(queries["vector"], width), _dense(docs["vector"], width)
    scores = np.zeros((len(queries), len(docs)), np.int64)
    # Term at a time: every query that has the term adds its weight times the term's postings.
    for term in range(width):
        having, postings = np.flatnonzero(wanted[:, term]), np.flatnonzero(weights[:, term])
        if len(having) and len(postings) == len(docs):
            scores[having] += wanted[having, term, None] * weights[:, term]
        elif len(having) and len(postings):
            scores[np.ix_(having, postings)] += wanted[having, term, None] * weights[postings, term]
    query_ids, ids = queries["vec_id"].to_numpy(), docs["vec_id"].to_numpy()
    found = list(best(scores, ids, query_ids, k))
    lines = np.repeat([row for row, _ in found], [len(columns) for _, columns in found])
    columns = np.concatenate([columns for _, columns in found])
    return pd.DataFrame({"query_id": query_ids[lines], "vec_id": ids[columns], "score": scores[lines, columns]})


def top_k(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k best rows of ``vectors(vec_id, embedding)`` for each query.

    Queries are the rows where ``queries`` holds; candidates are all rows with another vec_id. A
    score is the inner product of the quantized vectors, ties go to the smaller vec_id, and ranks
    start at 1. Null vectors, those with a null or non-finite component, and rows without a vec_id
    take no part; empty vectors score 0; a shorter vector counts as ending in zeros. Rows that
    repeat a vec_id are one row, that with the smallest vector.

    Every block of queries meets every block of candidates, each pair of blocks in a task of its
    own, and leaves k rows for each query; a last step merges these.
    """
    scratch_root(vectors.sparkSession)
    rows = vectors.select("vec_id", queries.alias("is_query"), quantized(F.col("embedding"), scale).alias("vector"))
    rows = rows.where("vec_id is not null and vector is not null")
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")).checkpoint()
    counts = rows.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()
    doc_blocks, query_blocks = -(-counts[0] // CANDIDATES) or 1, -(-counts[1] // QUERIES) or 1

    def spread(part: DataFrame, is_query: bool, own: str, blocks: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own)
        each = F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, others - 1)))).alias(other)
        part = part.select("vec_id", "vector", F.lit(is_query).alias("is_query"), mine, each)
        return part.select("vec_id", "vector", "is_query", "query_block", "doc_block")

    blocks = spread(rows.where("is_query"), True, "query_block", query_blocks, "doc_block", doc_blocks).unionByName(
        spread(rows, False, "doc_block", doc_blocks, "query_block", query_blocks)
    )
    found = blocks.groupBy("query_block", "doc_block").applyInPandas(
        lambda rows: _block(rows, k), "query_id long, vec_id long, score long"
    )
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id", "score")))
    merged = found.groupBy("query_id").agg(F.slice(best_first, 1, k).alias("best"))
    ranked = merged.select("query_id", F.posexplode("best").alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
