"""Exact token counts of a corpus for every context limit, from one histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.tokens import encoder
from playlake.session import scratch_root

#: Suffix sums are taken within blocks of so many lengths, then over the blocks.
BLOCK = 4096


class _Lengths:
    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(self.vocabulary)
        for batch in batches:
            lengths = np.fromiter(map(len, tokens.encode(batch.column("text"))), np.int64, batch.num_rows)
            length, docs = np.unique(lengths, return_counts=True)
            yield pa.record_batch({"n_tokens": length, "n_docs": docs})


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(n_tokens, n_docs): how many rows of ``docs(text)`` have each encoded length (null text: 0)."""
    lengths = docs.select("text").mapInArrow(_Lengths(vocabulary), "n_tokens long, n_docs long")
    return lengths.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def token_counts(histogram: DataFrame) -> DataFrame:
    """Totals for every length L that occurs in ``histogram(n_tokens, n_docs)``.

    * ``n_docs``, and ``docs_at_least``: documents of L tokens, and of L or more;
    * ``tokens_at_least``: all tokens of the latter;
    * ``truncated_tokens``: what is left of the corpus if every document is cut to L tokens;
    * ``share_within``: the share of documents of at most L tokens, so the q-quantile of the
      lengths is the smallest L whose share is at least q.

    For a limit between two lengths, L the next one above: ``truncated_tokens`` of L less
    ``docs_at_least`` of L for each token that L exceeds the limit by.
    """
    # Both the blocks' sums and their rows need the histogram, which takes a pass over all texts.
    scratch_root(histogram.sparkSession)
    histogram = histogram.checkpoint()
    block = F.floor(F.col("n_tokens") / BLOCK).alias("block")
    rows = histogram.select("*", block, (F.col("n_tokens") * F.col("n_docs")).alias("n"))
    sums = rows.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("n").alias("block_n"))
    above = Window.orderBy(F.desc("block"))
    later = above.rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "block",
        F.coalesce(F.sum("block_docs").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("block_n").over(later), F.lit(0)).alias("later_n"),
        F.sum("block_docs").over(above.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("docs"),
        F.sum("block_n").over(above.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("tokens"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    docs, n = F.sum("n_docs").over(within) + F.col("later_docs"), F.sum("n").over(within) + F.col("later_n")
    return (
        rows.join(sums, "block")
        .withColumns({"docs_at_least": docs, "tokens_at_least": n})
        .select(
            "n_tokens",
            "n_docs",
            "docs_at_least",
            "tokens_at_least",
            F.expr("tokens - tokens_at_least + docs_at_least * n_tokens").alias("truncated_tokens"),
            F.expr("(docs - docs_at_least + n_docs) / docs").alias("share_within"),
        )
    )
