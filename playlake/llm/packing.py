"""Training sequences without padding: documents cut into pieces of power-of-two length."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.tokens import encoder

#: Pieces leave a task in batches of about so many ids.
BATCH_IDS = 1 << 21


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, falling and at most ``longest``, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


class _Pieces:
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"

    def __init__(self, vocabulary: str, end_id: int, longest: int):
        self.vocabulary, self.end, self.longest = vocabulary, np.array([end_id], np.uint32), longest

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(self.vocabulary)
        for batch in batches:
            doc_ids, first, size, held = batch.column("doc_id"), 0, 0, []
            for at, ids in enumerate(tokens.encode(batch.column("text")), 1):
                held += [ids, self.end]
                size += len(ids) + 1
                if size > BATCH_IDS or at == batch.num_rows:
                    yield self._pieces(doc_ids.slice(first, at - first), held)
                    first, size, held = at, 0, []

    def _pieces(self, doc_ids: pa.Array, held: list[np.ndarray]) -> pa.RecordBatch:
        """The documents whose ids and end ids are ``held`` in turn, cut into pieces in place."""
        tokens = np.fromiter(map(len, held[::2]), np.int64, len(doc_ids)) + 1
        lengths = [piece_lengths(n, self.longest) for n in tokens.tolist()]
        doc = np.repeat(np.arange(len(doc_ids)), [len(some) for some in lengths])
        length = np.fromiter(chain.from_iterable(lengths), np.int64, len(doc))
        ends = np.cumsum(length)
        offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
        ids = np.concatenate(held).astype("<u4")
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(pa.array(doc)),
                "start": ends - length - (np.cumsum(tokens) - tokens)[doc],
                "length": length,
                "doc_tokens": tokens[doc],
                "ids": pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
            }
        )


def pack(docs: DataFrame, vocabulary: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Sequences of ``docs(doc_id, text)`` that hold one document each and need no padding.

    A document's ids (``end_id`` last; alone for a null or empty text) are cut into pieces whose
    lengths are ``longest``, a power of two, as often as it fits, and then the binary parts of the
    rest. Each piece is a sequence: sequences of one ``length`` form a bucket, from which a
    training step takes as many as fill its token budget. ``ids`` are little-endian unsigned
    32-bit integers; ``start`` is the piece's place in its document. Rows with equal or null
    doc_ids are separate documents; other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    pieces = docs.select("doc_id", "text").mapInArrow(_Pieces(vocabulary, end_id, longest), _Pieces.schema)
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet with one folder, the bucket, for each length."""
    sequences.write.partitionBy("length").parquet(path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The sequences that ``write_buckets`` wrote; a filter on ``length`` reads only its buckets."""
    schema = f"{_Pieces.schema}, sequence_id long, offset long"
    return spark.read.schema(schema).parquet(path).select([part.split()[0] for part in schema.split(", ")])
