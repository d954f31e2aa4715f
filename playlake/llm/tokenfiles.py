"""Token ids of documents in binary files, with one compression dictionary for all of them.

A file holds, as Zstandard frames (see ``frames``):

1. a skippable frame with the file's number (unsigned 64-bit) and the SHA-256 of the dictionary,
2. one frame for each document, its ids as little-endian unsigned 32-bit integers,
3. a skippable frame with the index: for each document its doc_id, the position of its frame, the
   frame's size and the number of ids, as four arrays of 64-bit integers, then their length.

So a single short document is read by its position alone, and its frame is small although it
was compressed by itself, since the dictionary knows what usually follows what.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.frames import SEPARATOR, file_count, read_files, skippable, skippable_content, write_frames
from playlake.llm.sample import sample_rows
from playlake.llm.tokens import encoder

#: The dictionary is trained on so many documents of at most so many characters.
DICTIONARY_DOCS, DICTIONARY_CHARS = 1500, 4000
DICTIONARY_BYTES = 64 << 10
_NO_ID = np.iinfo(np.int64).min


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary from samples; where they are too few to train on, the samples."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size] or b"\0" * 8


class _FileOfTask:
    """Lays out a task's documents, given in order, as the frames of one file."""

    def __init__(self, vocabulary: str, end_id: int, dictionary: bytes):
        self.vocabulary, self.end_id, self.dictionary = vocabulary, end_id, dictionary

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(self.vocabulary)
        zstd = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(self.dictionary))
        digest = hashlib.sha256(self.dictionary).digest()
        header = skippable(struct.pack("<Q", TaskContext.get().partitionId()) + digest)
        at = len(header) + len(SEPARATOR)
        index: list[tuple[int, int, int, int]] = []
        for batch in batches:
            frames = [] if index else [header]
            ids_of = tokens.encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), ids_of, strict=True):
                ids = np.append(ids, np.uint32(self.end_id)).astype("<u4")
                frames.append(zstd.compress(ids.tobytes()))
                index.append((_NO_ID if doc_id is None else doc_id, at, len(frames[-1]), len(ids)))
                at += len(frames[-1]) + len(SEPARATOR)
            if index:
                yield pa.record_batch({"frame": pa.array(frames, pa.binary())})
        if index:
            table = np.array(index, dtype="<i8").T.tobytes() + struct.pack("<Q", len(index))
            yield pa.record_batch({"frame": pa.array([skippable(table)], pa.binary())})


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every whole text of ``docs(doc_id, text)`` and write the ids in ascending doc_id order.

    Each document ends with ``end_id``; one with a null or empty text has that id alone. Rows
    without a doc_id come first; rows that share one stay next to each other. Other columns are
    ignored. The dictionary is kept beside the files.
    """
    docs = docs.select("doc_id", "text")
    sample = sample_rows(docs, F.col("doc_id"), DICTIONARY_DOCS, DICTIONARY_CHARS)
    texts = pa.array([text for _, text in sample], pa.string())
    dictionary = train_dictionary([ids.astype("<u4").tobytes() for ids in encoder(vocabulary).encode(texts)])
    kept = docs.sparkSession.createDataFrame([(bytearray(skippable(dictionary)),)], "frame binary")
    write_frames(kept.coalesce(1), path, "dictionary")
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.repartitionByRange(file_count(docs, "text"), *order).sortWithinPartitions(*order)
    write_frames(ordered.mapInArrow(_FileOfTask(vocabulary, end_id, dictionary), "frame binary"), path, "tokens")


def _index(data: memoryview) -> tuple[int, bytes, np.ndarray]:
    """A file's number, its dictionary's hash, and its index as four rows."""
    header = skippable_content(data)
    end = len(data) - len(SEPARATOR)
    (docs,) = struct.unpack_from("<Q", data, end - 8)
    table = np.frombuffer(data[end - 8 - 32 * docs : end - 8], dtype="<i8").reshape(4, docs)
    return struct.unpack_from("<Q", header)[0], bytes(header[8:40]), table


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for content in chain.from_iterable(batch.column("content") for batch in batches):
        number, _, table = _index(memoryview(content.as_buffer()))
        yield pa.record_batch({"file": [number], "tokens": [int(table[3].sum())]})


class _Documents:
    """Every document of the files, decompressed by itself, about ``BATCH_BYTES`` at a time."""

    BATCH_BYTES = 1 << 23
    schema = "file long, doc_id long, before long, n_tokens long, ids binary"

    def __init__(self, dictionary: bytes):
        self.dictionary = dictionary

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(self.dictionary))
        digest = hashlib.sha256(self.dictionary).digest()
        for content in chain.from_iterable(batch.column("content") for batch in batches):
            data = memoryview(content.as_buffer())
            number, made_with, (ids, at, size, tokens) = _index(data)
            if made_with != digest:
                raise ValueError("these token files were written with another dictionary")
            ends = np.cumsum(tokens)
            first = 0
            while first < len(ids):
                last = max(first + 1, int(np.searchsorted(4 * ends, 4 * (ends[first] - tokens[first]) + self.BATCH_BYTES)))
                some = slice(first, last)
                frames = [zstd.decompress(data[a : a + n]) for a, n in zip(at[some], size[some], strict=True)]
                yield pa.record_batch(
                    {
                        "file": pa.array(np.full(last - first, number, np.int64)),
                        "doc_id": pa.array(ids[some], mask=ids[some] == _NO_ID),
                        "before": pa.array(ends[some] - tokens[some]),
                        "n_tokens": pa.array(tokens[some]),
                        "ids": pa.array(frames, pa.binary()),
                    }
                )
                first = last


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from the files; ``start`` counts the ids of all documents before.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    files = read_files(spark, path, "tokens")
    dictionary = bytes(skippable_content(memoryview(read_files(spark, path, "dictionary").first()["content"])))
    docs = files.mapInArrow(_Documents(dictionary), _Documents.schema)
    # One row of two numbers for each file, so the window and the broadcast stay small. A shuffle
    # would carry all ids.
    totals = files.mapInArrow(_totals, "file long, tokens long").alias("a")
    starts = F.expr("coalesce(sum(tokens) over (order by file rows between unbounded preceding and 1 preceding), 0)")
    starts = totals.select("file", starts.alias("file_start"))
    return docs.join(F.broadcast(starts), "file").select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids")
