"""Passages of benchmark items in documents, found by winnowed fingerprints.

A window is ten consecutive words of an item, or a whole shorter item. Its fingerprint is the
smallest hash among its runs of five words. Two equal windows have the same fingerprint, so texts
that share a window, wherever it stands, also share that fingerprint, while only about a third of
all runs is ever a fingerprint.

* Documents keep the windows whose fingerprint some item has; a filter of fixed size tells.
* Neighbouring ones form a passage. A passage that many documents repeat is looked up once.
* Each window of a passage is then compared as a whole, so that hits extend as far as the texts
  agree and no further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.idfilter import IdFilter
from playlake.llm.ngrams import WordScanner, Words, scrambled, sequence_hashes, whole_sequences
from playlake.llm.shingles import chunks
from playlake.session import scratch_root

WINDOW, GRAM = 10, 5
#: Everything in ASCII but digits and letters ends a word.
_BLANKS = [c for c in range(128) if not chr(c).isalnum()]


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, hash, fingerprint) of every window of ``length`` words."""
    grams = sequence_hashes(words.hashes, min(GRAM, length))
    least, covered, wanted = grams, 1, length - min(GRAM, length) + 1
    while covered < wanted:  # the smallest of ever more neighbours
        step = min(covered, wanted - covered)
        least, covered = np.minimum(least[: len(least) - step], least[step:]), covered + step
    at = np.flatnonzero(whole_sequences(words, length))
    return at, sequence_hashes(words.hashes, length)[at], least[at]


#: Words inside any of the sorted ``spans``, which may overlap.
_COVERED = """aggregate(
    spans,
    struct(0 as n, 0 as until),
    (held, span) -> struct(
        held.n + greatest(0, span.end - greatest(span.first, held.until)) as n,
        greatest(held.until, span.end) as until),
    held -> held.n)"""


class _ItemWindows:
    schema = "item string, length int, window long, print long"

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(_BLANKS)
        for batch in batches:
            items, before = batch.column("item"), 0
            for texts in chunks(batch.column("text").to_pylist()):
                words = scanner.scan(texts)
                sizes = np.bincount(words.text, minlength=len(texts))
                for length in np.unique(np.minimum(sizes[sizes > 0], WINDOW)).tolist():
                    at, window, least = _windows(words, length)
                    # Shorter windows are whole items only.
                    fits = sizes[words.text[at]] == length if length < WINDOW else np.ones(len(at), bool)
                    yield pa.record_batch(
                        {
                            "item": items.take(pa.array(before + words.text[at][fits])),
                            "length": pa.array(np.full(fits.sum(), length, np.int32)),
                            "window": window[fits].view(np.int64),
                            "print": least[fits].view(np.int64),
                        }
                    )
                before += len(texts)


class _Passages:
    """Each document's number of words and its runs of neighbouring windows with a known fingerprint."""

    passage = pa.struct(
        [("passage", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("windows", pa.list_(pa.int64())), ("prints", pa.list_(pa.int64()))]
    )
    schema = (
        "number long, doc_id long, n_words long, "
        "passages array<struct<passage: long, start: int, length: int, windows: array<long>, prints: array<long>>>"
    )

    def __init__(self, known: IdFilter, lengths: list[int]):
        self.known, self.lengths = known, lengths

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(_BLANKS)
        for batch in batches:
            sizes, found = [], []
            for texts in chunks(batch.column("text").to_pylist()):
                words = scanner.scan(texts)
                sizes.append(np.bincount(words.text, minlength=len(texts)))
                found += self._found(words, sizes[-1])
            yield pa.record_batch(
                {
                    "number": batch.column("number"),
                    "doc_id": batch.column("doc_id"),
                    "n_words": np.concatenate([np.empty(0, np.int64), *sizes]).astype(np.int64),
                    "passages": pa.array(found, pa.list_(self.passage)),
                }
            )

    def _found(self, words: Words, sizes: np.ndarray) -> list[list[dict]]:
        passages: list[list[dict]] = [[] for _ in sizes]
        firsts = np.cumsum(sizes) - sizes
        for length in self.lengths:
            at, window, least = _windows(words, length)
            maybe = self.known.may_hold(pa.array(least.view(np.int64))).to_numpy(zero_copy_only=False)
            at, window, least = at[maybe], window[maybe], least[maybe]
            text = words.text[at]
            cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(text) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(at)], strict=True):
                if a < b:
                    name = scrambled(sequence_hashes(window[a:b], b - a) + np.uint64(length)).view(np.int64)[0]
                    passages[text[a]].append(
                        {
                            "passage": name,
                            "start": at[a] - firsts[text[a]],
                            "length": length,
                            "windows": window[a:b].view(np.int64),
                            "prints": least[a:b].view(np.int64),
                        }
                    )
        return passages


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) for each row of ``docs(doc_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z. ``n_hit``
    counts the words inside a window of ``items(item_id, text)``; ``items`` lists the ids of the
    items that such windows belong to, as sorted strings. Null texts have no words, and items
    without words are never found. Items without an id mark words but are not listed; rows that
    repeat an id count as one item. Repeated documents come back as often as they are given;
    other columns are ignored.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    texts = items.select(F.col("item_id").cast("string").alias("item"), "text")
    owners = texts.mapInArrow(_ItemWindows(), _ItemWindows.schema)
    # Windows of the same items share one list of them.
    windows = owners.groupBy("window", "print").agg(F.array_sort(F.collect_set("item")).alias("items"))
    windows = windows.withColumn("owners", F.md5(F.to_json("items").cast("binary"))).checkpoint()
    lengths = sorted(row.length for row in owners.select("length").distinct().collect())  # ten at most

    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.col("doc_id").cast("long"), "text")
    found = _Passages(IdFilter(windows.select("print")), lengths)
    scanned = numbered.mapInArrow(found, _Passages.schema).checkpoint()
    places = scanned.select("number", F.inline("passages"))

    pairs = F.arrays_zip("windows", "prints")
    alone = places.dropDuplicates(["passage"]).select("passage", F.posexplode(pairs).alias("at", "of"))
    alone = alone.select("passage", "at", F.col("of.windows").alias("window"), F.col("of.prints").alias("print"))
    hits = alone.join(windows.select("window", "print", "owners"), ["window", "print"]).groupBy("passage")
    hits = hits.agg(F.collect_list("at").alias("hits"), F.collect_set("owners").alias("owners"))

    spans = F.expr("transform(hits, at -> struct(start + at as first, start + at + length as end))")
    marked = places.select("number", "passage", "start", "length").join(hits, "passage").groupBy("number")
    marked = marked.agg(
        F.array_sort(F.flatten(F.collect_list(spans))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("owners")))).alias("owners"),
    ).select("number", "owners", F.expr(_COVERED).alias("n_hit")).checkpoint()

    # Documents with the same passages are answered together.
    lists = windows.select(F.col("owners").alias("of"), "items").dropDuplicates(["of"])
    answers = marked.select("owners").distinct().select("owners", F.explode("owners").alias("of")).join(lists, "of")
    answers = answers.select("owners", F.explode_outer("items").alias("item"))
    answers = answers.groupBy("owners").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return (
        scanned.drop("passages")
        .join(marked.join(answers, "owners"), "number", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
