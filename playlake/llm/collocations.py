"""Phrases whose words keep company: frequent word sequences, scored and cleared of mere parts.

Almost all word sequences of a corpus are rare, so none is handled as text until it is known to be
frequent. Reading the texts a few times with a fingerprint for each sequence (see ``ngrams``):

1. single words are counted,
2. then pairs of frequent words,
3. then longer sequences made of frequent pairs.
4. Fingerprints that reached the least count are counted again with a second, unrelated
   fingerprint beside the first, so that two sequences that share one are told apart, and with a
   pointer to a text that holds them.

Only those texts are then read for the words themselves. Between the readings stands a filter of
fixed size. It may let rare sequences through, which costs time and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.idfilter import IdFilter
from playlake.llm.ngrams import WordScanner, Words, scrambled, sequence_hashes, whole_sequences
from playlake.llm.shingles import chunks
from playlake.session import scratch_root

LONGEST = 4
_BLANKS, _BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
#: Sequences are counted in blocks of about so many before they leave a task.
BLOCK, OCCURRENCE_BLOCK = 1 << 21, 1 << 20


def _scanned(batch: pa.RecordBatch, *scanners: WordScanner) -> Iterator[tuple]:
    """For some texts at a time: the index of the first, the hash of each word's language, and the words by each scanner."""
    languages = batch.column("lang_hash").to_numpy().view(np.uint64)
    before = 0
    for texts in chunks(batch.column("text").to_pylist()):
        words = [scanner.scan(texts) for scanner in scanners]
        yield before, languages[before + words[0].text], words
        before += len(texts)


def _prints(words: Words, languages: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the sequence of ``length`` words from each position; those across a break included."""
    if not length:
        return languages
    hashes = sequence_hashes(words.hashes, length)
    return scrambled(hashes ^ languages[: len(hashes)])


def _checks(words: Words, languages: np.ndarray, length: int) -> np.ndarray:
    """The upper half of a second fingerprint, which with the first makes 96 bits."""
    return (_prints(words, languages, length) >> np.uint64(32)).astype(np.uint32).view(np.int32)


class _Frequencies:
    """Counts, by fingerprint, of sequences of these lengths whose parts of ``known_length`` may all be frequent."""

    schema = "print long, n long"

    def __init__(self, lengths: tuple[int, ...], known: IdFilter | None = None, known_length: int = 0):
        self.lengths, self.known, self.known_length = lengths, known, known_length

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(_BLANKS, _BREAKS)
        held, size = [], 0
        for batch in batches:
            for _, languages, (words,) in _scanned(batch, scanner):
                frequent = None
                if self.known:
                    frequent = _may_hold(self.known, _prints(words, languages, self.known_length))
                for length in self.lengths:
                    wanted = whole_sequences(words, length)
                    if frequent is not None:
                        for k in range(length - self.known_length + 1):
                            wanted &= frequent[k : k + len(wanted)]
                    held.append(_prints(words, languages, length)[wanted])
                    size += len(held[-1])
                if size >= BLOCK:
                    yield self._counted(held)
                    held, size = [], 0
        if held:
            yield self._counted(held)

    @staticmethod
    def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
        prints, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch({"print": prints.view(np.int64), "n": n.astype(np.int64)})


def _may_hold(known: IdFilter, prints: np.ndarray) -> np.ndarray:
    return known.may_hold(pa.array(prints.view(np.int64))).to_numpy(zero_copy_only=False)


class _Occurrences:
    """Counts of all known sequences, told apart by both fingerprints, each with the key of a text that has it.

    The sequence of no words counts as occurring at every word, which gives a language's size.
    """

    schema = "print long, check int, length int, n long, text_key long"

    def __init__(self, known: IdFilter):
        self.known = known

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanners = WordScanner(_BLANKS, _BREAKS), WordScanner(_BLANKS, _BREAKS, variant=1)
        held: dict[int, list] = {length: [] for length in range(LONGEST + 1)}
        size = 0
        for batch in batches:
            # The smallest keys first, so that a few texts are pointed at by most sequences.
            batch = batch.sort_by("text_key")
            keys = batch.column("text_key").to_numpy()
            for before, languages, (words, others) in _scanned(batch, *scanners):
                for length in held:
                    prints, checks = _prints(words, languages, length), _checks(others, languages, length)
                    wanted = np.ones(len(prints), bool)
                    if length:
                        wanted = whole_sequences(words, length)
                        wanted[wanted] = _may_hold(self.known, prints[wanted])
                    at = keys[before + words.text[: len(prints)][wanted]]
                    held[length].append((prints[wanted], checks[wanted], at))
                    size += len(at)
                if size >= OCCURRENCE_BLOCK:
                    yield from self._counted(held)
                    size = 0
        yield from self._counted(held)

    @staticmethod
    def _counted(held: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for length, parts in held.items():
            if parts:
                prints, checks, keys = map(np.concatenate, zip(*parts, strict=True))
                unique, first, inverse, n = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
                if (checks[first][inverse] != checks).any():  # two sequences with one fingerprint
                    both = np.rec.fromarrays([prints, checks])
                    _, first, n = np.unique(both, return_index=True, return_counts=True)
                    unique = prints[first]
                yield pa.record_batch(
                    {
                        "print": unique.view(np.int64),
                        "check": checks[first],
                        "length": np.full(len(first), length, np.int32),
                        "n": n.astype(np.int64),
                        "text_key": keys[first],
                    }
                )
                parts.clear()


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the ``wanted`` sequences of each text."""
    scanners = WordScanner(_BLANKS, _BREAKS), WordScanner(_BLANKS, _BREAKS, variant=1)
    for batch in batches:
        every = batch.column("wanted")
        for before, languages, (words, others) in _scanned(batch, *scanners):
            found = []
            bounds = np.searchsorted(words.text, np.arange(words.text[-1] + 2 if len(words.text) else 0))
            by_length = [(_prints(words, languages, k).view(np.int64), _checks(others, languages, k)) for k in range(LONGEST + 1)]
            for text, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                places: list[dict | None] = [None] * (LONGEST + 1)  # by length, when first needed
                for one in every[before + text].as_py():
                    length = one["length"]
                    if places[length] is None:
                        prints, checks = (x[a:b] for x in by_length[length])
                        fits = np.ones(len(prints), bool)
                        if length:
                            fits = whole_sequences(words, length)[a:b]
                        at = np.flatnonzero(fits)
                        places[length] = dict(zip(zip(prints[at].tolist(), checks[at].tolist(), strict=True), at.tolist(), strict=True))
                    at = a + places[length][one["print"], one["check"]]
                    spans = [words.data[s:e].tobytes() for s, e in zip(words.starts[at : at + length], words.ends[at : at + length], strict=True)]
                    # bytes.lower changes A-Z alone.
                    phrase = b" ".join(spans).lower().decode("utf-8", "surrogatepass")
                    found.append((batch.column("lang")[before + text].as_py(), phrase, length, one["n"]))
            columns = zip(*found, strict=True) if found else ([], [], [], [])
            kinds = (pa.string(), pa.string(), pa.int32(), pa.int64())
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["lang", "phrase", "length", "n"])


def frequent_phrases(docs: DataFrame, least: int = 30) -> DataFrame:
    """(lang, phrase, length, n) of all sequences of up to four words found ``least`` times or more in a language.

    Of ``docs(text, lang)``; A-Z count as a-z. A phrase stays within a piece between the marks
    ``.,;:!?`` and line breaks, and its words between spaces and tabs. All its occurrences count,
    overlapping ones too. The phrase without words stands for all words of the language. A null
    language is ``und``, a null text empty; other columns are ignored.
    """
    scratch_root(docs.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.where("text is not null").select(lang.alias("lang"), "text", F.xxhash64(lang).alias("lang_hash"))

    known, filters = None, []
    for lengths, part in (((1,), 0), ((2,), 1), (tuple(range(3, LONGEST + 1)), 2)):
        counts = texts.mapInArrow(_Frequencies(lengths, known, part), _Frequencies.schema)
        counts = counts.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        filters.append(counts.select("print").checkpoint())
        known = IdFilter(filters[-1])

    keyed = texts.withColumn("text_key", F.xxhash64("lang", "text"))
    known = IdFilter(reduce(DataFrame.unionByName, filters))
    frequent = keyed.mapInArrow(_Occurrences(known), _Occurrences.schema)
    frequent = frequent.groupBy("print", "check", "length").agg(F.sum("n").alias("n"), F.min("text_key").alias("text_key"))
    frequent = frequent.where((F.col("n") >= least) | (F.col("length") == 0)).checkpoint()

    pointed = IdFilter(frequent.select("text_key"))
    wanted = frequent.groupBy("text_key").agg(F.collect_list(F.struct("print", "check", "length", "n")).alias("wanted"))
    held = keyed.mapInArrow(_TextsWithKey(pointed), keyed.schema).dropDuplicates(["text_key"])
    return held.join(wanted, "text_key").mapInArrow(_spelled, "lang string, phrase string, length int, n long")


class _TextsWithKey:
    """The rows whose ``text_key`` may be one of those wanted."""

    def __init__(self, wanted: IdFilter):
        self.wanted = wanted

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(self.wanted.may_hold(batch.column("text_key")))


def _part(first: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, percent: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two to four words.

    ``a`` counts the phrase (see ``frequent_phrases``), ``l`` and ``r`` its two parts at the cut
    where 2000000 * a / (l + r), rounded down, is least (the first of such cuts), and ``n`` all
    words. Phrases inside a longer one that is at least ``percent`` as frequent are left out. Ties
    in score go to the more frequent phrase, then to the first in byte order.
    """
    phrases = frequent_phrases(docs, least).checkpoint()
    words = phrases.where("length > 1").withColumn("words", F.split("phrase", " ")).withColumnRenamed("n", "a")

    cuts = words.select("lang", "phrase", "length", "a", "words", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("length")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Decimals, as 64 bits don't hold every product.
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")

    inner = F.expr(
        "flatten(transform(sequence(2, length - 1), m -> transform(sequence(1, length - m + 1), at -> array_join(slice(words, at, m), ' '))))"
    )
    inside = words.where("length > 2").select("lang", F.col("a").alias("outer"), F.explode(inner).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    share = F.lit(100).cast("decimal(20,0)") * F.col("outer") >= F.lit(percent).cast("decimal(20,0)") * F.col("a")
    whole = scored.join(inside, ["lang", "phrase"], "left").where(F.col("outer").isNull() | ~share)

    sizes = phrases.where("length = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
