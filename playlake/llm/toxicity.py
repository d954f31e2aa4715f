"""Toxic words in texts, tagged by a linear-chain conditional random field.

The chain has two labels, toxic or not. A word's evidence is the weight of the word itself or, where
training didn't learn it, those of its first letters, which carry over to new forms. Words without a
known feature all have the same evidence, so a run of them is one power of a two by two
matrix, and only words with features are visited.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The field is fitted on so many labelled documents of each class, of at most so many characters.
TRAINING_DOCS, TRAINING_CHARS = 3000, 20_000
#: A feature is known when toxic documents have it so many times as often as others do, and chance
#: doesn't explain that (log likelihood ratio, twice: 25 is about one in two million).
FEATURE_RATIO, FEATURE_EVIDENCE = 20.0, 25.0
PREFIXES = (4, 5, 6)
#: Runs of plain words beyond this length act like one of it: the matrix powers have converged.
LONGEST_GAP = 256
STEPS, RATE, PENALTY = 150, 0.5, 1e-3
CHUNK_CHARS = 1 << 22

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")


def features(word: str) -> list[str]:
    """The word in lower case without marks around it, and its first letters."""
    word = _EDGES.sub("", word.lower())
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)] if word else []


def _active(own: list[str], known: dict[str, float]) -> list[str]:
    """The features that count: the whole word if it is known, else what is known of its beginning."""
    return own[:1] if own and own[0] in known else [f for f in own if f in known]


@dataclass(frozen=True)
class Field:
    """Weights of the features, evidence of a word without any, and scores of label pairs."""

    weights: dict[str, float]
    plain: float
    follow: np.ndarray  # [label before, label]

    def evidence(self, word: str) -> float | None:
        """Log odds for the toxic label from a word's known features; None without any."""
        known = [self.weights[f] for f in _active(features(word), self.weights)]
        return self.plain + sum(known) if known else None

    def gaps(self) -> np.ndarray:
        """For k = 0, 1, ...: the product of k steps to plain words and one step to the next word."""
        step = np.exp(self.follow)
        plain = step * np.exp([0.0, self.plain])
        out, power = [], np.eye(2)
        for _ in range(LONGEST_GAP + 1):
            out.append(power @ step)
            power = power @ plain
            power /= power.sum()
        return np.array(out)


def marginals(evidence: np.ndarray, places: np.ndarray, length: int, gaps: np.ndarray, plain: float) -> np.ndarray:
    """Chance of the toxic label at each of ``places`` in a chain of ``length`` words, forward and backward.

    Both labels are equally likely before the first word and after the last one.
    """
    between = np.minimum(np.diff(places, prepend=-1, append=length) - 1, LONGEST_GAP)
    steps = gaps[between]
    own = np.exp(np.clip(evidence, -30, 30))
    forward = np.empty((len(places), 2))
    state = np.ones(2)
    for i, step in enumerate(steps[:-1]):
        state = state @ step
        state[1] *= own[i]
        state /= state.sum()
        forward[i] = state
    backward = np.empty((len(places), 2))
    state = np.ones(2)
    for i in range(len(places) - 1, -1, -1):
        state = steps[i + 1] @ state
        state /= state.sum()
        backward[i] = state
        state = state * [1.0, own[i]]
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


def _evidence(toxic: int, n_toxic: int, clean: int, n_clean: int) -> float:
    """How surely a feature is more frequent in toxic texts; 0 below ``FEATURE_RATIO``."""
    if toxic / n_toxic < FEATURE_RATIO * (clean + 0.5) / (n_clean + 1):
        return 0.0
    cells = ((toxic, n_toxic), (clean, n_clean), (n_toxic - toxic, n_toxic), (n_clean - clean, n_clean))
    share = (toxic + clean) / (n_toxic + n_clean)
    expected = (share, share, 1 - share, 1 - share)
    return 2 * sum(n * math.log(n / of / p) for (n, of), p in zip(cells, expected, strict=True) if n)


def _known(words: list[list[str]], toxic: Sequence[bool], features_of: dict[str, list[str]]) -> list[str]:
    """The features that tell toxic texts from others."""
    docs, before = (Counter(), Counter()), defaultdict(set)
    for line, label in zip(words, toxic, strict=True):
        docs[bool(label)].update({feature for word in line for feature in features_of[word]})
        if label:
            for word, last in zip(line, ["", *line], strict=False):
                for feature in features_of[word]:
                    before[feature].add(last)
    n_toxic, n_clean = sum(map(bool, toxic)), len(words) - sum(map(bool, toxic))
    # Copies of a text repeat its words in the same places, so a feature counts no more often than
    # there are different words that it follows.
    found = {f: _evidence(min(n, len(before[f])), n_toxic, docs[0][f], n_clean) for f, n in docs[1].items()}
    return sorted(f for f, value in found.items() if value >= FEATURE_EVIDENCE)


def fit(texts: Sequence[str], toxic: Sequence[bool]) -> Field:
    """A field from whole texts with one label each.

    Words of toxic texts whose features are known (see ``FEATURE_EVIDENCE``) are the toxic tokens that
    the field learns to tag; all other words are not toxic. The weights and the scores of label
    pairs maximise the likelihood of these tags, label by label given its neighbours'.
    """
    words = [_WORD.findall(text) for text in texts]
    seen = {word: features(word) for word in set().union(*words)} if words else {}
    known = _known(words, toxic, {word: own[:1] for word, own in seen.items()})
    whole = set(known)
    rest = {word: [] if whole.intersection(own) else own[1:] for word, own in seen.items()}
    known += _known(words, toxic, rest)
    known = {f: i for i, f in enumerate(known)}

    # Tokens that occur in the same setting count together: (features, neighbours' tags) -> tags.
    settings: Counter = Counter()
    has = {word: tuple(known[f] for f in _active(own, known)) for word, own in seen.items()}
    for line, label in zip(words, toxic, strict=True):
        tags = [0, *(int(bool(label) and bool(has[word])) for word in line), 0]
        for i, word in enumerate(line, 1):
            settings[has[word], tags[i - 1], tags[i + 1], tags[i]] += 1
    if not settings:
        return Field({}, -10.0, np.zeros((2, 2)))
    rows = list(settings)
    count = np.array([settings[row] for row in rows], float)
    before, after, tag = (np.array([row[k] for row in rows]) for k in (1, 2, 3))
    at = np.repeat(np.arange(len(rows)), [len(row[0]) for row in rows])
    which = np.array([f for row in rows for f in row[0]], int)
    # Newton-like steps, each weight with its own scale (Adagrad), on the mean log likelihood.
    w, plain, follow = np.zeros(len(known)), 0.0, np.zeros(2)
    squares = [np.full(len(known), 1e-8), 1e-8, np.full(2, 1e-8)]
    total = count.sum()
    for _ in range(STEPS):
        score = plain + np.bincount(at, w[which], len(rows)) + follow[before] + follow[after]
        error = count * (tag - 1 / (1 + np.exp(-score))) / total
        slopes = [
            np.bincount(which, error[at], len(known)) - PENALTY * w / total,
            error.sum(),
            np.array([0.0, error[before == 1].sum() + error[after == 1].sum()]),
        ]
        squares = [s + g * g for s, g in zip(squares, slopes, strict=True)]
        w, plain, follow = (x + RATE * g / np.sqrt(s) for x, g, s in zip((w, plain, follow), slopes, squares, strict=True))
    return Field(dict(zip(known, w.tolist(), strict=True)), float(plain), np.array([[0.0, 0.0], [0.0, follow[1]]]))


class _Scores:
    schema = "score double, toxic_spans array<struct<start:int,end:int>>"

    def __init__(self, field: Field):
        self.field = field

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gaps = self.field.gaps()
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            results = [result for chunk in _chunks(texts) for result in self._score(chunk, gaps)]
            out = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            spans = pa.array([spans for _, spans in results], pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))
            yield pa.record_batch(out | {"score": pa.array([score for score, _ in results], pa.float64()), "toxic_spans": spans})

    def _score(self, texts: pa.Array, gaps: np.ndarray) -> Iterator[tuple[float, list[dict]]]:
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        known = np.array([np.nan if (e := self.field.evidence(w)) is None else e for w in words.dictionary.to_pylist()], float)
        # The split leaves an empty string at either end of a text with white space there.
        indices = words.indices.to_numpy()
        real = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)[indices]
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        evidence = known[indices]
        hits = np.flatnonzero(~np.isnan(evidence))
        firsts = np.searchsorted(hits, bounds)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            own = hits[firsts[i] : firsts[i + 1]]
            if not len(own):
                yield 0.0, []
                continue
            places = np.cumsum(real[a:b])[own - a] - 1
            chance = marginals(evidence[own], places, int(real[a:b].sum()), gaps, self.field.plain)
            spans = []
            if (toxic := set(places[chance >= 0.5].tolist())):
                found = enumerate(_WORD.finditer(texts[i].as_py()))
                spans = [{"start": m.start(), "end": m.end()} for k, m in found if k in toxic]
            yield float(1 - np.prod(1 - chance)), spans


def _chunks(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + CHUNK_CHARS, side="right")))
        yield texts.slice(first, last - first)
        first = last


def train(docs: DataFrame, labels: DataFrame, usable: Column) -> Field:
    """Fit a field on rows of ``labels(doc_id, toxic)`` where ``usable`` holds, and their texts.

    Null labels and texts are passed over. Of a doc_id with several labels or texts, the highest
    label and the first text in order count.
    """
    rows = labels.where(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = rows.withColumn("_rank", F.xxhash64("doc_id")).orderBy("_rank")
    classes = (by_hash.where(which).limit(TRAINING_DOCS) for which in ("toxic = 1", "toxic = 0"))
    chosen = next(classes).unionByName(next(classes)).select("doc_id", "toxic")
    # At most twice TRAINING_DOCS ids, so the texts needn't be shuffled to find theirs.
    found = docs.select("doc_id", "text").where(F.length("text").between(1, TRAINING_CHARS))
    found = found.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    sample = found.orderBy("doc_id").collect()
    return fit([row["text"] for row in sample], [row["toxic"] == 1 for row in sample])


def toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """``docs(text, ...)`` without the text, with ``score`` and ``toxic_spans``.

    The score is the chance that at least one word with a known feature is toxic, if these were
    independent given their marginals; texts that are null, empty or without such words score 0.
    Spans are those of words that are likelier toxic than not, in code points, end exclusive.
    """
    others = docs.drop("text", "score", "toxic_spans")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema.fields)
    return docs.drop("score", "toxic_spans").mapInArrow(_Scores(field), f"{types}, {_Scores.schema}" if types else _Scores.schema)
