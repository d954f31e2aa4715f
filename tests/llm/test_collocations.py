"""Collocations against counting every phrase as text."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from playlake.llm import collocations as c

ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def counted(docs, least, top):
    """The result by dictionaries of word tuples."""
    counts = {}
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own = counts.setdefault(lang or "und", Counter())
            for size in range(1, 5):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        phrases = {k: a for k, a in f.items() if len(k) > 1 and a >= least}
        rows = []
        for words, a in phrases.items():
            score, k = min((2_000_000 * a // (f[words[:k]] + f[words[k:]]), k) for k in range(1, len(words)))
            inside = any(
                len(o) > len(words) and 100 * b >= 80 * a and any(o[i : i + len(words)] == words for i in range(len(o) - len(words) + 1))
                for o, b in phrases.items()
            )
            if not inside:
                rows.append((-score, -a, " ".join(words).encode(), a, f[words[:k]], f[words[k:]], n, score))
        for rank, (_, _, phrase, *numbers) in enumerate(sorted(rows)[:top], 1):
            yield (lang, rank, phrase.decode(), *numbers)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    fixed = ["New York", "in spite of", "as well as the", "ñu É x", "a b c d e", "once upon a time"]
    rows = [(None, "en"), ("", None), (" .\n", "en"), ("one two", "xx")]
    for _ in range(150):
        parts = [rng.choice([*fixed, rng.choice("abcdefgh"), f"rare{rng.randrange(10**6)}"]) for _ in range(40)]
        rows.append((rng.choice([" ", "\t", "  "]).join(p + rng.choice(["", "", "", ".", "\r"]) for p in parts), rng.choice(["en", "de", None, "und"])))
    return rows + rows[-5:] + [(" ".join(["ha"] * 30_000), "de")]


@pytest.mark.parametrize(("least", "top"), [(5, 2000), (12, 7)])
def test_collocations_equal_counted_phrases(spark, docs, least, top):
    given = spark.createDataFrame([(*row, 1, "x") for row in docs], "text string, lang string, n int, phrase string")
    assert sorted(map(tuple, c.collocations(given, least, top).collect())) == sorted(counted(docs, least, top))


def test_phrases_that_share_a_fingerprint_stay_apart():
    prints, checks = np.array([7, 7, 9, 7], np.uint64), np.array([1, 2, 3, 1], np.int32)
    (batch,) = c._Occurrences._counted({1: [(prints, checks, np.array([50, 51, 52, 53]))]})
    found = zip(*(batch.column(name).to_pylist() for name in ("print", "check", "n", "text_key")), strict=True)
    assert sorted(found) == [(7, 1, 2, 50), (7, 2, 1, 51), (9, 3, 1, 52)]


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
