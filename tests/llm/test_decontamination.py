"""Benchmark passages in documents against a search for every window."""

import random
import re

import pytest

from playlake.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def searched(docs, items):
    """What every window of every item hits, by comparing words."""
    windows = []
    for item_id, text in items:
        own = words(text)
        windows += [(item_id, own[i : i + 10]) for i in range(max(1, len(own) - 9)) if own]
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, window in windows:
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {str(item_id)} - {"None"}
        yield doc_id, len(own), len(hit), sorted(found), bool(hit)


def in_order(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row))


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "Ünit", "7"]

    def some(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(some(rng.choice([10, 11, 25, 60])))) for i in range(30)]
    items += [(40, "Short item; OF seven, words here."), (41, "solo"), (42, None), (43, "!?"), (44, items[3][1]), (None, items[4][1])]
    items += [items[5], (100, "a b c d e f g h i"), (101, " ".join(["same"] * 12))]
    docs = [(1, None), (2, ""), (3, "--"), (4, "nothing of the kind"), (5, "x SOLO x"), (None, items[0][1]), (6, "same " * 30)]
    for i in range(60):
        parts = some(rng.randrange(30))
        for _ in range(rng.randrange(3)):
            own = words(rng.choice(items)[1])
            cut = rng.randrange(len(own) + 1)
            parts += own[cut : cut + rng.choice([9, 10, 30])] + some(rng.randrange(5))
        docs.append((10 + i, rng.choice([" ", ", ", "\n"]).join(parts)))
    docs += [docs[-1], (200, " ".join(some(20_000)) + " " + items[0][1])]
    return docs, items


def test_hits_equal_a_full_search(spark, tables):
    docs, items = tables
    given = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, number string, passages int")
    found = contamination(given, spark.createDataFrame([(*row, "x") for row in items], "item_id long, text string, item string"))
    assert in_order(map(tuple, found.collect())) == in_order(searched(docs, items))


def test_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in zip(tables, ("doc_id", "item_id"), strict=True))
    assert contamination(docs.limit(0), items).count() == 0
    assert not contamination(docs, items.limit(0)).where("contaminated").count()
