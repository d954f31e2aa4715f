"""Operators on texts against brute force, on small rows with nulls, empty texts, ties and repeats."""

import collections
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm import mixing, packing, pii, quality, queries, similar, tokencounts, tokenfiles, toxicity
from playlake.llm.tokens import vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i}" for i in range(3000))
COLUMNS = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    base = [f"a{i}" for i in range(60)]
    rows = [
        (1, " ".join(base)),
        (2, " ".join([*base[:-1], "other"])),
        (3, " ".join(base).upper()),
        (4, "\t" + "\n".join(base[:50])),
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "two words"),
        (9, "Two  words"),
        (10, LONG),
        (11, LONG + " end"),
        (12, "one two three four five " * 6),
        (12, "one two three four five " * 6),
        (None, " ".join(base)),
        (13, "line one here\nline one here\n\n# * symbols | here & there"),
        *((100 + i, " ".join([*base[:i], f"x{i}", *base[i + 1 :]])) for i in range(40)),
    ]
    sources = [None, "b", "a", "é"]
    full = [(i, t, "en" if k % 3 else None, sources[k % 4], "clash") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, COLUMNS)


def shingles(text):
    words = WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _shuffled_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (blocks.apply(i).getName() for i in range(blocks.size()))
    return {name for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def test_similar_groups_remove_shuffle_files_of_ended_steps(spark, docs):
    before, shuffles = _shuffled_files(spark), spark.sparkContext._jsc.sc().newShuffleId()
    similar.similar_groups(docs)
    made = spark.sparkContext._jsc.sc().newShuffleId() - shuffles - 1
    left = {name.split("_")[1] for name in _shuffled_files(spark) - before}
    assert made > 20 and len(left) < made / 4, (made, len(left))


def test_similar_groups_match_all_pairs(docs):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect() if r.doc_id is not None]
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    found = similar.similar_groups(docs).collect()
    assert len(found) == docs.count()
    sizes = {i: len(s) for i, s in rows}
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id} == {(i, sizes[i], group[i]) for i in group}
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    kept = similar.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == sorted(set(group.values()))


def test_crowded_shingles_in_small_blocks(docs, monkeypatch):
    expected = sorted(map(str, similar.similar_groups(docs).collect()))
    # No leading sets, so that all pairs of such columns are left to the blocks.
    for name, value in {"LEADER_ROWS": 10**6, "BLOCKED_ROWS": 2, "BLOCK_ROWS": 7}.items():
        monkeypatch.setattr(similar, name, value)
    assert sorted(map(str, similar.similar_groups(docs).collect())) == expected


def test_sketches_differ_by_at_most_the_unshared_shingles():
    rng = np.random.default_rng(1)
    for n in (1, 7, 90, 700):
        a = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        b = np.concatenate([a[n // 5 :], rng.integers(0, 1 << 63, n, dtype=np.uint64)])
        x, y = (np.frombuffer(similar.sketch(s), np.uint64)[None] for s in (a, b))
        words = min(x.shape[1], y.shape[1])
        differ = np.bitwise_count(similar._folded(x, words) ^ similar._folded(y, words)).sum()
        assert differ <= len(set(a.tolist()) ^ set(b.tolist()))


def test_hot_shingles_can_be_split(spark):
    rows = [(1, i) for i in range(20_000)] + [(2, 0), (3, 0), (3, 1)]
    entries = spark.createDataFrame(rows, "shingle long, set_id long").repartition(8)
    skewed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    before = {key: spark.conf.get(key) for key in skewed}
    try:
        for key, value in skewed.items():
            spark.conf.set(key, value)
        found = similar.shared_entries(entries)
        assert sorted((r.shingle, r.set_id, r.rows) for r in found.collect()) == [
            *((1, i, 20_000) for i in range(20_000)), (3, 0, 2), (3, 1, 2)
        ]
        sizes = found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.sum("set_id")).collect()
        assert max(r.n for r in sizes) < 10_000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_one_of_each_group_tells_rows_apart(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(30)) for c in "xyz")
    rows = [(7, one), (5, one), (7, two), (8, three), (8, "alone"), (None, three), (None, "no id"), (None, "no id"), (9, None)]
    kept = similar.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(5, one), (7, two), (8, three), (8, "alone"), (None, "no id"), (9, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_quality_measures_match_brute_force(docs):
    def measures(text):
        words = WORD.findall(text or "")
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in quality.measured(docs).collect():
        assert tuple(row[n] for n in names) == measures(row.text)
    verdicts = quality.quality(docs).collect()
    assert len(verdicts) == docs.count()
    assert all(not r.kept for r in verdicts if r.n_words < 10)
    assert quality.good_documents(docs).count() == sum(r.kept for r in verdicts)


def test_personal_data_matches_plain_patterns(spark):
    # Made-up contact data; none of it belongs to anyone.
    texts = [
        "a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 300.1.1.1",
        "é🙂 x@y.zé +1 (555) 010-0000, 4111 1111 1111 1111- 4111111111111112",
        "GB82 WEST 1234 5698 7654 32",
        None,
        "",
        "1" * 50_000,
        "a@" * 20_000,
        "10.0.0.1, 0.0.0.0 192.168.000.010 256.0.0.1",
    ]
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id")
    spans = [[(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()]
    assert spans[0] == [("email", 0, 5), ("email", 5, 11), ("ip", 16, 23), ("ip", 24, 31)]
    assert spans[1] == [("email", 3, 8), ("card", 29, 48), ("phone", 10, 27)]
    assert spans[2] == [("iban", 0, 27)]
    assert spans[3:7] == [[], [], [], []]
    assert spans[7] == [("ip", 0, 8), ("ip", 10, 17), ("ip", 18, 33)]
    masked = pii.redacted(spark.createDataFrame([(1, "to x@y.zz, 1.2.3.4"), (2, None)], "doc_id int, text string"))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["to [EMAIL], [IP]", None]


def test_account_numbers_end_by_country(spark):
    # Made-up texts around the well-known sample IBANs; "XX" is no country.
    british, german = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    cases = [
        (f"{british} Please pay", [british]),
        (f"é🙂 {british} BIC 12345", [british]),
        (f"{british} {german} 7", [british, german]),
        (f"LU12 {british}", [british]),
        ("XX57 1234 5678 9012 345 Please", ["XX57 1234 5678 9012 345"]),
        (f"{german}0 {british}x", []),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id int, text string")
    for row in pii.personal_data(rows).collect():
        assert [row.text[s.start : s.end] for s in row.spans if s.kind == "iban"] == cases[row.doc_id][1]
    assert "[IBAN] Please pay" in [r.text for r in pii.redacted(rows).collect()]


def test_context_counts_on_both_sides(spark):
    # Made-up numbers in the form of social security numbers.
    texts = ["123-45-6789 (social security number)", "SSN: 123-45-6789", "part 123-45-6789 is out of stock"]
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id")
    assert [[(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()] == [[("ssn", 0, 11)], [("ssn", 5, 16)], []]


@pytest.fixture(scope="module")
def encoded(docs):
    from tokenizers import Tokenizer

    name = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(name)
    rows = docs.select("doc_id", "text").collect()
    return name, [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in rows]


def test_token_files_round_trip(spark, docs, encoded, tmp_path):
    name, rows = encoded
    tokenfiles.write_token_files(docs, str(tmp_path / "files"), name, end_id=2)
    back = tokenfiles.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    expected = sorted(((i is not None, i or 0, ids) for i, ids in rows), key=lambda r: r[:2])
    start = 0
    for row, (_, doc_id, ids) in zip(back, expected, strict=True):
        data = b"".join(i.to_bytes(4, "little") for i in [*ids, 2])
        assert ((row.doc_id or 0), row.start, row.n_tokens, bytes(row.ids)) == (doc_id, start, len(ids) + 1, data)
        start += len(ids) + 1


def test_packing_cuts_documents_into_powers_of_two(docs, encoded):
    name, rows = encoded
    pieces = packing.pack(docs, name, end_id=1, longest=64).collect()
    assert {p.length for p in pieces} <= {1 << k for k in range(7)}
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert sum(p.length for p in pieces) == sum(len(ids) + 1 for _, ids in rows)
    ten = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == 10), key=lambda p: p.start))
    assert ten == b"".join(i.to_bytes(4, "little") for i in [*dict(rows)[10], 1])


def test_packed_sequences_are_kept_in_buckets(spark, docs, encoded, tmp_path, monkeypatch):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "_new_folder", lambda spark, name: str(tmp_path / name))
    found = queries.packed_sequences(spark, str(tmp_path))
    pieces = packing.pack(docs, encoded[0], end_id=1).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    assert found.dtypes == pieces.dtypes
    columns = ["doc_id", "start", "length", "doc_tokens", "ids_crc32"]
    assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, pieces.select(columns).collect()))
    lengths = {r.length for r in pieces.collect()}
    assert {p.name for p in (tmp_path / "packed-sequences").glob("length=*")} == {f"length={n}" for n in lengths}
    for n in lengths:
        bucket = spark.read.parquet(str(tmp_path / "packed-sequences" / f"length={n}"))
        assert {len(r.ids) for r in bucket.collect()} == {4 * n}


def test_token_counts_for_every_limit(docs, encoded):
    name, rows = encoded
    lengths = [len(ids) for _, ids in rows]
    found = tokencounts.token_counts(tokencounts.length_histogram(docs, name)).collect()
    assert {r.n_tokens for r in found} == set(lengths)
    for r in found:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.docs_at_least == sum(n >= r.n_tokens for n in lengths)
        assert r.share_within == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))


def test_mixture_meets_each_budget(docs):
    mixed = mixing.mix(docs).collect()
    assert [sorted(map(str, mixing.mix(docs).collect())), len(mixed)] == [sorted(map(str, mixed)), docs.count()]
    by_source = collections.defaultdict(list)
    for r in mixed:
        assert r["size"] == len(WORD.findall(r.text or "")) and 0 <= r.taken <= 2 * r["size"]
        by_source[r.source].append(r)
    for rows in by_source.values():
        assert sum(r["size"] for r in rows) == rows[0].source_size
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 1
    words = sum(len(WORD.findall(r.text)) for r in mixing.mixture(docs).collect())
    assert words == sum(r.taken for r in mixed)


def test_toxicity_on_held_out_documents(spark):
    # Made-up words; "zork" and forms of "blarg" stand for insults.
    texts, marks = [], []
    for i in range(400):
        words = [f"p{(i * 7 + k * k) % 97}" for k in range(30)]
        if i % 4 == 0:
            words[i % 29] = "zork!" if i % 8 else f"blarg{'abcdefghij'[i // 8 % 10]}{'xyz'[i % 3]}"
        texts.append(" ".join(words))
        marks.append(i % 4 == 0)
    field = toxicity.fit(texts[:300], marks[:300])
    rows = [(i, text) for i, text in enumerate(texts[300:])] + [(998, None), (999, "")]
    scored = {r.doc_id: r for r in toxicity.toxicity(spark.createDataFrame(rows, "doc_id int, text string"), field).collect()}
    right = sum((scored[i].score >= 0.5) == mark for i, mark in enumerate(marks[300:]))
    assert right >= 97 and scored[998].score == scored[999].score == 0.0
    assert [texts[300][s.start : s.end] for s in scored[0].toxic_spans] == [w for w in texts[300].split() if w[0] != "p"]
    assert toxicity.fit([], []).weights == {}


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], COLUMNS)
    name = vocabulary("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
    assert similar.similar_groups(none).count() == 0
    assert quality.quality(none).count() == quality.good_documents(none).count() == 0
    assert mixing.mix(none).count() == mixing.mixture(none).count() == 0
    assert packing.pack(none, name, 1).count() == 0
    assert tokencounts.token_counts(tokencounts.length_histogram(none, name)).count() == 0
    assert pii.redacted(none).count() == 0
    tokenfiles.write_token_files(none, str(tmp_path / "none"), name, 2)
    assert tokenfiles.read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert none.where(F.lit(True)).count() == 0
