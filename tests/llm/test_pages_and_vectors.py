"""Web archives as a round trip, and exact vector search against brute force."""

import base64
import hashlib
import math
import random

from pyspark.sql import functions as F

from playlake.llm import topk, warc


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ü?x=1\r\n2", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", "")]
    rows += [(i, f"http://e/{i}", f"<html>{i % 7}\r\n\r\nWARC/1.1</html>" * 50) for i in range(5, 60)]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), "2024-04-01T00:00:00Z")
    back = {r.page_id: r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    first = {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        holder = first.setdefault(payload, page_id)
        r = back[page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if holder == page_id:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", holder, None)
    assert len(back) == len(rows)
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "n"), "2024-04-01T00:00:00Z")
    assert warc.read_warc(spark, str(tmp_path / "n")).count() == 0


def test_best_vectors_with_ties_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([0.0, 0.5, -1.25, 2.0]) for _ in range(4)]) for i in range(120)]
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0]), (202, [math.inf, 0.0, 0.0, 0.0]), (203, [math.nan] * 4), (None, [9.0] * 4)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = topk.top_k(vectors, F.col("vec_id") % 10 == 0, k=5).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    expected = set()
    for q in range(0, 120, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found} == expected
    assert topk.top_k(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
