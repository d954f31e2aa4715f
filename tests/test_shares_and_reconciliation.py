"""Royalty shares and the comparison with the serving table on small hand-made cases."""

import datetime as dt

from pyspark.sql import functions as F

from playlake.operators import facts, royalties, serving, staging
from tests.test_star import PLAY_SCHEMA, play


def _shares(spark, rows):
    fact = facts.fact_plays(staging.stage_plays(spark.createDataFrame(rows, PLAY_SCHEMA)), None)
    names = {r.artist_key: r.event_id[0] for r in fact.collect()}
    return {(r.month.month, names[r.artist_key]): tuple(r)[2:] for r in royalties.monthly_royalty_shares(fact).collect()}


def test_royalty_shares(spark):
    def heard(event, user, artist, month=1, played=200000):
        return play(event, user, "t", played, "mobile", f"2024-0{month}-05T10:00:00", artist=artist)

    # Events are named after their artist.
    rows = [heard("a1", "u1", "a"), heard("b1", "u2", "b"), heard("b2", "u2", "b"), heard("a2", "u2", "a"), heard("a3", "u2", "a")]
    rows += [heard("a4", "u3", "a", played=1000), heard("x1", "u3", None), heard("a5", "u3", "a", month=2)]
    assert _shares(spark, rows) == {
        (1, "a"): (3, 2, 3 / 5, (1 + 1 / 2) / 2),
        (1, "b"): (2, 1, 2 / 5, (1 / 2) / 2),
        (2, "a"): (1, 1, 1.0, 1.0),
    }
    # One listener plays their only artist much more: only the share by plays moves.
    more = _shares(spark, rows + [heard(f"a9{i}", "u1", "a") for i in range(20)])
    assert more[1, "a"] == (23, 2, 23 / 25, 3 / 4) and more[1, "b"][3] == 1 / 4


def test_plays_are_compared_with_the_serving_table(spark):
    at = "2024-01-05T23:30:00"
    staged = staging.stage_plays(
        spark.createDataFrame(
            [play(e, "u", "t", 1, "mobile", at, duration=None if e == "null" else 9) for e in ("same", "null", "other", "lake")],
            PLAY_SCHEMA,
        )
    )
    time, next_day = dt.datetime(2024, 1, 5, 23, 30), dt.datetime(2024, 1, 6, 0, 30)
    records = spark.createDataFrame(
        [("same", "u", "t", 9, time), ("null", "u", "t", None, time), ("other", None, "t", 9, next_day),
         ("serving", "u", "t", 9, next_day), ("untimed", "u", "t", 9, None)],
        "id string, user_id string, track_id string, duration_ms int, played_at timestamp_ntz",
    )
    compared = serving.compare_with_serving(staged, records)
    differing = {r.event_id: r.differing for r in compared.where(F.col("outcome") == "different").collect()}
    assert differing == {"other": ["user_id", "event_timestamp"]}
    days = {r.play_date and r.play_date.day: tuple(r)[1:] for r in serving.count_outcomes(compared).collect()}
    assert days == {5: (2, 1, 1, 0), 6: (0, 0, 0, 1), None: (0, 0, 0, 1)}
