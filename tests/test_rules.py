"""Hand fixtures for monitors, validation rules, the catalogue clean-up and dimension joins."""

import datetime as dt
import json

from pyspark.sql import functions as F

from playlake.operators import quality, songs
from playlake.plans.star import Star
from tests.test_star import PLAY_SCHEMA, play

HOURLY = "hour_bucket timestamp_ntz, play_count bigint"


def _hours(spark, counts):
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(start + dt.timedelta(hours=i), c) for i, c in enumerate(counts)], HOURLY)


def test_volume_anomaly_cases(spark):
    def status(counts):
        return quality.volume_anomaly(_hours(spark, counts)).first().anomaly_status

    assert status([10] * 23 + [100]) == "HIGH"
    assert status([100] * 23 + [1]) == "LOW"
    assert status([7]) == "NORMAL"
    assert quality.volume_anomaly(spark.createDataFrame([], HOURLY)).count() == 0


def test_hourly_volume_window_and_filled_hours(spark):
    fact = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 9, 30),), (dt.datetime(2024, 1, 2, 9, 45),), (dt.datetime(2024, 1, 1, 9, 59),)],
        "event_timestamp timestamp_ntz",
    )
    as_of = dt.datetime(2024, 1, 2, 10, 0)
    got = {r.hour_bucket: r.play_count for r in quality.hourly_volume(fact, as_of).collect()}
    assert got == {dt.datetime(2024, 1, 2, 9): 2}
    filled = quality.hourly_volume(fact, as_of, fill_empty_hours=True).collect()
    assert len(filled) == 24 and sum(r.play_count for r in filled) == 2


def test_play_without_artist_counts_in_totals_only(spark):
    rows = [
        play("e1", "u1", "t1", 1000, "mobile", "2024-01-01T10:00:00"),
        play("e2", "u1", "t9", 1000, "mobile", "2024-01-01T11:00:00", artist=None, artist_name=None),
    ]
    s = Star(spark.createDataFrame(rows, PLAY_SCHEMA), as_of=dt.datetime(2024, 1, 2))
    assert s.fact.count() == 2
    assert s.daily.first().total_plays == 2
    assert s.artist_stats.agg(F.sum("total_plays")).first()[0] == 1
    assert [r.track_key for r in s.track_stats.collect()] == [r.track_key for r in s.fact.filter("event_id = 'e1'").collect()]


def test_song_chart_order_and_zero_rows(spark):
    from playlake.operators import songs

    # Made-up interactions for the test; 'x' has neither plays nor skips.
    rows = [
        ("e1", "u", "b", "B", "Art", "play", "2024-01-01T00:00:00Z"),
        ("e2", "u", "a", "A", "Art", "play", "2024-01-01T00:00:00Z"),
        ("e3", "u", "a", "A", "Art", "skip", "2024-01-01T00:00:00+03:00"),
        ("e4", "u", "c", "C", "Art", "play", "2024-01-01T00:00:00"),
        ("e5", "u", "c", "C", "Art", "play", "2024-01-01T00:00:00"),
        ("e6", "u", "x", "X", "Art", "save", "2024-01-01T00:00:00"),
        ("e7", "u", "y", "Y", "Art", "play", "not a time"),
    ]
    df = spark.createDataFrame(
        rows, "event_id string, user_id string, song_id string, song_name string, artist_name string, "
        "event_type string, timestamp string"
    )
    chart = [(r.song_id, r.total_plays, r.total_skips) for r in songs.top_songs(songs.song_events(songs.flat_events(df))).collect()]
    assert chart == [("c", 2, 0), ("a", 1, 1), ("b", 1, 0), ("x", 0, 0)]


def test_song_master_matches_spellings(spark):
    e = "e\u0301"
    names = "artist_name string, track_name string"
    staged = spark.createDataFrame([(f"Beyonc{e} ", "Halo"), ("BEYONC\u00c9", "halo "), ("J\u030c", "x"), ("", "y"), (None, "z")], names)
    events = spark.createDataFrame([("beyonc\u00e9", "HALO", "skip")], "artist_name string, song_name string, event_type string")
    records = spark.createDataFrame([("\u01f0", "X")], names)
    catalogue = spark.createDataFrame([("Beyonc\u00e9", "Halo", None), ("Beyonc\u00e9", "Halo", 7)], "artist string, track string, popularity int")
    found = {tuple(r) for r in songs.song_master(staged, events, records, catalogue).collect()}
    assert found == {("beyonc\u00e9", "halo", 2, 0, 0, 7, 3), ("\u01f0", "x", 1, 0, 1, None, 2)}
