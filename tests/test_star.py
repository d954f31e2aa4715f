"""The star schema on hand-made plays: the worked example, thresholds, keys and laws."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playlake.operators import dimensions, facts, gold, marts, staging
from playlake.plans.star import Star

PLAY_SCHEMA = (
    "event_id string, event_type string, user_id string, user_region string, user_premium boolean, "
    "track_id string, track_name string, artist_id string, artist_name string, genre string, "
    "duration_ms bigint, play_duration_ms bigint, device_type string, timestamp string, "
    "event_timestamp string, explicit boolean, "
    "audio_features struct<danceability: double, energy: double, valence: double>, completed boolean, "
    "filename string, loaded_at timestamp_ntz, file_date date"
)
LOADED = dt.datetime(2024, 1, 8, 0, 0)


def play(event_id, user, track, played, device, ts, *, region="southeast", premium=False, artist="a1",
         genre="funk", duration=200000, event_type="track_play", loaded=LOADED, filename="raw/f1.json",
         energy=0.5, artist_name=" Artist One ", track_name=" Track "):
    return (event_id, event_type, user, region, premium, track, track_name, artist, artist_name, genre,
            duration, played, device, ts, None, False, (0.5, energy, 0.5), None, filename, loaded,
            loaded.date())


@pytest.fixture(scope="module")
def worked(spark):
    """The six-play example: two listeners, three tracks, two artists over two days."""
    rows = [
        play("e1", "u1", "t1", 200000, "mobile", "2024-01-06T06:00:00", region="Southeast", premium=True),
        play("e2", "u1", "t1", 180000, "tablet", "2024-01-06T11:59:59", region="Southeast", premium=True),
        play("e3", "u1", "t2", 29999, "mobile", "2024-01-06T12:00:00", region="Southeast", premium=True,
             duration=300000),
        play("e4", "u2", "t3", 30000, "desktop", "2024-01-06T23:59:59", region="south", artist="a2",
             genre="indie", duration=120000),
        play("e5", "u2", "t1", 100000, "car_system", "2024-01-07T00:00:00", region="south"),
        play("e6", "u2", "t3", None, "smart_speaker", "2024-01-07T05:59:59", region="south", artist="a2",
             genre="indie", duration=120000),
    ]
    return Star(spark.createDataFrame(rows, PLAY_SCHEMA), as_of=dt.datetime(2024, 1, 8))


def test_fact_measures(worked):
    got = {r.event_id: (r.is_completed_play, r.play_completion_type, r.time_of_day)
           for r in worked.fact.collect()}
    assert got == {
        "e1": (1, "Full", "Morning"), "e2": (1, "Full", "Morning"), "e3": (0, "Skip", "Afternoon"),
        "e4": (0, "Partial", "Evening"), "e5": (0, "Full", "Night"), "e6": (0, "Full", "Night"),
    }


def test_daily_plays(worked):
    d = {r.date_key.isoformat(): r for r in worked.daily.collect()}
    a, b = d["2024-01-06"], d["2024-01-07"]
    assert (a.total_plays, a.unique_users, a.unique_tracks, a.unique_artists) == (4, 2, 3, 2)
    assert (a.completion_rate_pct, a.premium_rate_pct) == (Decimal("50.00"), Decimal("75.00"))
    assert (a.mobile_plays, a.desktop_plays, a.speaker_plays, a.night_plays) == (3, 1, None, None)
    assert (b.total_plays, b.unique_users, b.unique_tracks, b.unique_artists) == (2, 1, 2, 2)
    assert (b.completion_rate_pct, b.premium_rate_pct) == (Decimal("0.00"), Decimal("0.00"))
    assert (b.mobile_plays, b.desktop_plays, b.speaker_plays, b.night_plays) == (None, None, 1, 2)


def test_artist_and_listener_stats(worked):
    a1 = worked.artist_stats.filter(F.col("artist_name") == "Artist One").filter(
        F.col("genre") == "funk").first()
    assert (a1.total_plays, a1.unique_listeners, a1.top_region, a1.top_region_percentage) == (
        4, 2, "Sudeste", Decimal("75.00"))
    assert (a1.engagement_ratio, a1.days_active, a1.popularity_tier) == (Decimal("50.00"), 1, "Niche")
    users = {r.user_id: r for r in worked.user_behavior.collect()}
    assert users["u1"].preferred_device == "mobile"
    assert users["u1"].favorite_genre == "funk"
    assert users["u1"].exploration_rate == Decimal("66.67")
    assert users["u1"].listening_behavior == "Partial Listener"
    assert users["u2"].preferred_device == "car_system"
    assert users["u2"].favorite_genre == "indie"
    assert users["u2"].avg_completion_ratio == pytest.approx(0.375)
    assert users["u2"].listening_behavior == "Skipper"


def test_staging_cleans_and_keeps_latest_copy(spark):
    rows = [
        play("e1", "u1", "t1", 1000, "mobile", "2024-01-01T10:00:00", region="SOUTH", genre="Funk",
             loaded=dt.datetime(2024, 1, 1, 10, 5), filename="raw/a.json"),
        play("e1", "u1", "t1", 2000, "mobile", "2024-01-01T10:00:00", region="SOUTH", genre="Funk",
             loaded=dt.datetime(2024, 1, 2, 10, 5), filename="raw/b.json"),
        play("e1", "u1", "t1", 2000, "mobile", "2024-01-01T10:00:00", region="SOUTH", genre="Funk",
             loaded=dt.datetime(2024, 1, 2, 10, 5), filename="raw/b.json"),
        play("e2", "u1", "t1", 1, "mobile", "2024-01-01T10:00:00", event_type="pause"),
        play("e3", "", "t1", 1, "mobile", "2024-01-01T10:00:00"),
        play("e4", "u1", None, 1, "mobile", "2024-01-01T10:00:00"),
        play("e5", "u1", "t1", 1, "mobile", "2024-02-30T10:00:00"),
        play("", "u1", "t1", 1, "mobile", "2024-01-01T10:00:00"),
        play("e6", "u1", "t1", 1, "mobile", "2024-01-01T10:00:00", event_type=None),
    ]
    plays = spark.createDataFrame(rows, PLAY_SCHEMA)
    staged = staging.stage_plays(plays).collect()
    assert [(r.event_id, r.play_duration_ms, r.user_region, r.genre, r.track_name) for r in staged] == [
        ("e1", 2000, "south", "funk", "Track")
    ]
    reasons = {r.reason: r.rows for r in staging.staging_rejects(plays).collect()}
    assert reasons == {"superseded": 2, "not_track_play": 2, "missing_user": 1, "missing_track": 1,
                       "missing_time": 1, "missing_event_id": 1}
    assert sum(reasons.values()) + len(staged) == len(rows)


def test_dimension_versions_take_latest_values(spark):
    rows = [
        play("e1", "u1", "t1", 1, "mobile", "2024-01-01T10:00:00", premium=False, genre="funk"),
        play("e2", "u1", "t1", 1, "mobile", "2024-01-02T10:00:00", premium=True, genre="rock"),
    ]
    s = Star(spark.createDataFrame(rows, PLAY_SCHEMA), as_of=dt.datetime(2024, 1, 8))
    users = s.users.collect()
    assert len(users) == 1 and users[0].user_premium is True and users[0].days_since_first_play == 7
    artists = s.artists.collect()
    assert len(artists) == 1 and artists[0].genre_category == "Rock"
    assert s.fact.count() == 2


def test_calendar_edges(spark):
    bounds = spark.createDataFrame([(dt.date(2024, 1, 7), dt.date(2024, 12, 30))], "start date, end date")
    cal = {r.time_key: r for r in dimensions.dim_time(bounds, dt.datetime(2025, 1, 1)).collect()}
    assert len(cal) == 359
    assert cal[dt.date(2024, 3, 15)].days_in_previous_month == 29
    jan7 = cal[dt.date(2024, 1, 7)]
    assert (jan7.day_of_week, jan7.day_type, jan7.season) == (1, "Weekend", "Summer")
    assert cal[dt.date(2024, 12, 30)].week_of_year == 1


def test_rank_with_gaps(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3)], "k string, v bigint")
    got = {r.k: r.rank for r in marts.rank_with_gaps(df, "v", "rank").collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


def test_weekly_growth_and_rolling_mean(spark):
    days = [(dt.date(2024, 1, i + 1), 10 * (i + 1), 1, 1, 1, None, None, None, None, None, None, None, 0)
            for i in range(8)]
    daily = spark.createDataFrame(
        days,
        "date_key date, total_plays bigint, unique_users bigint, unique_tracks bigint, unique_artists bigint, "
        "completion_rate_pct decimal(12,2), premium_rate_pct decimal(12,2), mobile_plays bigint, "
        "desktop_plays bigint, speaker_plays bigint, morning_plays bigint, afternoon_plays bigint, "
        "premium_plays bigint",
    ).withColumn("evening_plays", F.lit(None).cast("bigint")).withColumn("night_plays", F.lit(None).cast("bigint"))
    cal = dimensions.dim_time(
        spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 8))], "start date, end date"), None
    )
    rows = marts.kpi_dashboard(daily, cal, dt.datetime(2024, 1, 9)).orderBy("date_key").collect()
    assert [r.plays_growth_7d_pct for r in rows] == [None] * 7 + [Decimal("700.00")]
    assert rows[7].avg_plays_7d == pytest.approx(sum(range(20, 90, 10)) / 7)


def test_laws_on_landed_data(spark, small_dir):
    s = Star.from_folder(spark, small_dir)
    fact_rows = s.fact.count()
    assert s.daily.agg(F.sum("total_plays")).first()[0] == fact_rows
    assert s.fact.select("play_key").distinct().count() == fact_rows
    for dim, key in [(s.artists, "artist_key"), (s.tracks, "track_key"), (s.users, "user_key"),
                     (s.devices, "device_key"), (s.regions, "region_key")]:
        assert dim.count() == dim.select(key).distinct().count()
    dayparts = gold.daily_daypart_plays(s.fact).agg(F.sum("plays")).first()[0]
    assert dayparts == fact_rows
    rejected = staging.staging_rejects(s.plays).agg(F.sum("rows")).first()[0]
    assert rejected + s.staged.count() == s.plays.count()


def test_fact_write_is_partitioned_by_date(spark, small_dir, tmp_folder):
    s = Star.from_folder(spark, small_dir)
    facts.write_fact(s.fact, tmp_folder + "/fact")
    back = spark.read.parquet(tmp_folder + "/fact")
    assert back.count() == s.fact.count()
    import os

    assert any(name.startswith("date_key=") for name in os.listdir(tmp_folder + "/fact"))


def test_daily_totals_count_each_play_once_whatever_the_devices_list(spark):
    """The device split may not multiply a day's plays; days without a date keep their row."""
    rows = [play(f"e{i}", f"u{i % 2}", "t", 200000, "mobile", "2024-01-06T06:00:00") for i in range(3)]
    staged = staging.stage_plays(spark.createDataFrame(rows, PLAY_SCHEMA))
    fact = facts.fact_plays(staged)
    undated = fact.limit(1).withColumn("date_key", F.lit(None).cast("date"))
    devices = dimensions.dim_devices(staged)
    daily = gold.fct_daily_plays(fact.unionByName(undated), devices.unionByName(devices))
    got = {r["date_key"]: (r["total_plays"], r["unique_users"], r["completed_plays"], r["morning_plays"] is None) for r in daily.collect()}
    assert got == {dt.date(2024, 1, 6): (3, 2, 3, False), None: (1, 1, 1, False)}
