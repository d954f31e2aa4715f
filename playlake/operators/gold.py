"""Gold tables: daily volume and the artist, track and listener statistics.

Every table aggregates the fact first and joins the (much smaller) dimension rows afterwards.
The joins are left to adaptive execution, which broadcasts a side only once its real size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import labels
from playlake.functions.numeric import mean6, pct
from playlake.operators.dimensions import run_time


def _count_rows():
    return F.count(F.lit(1))


def _plays_if(cond) -> F.Column:
    """Plays (``n``) of the groups meeting ``cond``; NULL (not 0) when none does."""
    return F.sum(F.when(cond, F.col("n"))).cast("bigint")


def _with_day(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` with the columns that ``right`` has for their day, which may be NULL."""
    right = right.withColumnRenamed("date_key", "_day")
    return left.join(right, F.col("date_key").eqNullSafe(F.col("_day")), "left").drop("_day")


def fct_daily_plays(fact: DataFrame, devices: DataFrame, run_at=None) -> DataFrame:
    """Daily volume, reach, completion, audio means, premium share and device/part-of-day splits.

    Distinct counts keep a row in memory for every listener, track and artist of a day, so they are
    taken apart from the sums, which need one row a day. The device categories are joined to the
    counts per day and device. Plays whose device has no category still count in the totals.
    """
    sums = fact.groupBy("date_key").agg(
        _count_rows().alias("total_plays"),
        F.sum("is_completed_play").cast("bigint").alias("completed_plays"),
        mean6("completion_ratio").alias("avg_completion_ratio"),
        mean6("danceability").alias("avg_danceability"),
        mean6("energy").alias("avg_energy"),
        mean6("valence").alias("avg_valence"),
        F.count_if(F.col("user_premium")).alias("premium_plays"),
        F.count_if(F.col("explicit")).alias("explicit_plays"),
    )
    reach = fact.groupBy("date_key").agg(
        F.countDistinct("user_key").alias("unique_users"),
        F.countDistinct("track_key").alias("unique_tracks"),
        F.countDistinct("artist_key").alias("unique_artists"),
    )
    cat, tod = F.col("device_category"), F.col("time_of_day")
    splits = (
        fact.groupBy("date_key", "device_key", "time_of_day")
        .agg(_count_rows().alias("n"))
        .join(devices.select("device_key", "device_category"), "device_key", "left")
        .groupBy("date_key")
        .agg(
            _plays_if(cat == "Mobile").alias("mobile_plays"),
            _plays_if(cat == "Desktop").alias("desktop_plays"),
            _plays_if(cat == "Smart Speaker").alias("speaker_plays"),
            _plays_if(tod == "Morning").alias("morning_plays"),
            _plays_if(tod == "Afternoon").alias("afternoon_plays"),
            _plays_if(tod == "Evening").alias("evening_plays"),
            _plays_if(tod == "Night").alias("night_plays"),
        )
    )
    daily = _with_day(_with_day(sums, reach), splits)
    return daily.select(
        "date_key",
        "total_plays",
        "unique_users",
        "unique_tracks",
        "unique_artists",
        "completed_plays",
        "avg_completion_ratio",
        "avg_danceability",
        "avg_energy",
        "avg_valence",
        "premium_plays",
        "explicit_plays",
        pct("completed_plays", "total_plays").alias("completion_rate_pct"),
        pct("premium_plays", "total_plays").alias("premium_rate_pct"),
        "mobile_plays",
        "desktop_plays",
        "speaker_plays",
        "morning_plays",
        "afternoon_plays",
        "evening_plays",
        "night_plays",
        run_time(run_at).alias("created_at"),
    )


def daily_device_plays(fact: DataFrame, devices: DataFrame) -> DataFrame:
    """Plays per day and device category; plays without a device are left out."""
    per_device = fact.groupBy("date_key", "device_key").agg(_count_rows().alias("n"))
    return (
        per_device.join(devices.select("device_key", "device_category"), "device_key")
        .groupBy("date_key", "device_category")
        .agg(F.sum("n").cast("bigint").alias("plays"))
    )


def daily_daypart_plays(fact: DataFrame) -> DataFrame:
    """Plays per day and part of day."""
    return fact.groupBy("date_key", "time_of_day").agg(_count_rows().alias("plays"))


def artist_region_share(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Each region name's share of an artist's plays that carry a region.

    Unknown codes pool under one name. The per-artist total is a second small aggregation joined
    back, so no artist's rows are gathered into one task.
    """
    per_code = (
        fact.filter(F.col("artist_key").isNotNull() & F.col("region_key").isNotNull())
        .groupBy("artist_key", "region_key")
        .agg(_count_rows().alias("n"))
    )
    per_region = (
        per_code.join(regions.select("region_key", "region_name"), "region_key")
        .groupBy("artist_key", "region_name")
        .agg(F.sum("n").cast("bigint").alias("plays"))
    )
    totals = per_region.groupBy("artist_key").agg(F.sum("plays").alias("artist_plays"))
    return per_region.join(totals, "artist_key").select(
        "artist_key",
        "region_name",
        "plays",
        pct("plays", "artist_plays").alias("region_percentage"),
    )


def artist_top_region(shares: DataFrame) -> DataFrame:
    """The region with most plays per artist (ties to the smaller name) and its share."""
    key = F.struct((-F.col("plays")).alias("neg"), F.col("region_name"))
    return shares.groupBy("artist_key").agg(
        F.min_by("region_name", key).alias("top_region"),
        F.min_by("region_percentage", key).alias("top_region_percentage"),
    )


def _span_days(first: str, last: str) -> F.Column:
    return F.datediff(F.to_date(last), F.to_date(first))


def dim_artist_stats(fact: DataFrame, artists: DataFrame, regions: DataFrame, run_at=None) -> DataFrame:
    """Artist reach, per-play means, top region, active span and popularity tier."""
    per_artist = (
        fact.filter(F.col("artist_key").isNotNull())
        .groupBy("artist_key")
        .agg(
            _count_rows().alias("total_plays"),
            F.countDistinct("user_key").alias("unique_listeners"),
            F.countDistinct("track_key").alias("total_tracks"),
            mean6("completion_ratio").alias("avg_completion_ratio"),
            mean6("danceability").alias("avg_danceability"),
            mean6("energy").alias("avg_energy"),
            mean6("valence").alias("avg_valence"),
            F.sum("is_completed_play").cast("bigint").alias("completed_plays"),
            F.min("event_timestamp").alias("first_play_date"),
            F.max("event_timestamp").alias("last_play_date"),
        )
    )
    top = artist_top_region(artist_region_share(fact, regions))
    a = artists.select("artist_key", "artist_name", "genre", "genre_category")
    return (
        per_artist.join(a, "artist_key")
        .join(top, "artist_key", "left")
        .select(
            "artist_key",
            "artist_name",
            "genre",
            "genre_category",
            "total_plays",
            "unique_listeners",
            "total_tracks",
            "avg_completion_ratio",
            "avg_danceability",
            "avg_energy",
            "avg_valence",
            "completed_plays",
            "first_play_date",
            "last_play_date",
            "top_region",
            "top_region_percentage",
            pct("unique_listeners", "total_plays").alias("engagement_ratio"),
            _span_days("first_play_date", "last_play_date").alias("days_active"),
            labels.artist_tier(F.col("total_plays")).alias("popularity_tier"),
            run_time(run_at).alias("calculated_at"),
        )
    )


def dim_track_stats(fact: DataFrame, tracks: DataFrame, artists: DataFrame, run_at=None) -> DataFrame:
    """Track reach, completion and retention rates, rotation span and tier.

    A track appears only when its dimension row names an artist present in the artist dimension.
    """
    # Taken apart from the sums, which would go along with every pair of track and listener.
    listeners = fact.select("track_key", "user_key").distinct().groupBy("track_key").agg(F.count("user_key").alias("unique_listeners"))
    per_track = fact.groupBy("track_key").agg(
        _count_rows().alias("total_plays"),
        mean6("completion_ratio").alias("avg_completion_ratio"),
        F.sum("is_completed_play").cast("bigint").alias("completed_plays"),
        F.min("event_timestamp").alias("first_play_date"),
        F.max("event_timestamp").alias("last_play_date"),
        mean6("danceability").alias("avg_danceability"),
        mean6("energy").alias("avg_energy"),
        mean6("valence").alias("avg_valence"),
    )
    t = tracks.select("track_key", "track_name", "artist_id", "duration_ms", "duration_category", "explicit")
    a = artists.select("artist_id", "artist_name")
    return (
        per_track.join(listeners, "track_key")
        .join(t, "track_key")
        .join(a, "artist_id")
        .select(
            "track_key",
            "track_name",
            "artist_name",
            "duration_ms",
            "duration_category",
            "explicit",
            "total_plays",
            "unique_listeners",
            "avg_completion_ratio",
            "completed_plays",
            "first_play_date",
            "last_play_date",
            "avg_danceability",
            "avg_energy",
            "avg_valence",
            pct("completed_plays", "total_plays").alias("completion_rate"),
            pct("unique_listeners", "total_plays").alias("listener_retention_rate"),
            _span_days("first_play_date", "last_play_date").alias("days_in_rotation"),
            labels.track_tier(F.col("total_plays")).alias("popularity_tier"),
            run_time(run_at).alias("calculated_at"),
        )
    )


def favorite_genre(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """Most played artist genre per listener; ties to the smaller genre, NULL last.

    Plays are counted per (listener, artist) before the artist join, so the join sees one row
    per pair instead of one per play.
    """
    per_artist = fact.groupBy("user_key", "artist_key").agg(_count_rows().alias("_c"))
    counts = (
        per_artist.join(artists.select("artist_key", "genre"), "artist_key")
        .groupBy("user_key", "genre")
        .agg(F.sum("_c").alias("n"))
    )
    key = F.struct((-F.col("n")).alias("neg"), F.col("genre").isNull().alias("is_null"), "genre")
    return counts.groupBy("user_key").agg(F.min_by("genre", key).alias("favorite_genre"))


def dim_user_behavior(fact: DataFrame, users: DataFrame, artists: DataFrame, run_at=None) -> DataFrame:
    """Listener variety, taste means, part-of-day counts, favourite genre and behaviour class."""
    tod = F.col("time_of_day")
    per_user = fact.groupBy("user_key").agg(
        _count_rows().alias("total_plays"),
        F.countDistinct("track_key").alias("unique_tracks_played"),
        F.countDistinct("artist_key").alias("unique_artists_played"),
        mean6("completion_ratio").alias("avg_completion_ratio"),
        mean6("danceability").alias("avg_danceability_preference"),
        mean6("energy").alias("avg_energy_preference"),
        mean6("valence").alias("avg_valence_preference"),
        F.min("event_timestamp").alias("first_play_date"),
        F.max("event_timestamp").alias("last_play_date"),
        F.countDistinct("device_key").alias("devices_used"),
        F.count_if(tod == "Morning").alias("morning_plays"),
        F.count_if(tod == "Afternoon").alias("afternoon_plays"),
        F.count_if(tod == "Evening").alias("evening_plays"),
        F.count_if(tod == "Night").alias("night_plays"),
    )
    u = users.select("user_key", "user_id", "user_region", "user_premium", "preferred_device", "user_segment")
    return (
        per_user.join(u, "user_key")
        .join(favorite_genre(fact, artists), "user_key", "left")
        .select(
            "user_key",
            "user_id",
            "user_region",
            "user_premium",
            "preferred_device",
            "user_segment",
            "total_plays",
            "unique_tracks_played",
            "unique_artists_played",
            "avg_completion_ratio",
            "avg_danceability_preference",
            "avg_energy_preference",
            "avg_valence_preference",
            "first_play_date",
            "last_play_date",
            "devices_used",
            "morning_plays",
            "afternoon_plays",
            "evening_plays",
            "night_plays",
            "favorite_genre",
            _span_days("first_play_date", "last_play_date").alias("user_lifetime_days"),
            pct("unique_tracks_played", "total_plays").alias("exploration_rate"),
            labels.listening_behavior(F.col("avg_completion_ratio")).alias("listening_behavior"),
            labels.energy_preference(F.col("avg_energy_preference")).alias("energy_preference"),
            run_time(run_at).alias("calculated_at"),
        )
    )
