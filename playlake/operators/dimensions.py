"""Star-schema dimensions built from staged plays.

Each dimension is one grouped aggregation keyed by its natural id. "Latest" attributes are taken
with ``max_by`` over (event time, event id), which Spark combines map-side, so a hit track or a
very active listener does not concentrate its rows in one task. ``run_at`` is the logical run time
stamped into audit columns, so a rerun over the same input reproduces the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import labels
from playlake.functions.keys import surrogate_key


def time_literal(value: dt.datetime | dt.date | str) -> Column:
    """A time value as a text literal, so a naive datetime means its wall clock (no host zone)."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value)


def run_time(run_at: dt.datetime | str | Column | None) -> Column:
    """The run time as a ``timestamp`` column; the current time when not given."""
    if run_at is None:
        return F.current_timestamp()
    if isinstance(run_at, Column):
        return run_at.cast("timestamp")
    return time_literal(run_at).cast("timestamp")


def _recency() -> Column:
    return F.struct("event_timestamp", "event_id")


def dim_artists(staged: DataFrame, run_at=None) -> DataFrame:
    """One row per artist id with its latest name and genre, genre family and name length."""
    latest = (
        staged.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.max_by(F.struct("artist_name", "genre"), _recency()).alias("l"))
    )
    t = run_time(run_at)
    return latest.select(
        surrogate_key("artist_id").alias("artist_key"),
        "artist_id",
        F.col("l.artist_name").alias("artist_name"),
        F.col("l.genre").alias("genre"),
        labels.genre_category(F.col("l.genre")).alias("genre_category"),
        F.length("l.artist_name").alias("name_length"),
        t.alias("created_at"),
        t.alias("updated_at"),
    )


def dim_devices(staged: DataFrame, run_at=None) -> DataFrame:
    """One row per distinct device type (case kept) with category and mobility."""
    d = F.col("device_type")
    return (
        staged.filter(d.isNotNull())
        .select("device_type")
        .distinct()
        .select(
            surrogate_key("device_type").alias("device_key"),
            "device_type",
            labels.device_category(d).alias("device_category"),
            labels.device_mobility(d).alias("device_mobility"),
            run_time(run_at).alias("created_at"),
        )
    )


def dim_regions(staged: DataFrame, run_at=None) -> DataFrame:
    """One row per region code with display name and member states."""
    code = F.col("region_code")
    return (
        staged.filter(F.col("user_region").isNotNull())
        .select(F.col("user_region").alias("region_code"))
        .distinct()
        .select(
            surrogate_key("region_code").alias("region_key"),
            "region_code",
            labels.region_name(code).alias("region_name"),
            labels.region_states(code).alias("states"),
            run_time(run_at).alias("created_at"),
        )
    )


def event_date_bounds(staged: DataFrame) -> DataFrame:
    """One row: first and last event date of the staged plays."""
    d = F.to_date("event_timestamp")
    return staged.agg(F.min(d).alias("start"), F.max(d).alias("end"))


def dim_time(bounds: DataFrame, run_at=None) -> DataFrame:
    """Daily calendar from ``start`` to ``end`` inclusive (a one-row frame of two dates).

    Weeks are ISO weeks, ``day_of_week`` runs 1 = Sunday to 7 = Saturday, and the season is
    the southern-hemisphere one.
    """
    days = bounds.select(
        F.explode(F.sequence(F.col("start"), F.col("end"), F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    d = F.col("d")
    first_of_month = F.trunc(d, "month")
    prev_month_days = F.dayofmonth(F.date_sub(first_of_month, 1))
    return days.select(
        d.alias("time_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        prev_month_days.alias("days_in_previous_month"),
        F.when(F.dayofweek(d).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias(
            "day_type"
        ),
        labels.season_south(F.month(d)).alias("season"),
        run_time(run_at).alias("created_at"),
    )


def dim_tracks(staged: DataFrame, run_at=None) -> DataFrame:
    """Latest attributes per track id with duration, danceability and energy bands."""
    attrs = ["track_name", "artist_id", "duration_ms", "explicit", "danceability", "energy", "valence"]
    latest = staged.groupBy("track_id").agg(F.max_by(F.struct(*attrs), _recency()).alias("l"))
    return latest.select(
        surrogate_key("track_id").alias("track_key"),
        "track_id",
        *[F.col(f"l.{a}").alias(a) for a in attrs],
        labels.duration_category(F.col("l.duration_ms")).alias("duration_category"),
        labels.danceability_category(F.col("l.danceability")).alias("danceability_category"),
        labels.energy_category(F.col("l.energy")).alias("energy_category"),
        run_time(run_at).alias("created_at"),
    )


def preferred_device(staged: DataFrame) -> DataFrame:
    """Most used device per user; NULL is a value and can win; ties go to the smallest, NULL last."""
    counts = staged.groupBy("user_id", "device_type").agg(F.count(F.lit(1)).alias("n"))
    rank_key = F.struct(
        (-F.col("n")).alias("neg_n"), F.col("device_type").isNull().alias("is_null"), "device_type"
    )
    return counts.groupBy("user_id").agg(F.min_by("device_type", rank_key).alias("preferred_device"))


def dim_users(staged: DataFrame, as_of, run_at=None) -> DataFrame:
    """One row per listener with latest region and plan, preferred device, activity span and segment."""
    activity = staged.groupBy("user_id").agg(
        F.max_by(F.struct("user_region", "user_premium"), _recency()).alias("l"),
        F.min("event_timestamp").alias("first_play_date"),
        F.max("event_timestamp").alias("last_play_date"),
        F.count(F.lit(1)).alias("total_plays"),
    )
    as_of_date = F.to_date(as_of if isinstance(as_of, Column) else time_literal(as_of).cast("timestamp_ntz"))
    t = run_time(run_at)
    return activity.join(preferred_device(staged), "user_id", "left").select(
        surrogate_key("user_id").alias("user_key"),
        "user_id",
        F.col("l.user_region").alias("user_region"),
        F.col("l.user_premium").alias("user_premium"),
        "preferred_device",
        "first_play_date",
        "last_play_date",
        "total_plays",
        F.datediff(as_of_date, F.to_date("first_play_date")).alias("days_since_first_play"),
        labels.user_segment(F.col("total_plays")).alias("user_segment"),
        t.alias("created_at"),
        t.alias("updated_at"),
    )
