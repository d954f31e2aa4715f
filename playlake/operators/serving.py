"""Serving tables: relational plays and per-listener and per-artist metrics, plus inserts.

The serving database keys plays by ``id``. Inserts add only ids the table lacks (a left anti
join), so existing rows always win and a rerun adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.numeric import round_div
from playlake.operators.dimensions import run_time, time_literal

PLAY_RECORD_COLUMNS = [
    "id",
    "user_id",
    "track_id",
    "track_name",
    "artist_name",
    "album_name",
    "played_at",
    "duration_ms",
    "popularity",
    "device_type",
    "context_type",
    "created_at",
]


def serving_plays(records: DataFrame, users: DataFrame) -> DataFrame:
    """Play records with minutes played, the listener's premium flag, hour and weekday (1 = Sunday)."""
    premium = users.select("user_id", F.col("user_premium").alias("is_premium"))
    minutes = round_div(F.col("duration_ms"), F.lit(60000), 2).try_cast("decimal(5,2)")
    return records.join(premium, "user_id", "left").select(
        "id",
        "user_id",
        "track_id",
        "track_name",
        "artist_name",
        "album_name",
        "played_at",
        minutes.alias("duration_minutes"),
        "popularity",
        "device_type",
        "is_premium",
        F.hour("played_at").alias("hour_of_day"),
        F.dayofweek("played_at").alias("day_of_week"),
        "created_at",
    )


def _most_frequent(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Most frequent non-null ``value`` per ``key``; ties go to the smallest value."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct((-F.col("n")).alias("neg"), F.col(value))
    return counts.groupBy(key).agg(F.min_by(value, rank).alias(name))


def serving_user_metrics(plays: DataFrame, run_at=None) -> DataFrame:
    """Per listener: plays, minutes, favourite artist and track, plays per active day, last play."""
    listeners = plays.filter(F.col("user_id").isNotNull())
    totals = listeners.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("decimal(12,2)").alias("total_minutes_played"),
        F.countDistinct(F.to_date("played_at")).alias("_days"),
        F.max("played_at").alias("last_played"),
    )
    t = run_time(run_at)
    return (
        totals.join(_most_frequent(listeners, "user_id", "artist_name", "favorite_artist"), "user_id", "left")
        .join(_most_frequent(listeners, "user_id", "track_name", "favorite_track"), "user_id", "left")
        .select(
            "user_id",
            "total_plays",
            "total_minutes_played",
            "favorite_artist",
            "favorite_track",
            round_div(F.col("total_plays"), F.col("_days"), 2).cast("decimal(10,2)").alias("avg_daily_plays"),
            "last_played",
            t.alias("created_at"),
            t.alias("updated_at"),
        )
    )


def serving_artist_metrics(records: DataFrame, run_at=None) -> DataFrame:
    """Per artist name: plays, distinct listeners, mean and peak popularity."""
    agg = (
        records.filter(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(
            F.count(F.lit(1)).alias("total_plays"),
            F.countDistinct("user_id").alias("total_listeners"),
            F.sum("popularity").alias("_pop_sum"),
            F.count("popularity").alias("_pop_n"),
            F.max("popularity").alias("peak_popularity"),
        )
    )
    t = run_time(run_at)
    return agg.select(
        "artist_name",
        "total_plays",
        "total_listeners",
        round_div(F.col("_pop_sum"), F.col("_pop_n"), 2).cast("decimal(5,2)").alias("avg_popularity"),
        "peak_popularity",
        t.alias("created_at"),
        t.alias("updated_at"),
    )


def staged_as_records(staged: DataFrame, as_of) -> DataFrame:
    """Staged play events in the serving play-record shape (album, popularity and context unknown)."""
    return staged.select(
        F.col("event_id").alias("id"),
        "user_id",
        "track_id",
        "track_name",
        "artist_name",
        F.lit(None).cast("string").alias("album_name"),
        F.col("event_timestamp").alias("played_at"),
        F.col("duration_ms").try_cast("int").alias("duration_ms"),
        F.lit(None).cast("int").alias("popularity"),
        "device_type",
        F.lit(None).cast("string").alias("context_type"),
        time_literal(as_of).cast("timestamp_ntz").alias("created_at"),
    )


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key the target lacks (what an insert-if-absent adds)."""
    return rows.join(target.select(key), key, "left_anti")


COMPARED = {"user_id": "user_id", "track_id": "track_id", "duration_ms": "duration_ms", "event_timestamp": "played_at"}


def compare_with_serving(staged: DataFrame, records: DataFrame) -> DataFrame:
    """One row per play on either side, with its ``outcome``: matched, different, only_in_lake or
    only_in_serving.

    ``differing`` names the columns (of staged plays) in which a different play differs; two nulls
    are equal. ``play_date`` is the lake's date of the play where it has one. Names and devices are
    worded differently on the two sides, so they aren't compared.
    """
    lake = staged.select("event_id", F.struct(*COMPARED).alias("lake"))
    held = records.select(F.col("id").alias("event_id"), F.struct(*COMPARED.values()).alias("serving"))
    differs = [F.when(~F.col(f"lake.{a}").eqNullSafe(F.col(f"serving.{b}")), F.lit(a)) for a, b in COMPARED.items()]
    both = F.col("lake").isNotNull() & F.col("serving").isNotNull()
    differing = F.when(both, F.array_compact(F.array(*differs)))
    outcome = (
        F.when(F.col("serving").isNull(), "only_in_lake")
        .when(F.col("lake").isNull(), "only_in_serving")
        .when(F.size("differing") == 0, "matched")
        .otherwise("different")
    )
    time = F.when(F.col("lake").isNotNull(), F.col("lake.event_timestamp")).otherwise(F.col("serving.played_at"))
    joined = lake.join(held, "event_id", "full_outer").withColumn("differing", differing)
    return joined.select("event_id", F.to_date(time).alias("play_date"), outcome.alias("outcome"), "differing", "lake", "serving")


def count_outcomes(compared: DataFrame) -> DataFrame:
    """Plays per day and outcome of ``compare_with_serving``, zeros included."""
    outcomes = ("matched", "different", "only_in_lake", "only_in_serving")
    return compared.groupBy("play_date").agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes])
