"""The play fact.

Every dimension key is the MD5 of the natural id the staged row already carries, and every
dimension is built from the same staged plays, so a lookup join would only copy the hash back.
The fact is therefore a narrow projection of staged plays: no shuffle, no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import labels
from playlake.functions.keys import surrogate_key
from playlake.functions.numeric import uncapped_ratio
from playlake.operators.dimensions import run_time

FACT_COLUMNS = [
    "play_key",
    "user_key",
    "track_key",
    "artist_key",
    "device_key",
    "region_key",
    "date_key",
    "event_id",
    "event_timestamp",
    "duration_ms",
    "play_duration_ms",
    "completed",
    "danceability",
    "energy",
    "valence",
    "explicit",
    "user_premium",
    "is_completed_play",
    "play_completion_type",
    "completion_ratio",
    "hour_of_day",
    "time_of_day",
    "created_at",
]


def fact_plays(staged: DataFrame, run_at=None) -> DataFrame:
    """One row per staged play with dimension keys, completion measures, hour and part of day."""
    played, duration = F.col("play_duration_ms"), F.col("duration_ms")
    completed = F.coalesce(played >= duration * 0.9, F.lit(False))
    hour = F.hour("event_timestamp")
    return staged.select(
        surrogate_key("event_id").alias("play_key"),
        surrogate_key("user_id").alias("user_key"),
        surrogate_key("track_id").alias("track_key"),
        surrogate_key("artist_id").alias("artist_key"),
        surrogate_key("device_type").alias("device_key"),
        surrogate_key("user_region").alias("region_key"),
        F.to_date("event_timestamp").alias("date_key"),
        "event_id",
        "event_timestamp",
        "duration_ms",
        "play_duration_ms",
        "completed",
        "danceability",
        "energy",
        "valence",
        "explicit",
        "user_premium",
        F.when(completed, F.lit(1)).otherwise(F.lit(0)).alias("is_completed_play"),
        labels.completion_type(played, duration).alias("play_completion_type"),
        uncapped_ratio(played, duration).alias("completion_ratio"),
        hour.alias("hour_of_day"),
        labels.time_of_day(hour).alias("time_of_day"),
        run_time(run_at).alias("created_at"),
    )


def deal_by_date(staged: DataFrame) -> DataFrame:
    """Staged plays dealt out to the tasks as ``write_fact`` does it.

    They are about half as large as the fact's rows, so a load of everything shuffles less this way.
    """
    return staged.repartitionByRange(F.to_date("event_timestamp"), "event_id")


def write_fact(fact: DataFrame, path: str, mode: str = "overwrite", dealt: bool = False) -> None:
    """Write the fact as Parquet partitioned by ``date_key`` (one folder per event date).

    Range partitioning on (date_key, play_key) keeps each task to a few dates while splitting a
    heavy day across several tasks, instead of one task per date. ``dealt`` rows are there already.
    """
    if not dealt:
        fact = fact.repartitionByRange("date_key", "play_key")
    fact.write.mode(mode).partitionBy("date_key").parquet(path)
