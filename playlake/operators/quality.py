"""Declared data tests and the hourly monitors.

Checks return their failing counts as rows instead of raising, so a scheduler can record them
and decide. Monitors take an explicit ``as_of`` (the logical run time) so a rerun for a past
hour gives that hour's answer.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.dimensions import time_literal

# The not-null and unique tests the models declare.
NOT_NULL = [
    ("dim_artists", "artist_key"),
    ("dim_artists", "artist_id"),
    ("dim_artists", "artist_name"),
    ("dim_tracks", "track_key"),
    ("dim_tracks", "track_id"),
    ("fact_plays", "play_key"),
    ("fact_plays", "user_key"),
    ("fct_daily_plays", "date_key"),
    ("fct_daily_plays", "total_plays"),
    ("dim_artist_stats", "artist_key"),
]
UNIQUE = [
    ("dim_artists", "artist_key"),
    ("dim_tracks", "track_key"),
    ("fact_plays", "play_key"),
    ("dim_artist_stats", "artist_key"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def one_row(frames: list[DataFrame]) -> DataFrame:
    """Merge one-row frames with distinct columns into a single row, without a cross join."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def check_not_null(models: dict[str, DataFrame], declared=NOT_NULL) -> DataFrame:
    """Null count per declared (model, column): one aggregation per model."""
    frames = []
    for model in dict.fromkeys(m for m, _ in declared):
        cols = [c for m, c in declared if m == model]
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
            ).alias("s")
        )
        frames.append(stacked.select(F.lit(model).alias("model"), "s.column_name", "s.null_count"))
    return _union(frames).withColumn("passed", F.col("null_count") == 0)


def check_unique(models: dict[str, DataFrame], declared=UNIQUE) -> DataFrame:
    """Repeated non-null values and extra rows per declared (model, column)."""
    frames = []
    for model, col in declared:
        repeated = (
            models[model]
            .filter(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
        )
        frames.append(
            repeated.agg(
                F.count(F.lit(1)).alias("repeated_values"),
                F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
            ).select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "repeated_values", "extra_rows")
        )
    return _union(frames).withColumn("passed", F.col("repeated_values") == 0)


def check_relationship(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Non-null listener keys of the fact with no row in the listener dimension."""
    return (
        fact.filter(F.col("user_key").isNotNull())
        .join(users.select("user_key"), "user_key", "left_anti")
        .groupBy("user_key")
        .agg(F.count(F.lit(1)).alias("orphan_plays"))
    )


def _ts(value) -> F.Column:
    return time_literal(value).cast("timestamp_ntz")


def _window(col: str, as_of, width: dt.timedelta, include_start: bool = True) -> F.Column:
    start, end = _ts(as_of) - F.expr(f"INTERVAL {int(width.total_seconds())} SECONDS"), _ts(as_of)
    lower = F.col(col) >= start if include_start else F.col(col) > start
    return lower & (F.col(col) <= end)


HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(hours=24)


def bronze_freshness(plays: DataFrame, as_of) -> DataFrame:
    """Bronze rows loaded in [as_of - 1 hour, as_of]."""
    return plays.agg(F.count_if(_window("loaded_at", as_of, HOUR)).alias("new_records"))


def silver_completeness(fact: DataFrame, as_of) -> DataFrame:
    """Rows, distinct listeners and tracks and mean time played over the last hour of events."""
    recent = fact.filter(_window("event_timestamp", as_of, HOUR))
    return recent.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct("user_key").alias("unique_users"),
        F.countDistinct("track_key").alias("unique_tracks"),
        F.avg("play_duration_ms").alias("avg_duration"),
    )


def gold_activity(fact: DataFrame, as_of) -> DataFrame:
    """Plays, active listeners and active artists on as_of's date."""
    today = fact.filter(F.col("date_key") == F.to_date(_ts(as_of)))
    return today.agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.countDistinct("user_key").alias("active_users"),
        F.countDistinct("artist_key").alias("active_artists"),
    )


def hourly_volume(fact: DataFrame, as_of, time_col: str = "event_timestamp", fill_empty_hours: bool = False) -> DataFrame:
    """Plays per hour bucket with time in (as_of - 24 hours, as_of].

    With ``fill_empty_hours`` every hour of the window gets a row, 0 when it had no plays, so
    a total outage shows up as a LOW bucket instead of vanishing.
    """
    buckets = (
        fact.filter(_window(time_col, as_of, DAY, include_start=False))
        .groupBy(F.date_trunc("hour", F.col(time_col)).cast("timestamp_ntz").alias("hour_bucket"))
        .agg(F.count(F.lit(1)).alias("play_count"))
    )
    if not fill_empty_hours:
        return buckets
    end = F.date_trunc("hour", _ts(as_of)).cast("timestamp_ntz")
    hours = fact.sparkSession.range(1).select(
        F.explode(F.sequence(end - F.expr("INTERVAL 23 HOURS"), end, F.expr("INTERVAL 1 HOUR"))).alias(
            "hour_bucket"
        )
    )
    return hours.join(buckets, "hour_bucket", "left").select(
        "hour_bucket", F.coalesce("play_count", F.lit(0)).cast("bigint").alias("play_count")
    )


def volume_anomaly(hourly: DataFrame) -> DataFrame:
    """The newest bucket flagged LOW/HIGH beyond mean -/+ 2 sample deviations, else NORMAL."""
    stats = hourly.agg(
        F.avg("play_count").alias("mean_count"),
        F.stddev_samp("play_count").alias("stddev_count"),
        F.max("hour_bucket").alias("hour_bucket"),
    )
    newest = hourly.join(stats, "hour_bucket")
    count, mean, sd = F.col("play_count"), F.col("mean_count"), F.col("stddev_count")
    status = (
        F.when(sd.isNotNull() & (count > mean + 2 * sd), F.lit("HIGH"))
        .when(sd.isNotNull() & (count < mean - 2 * sd), F.lit("LOW"))
        .otherwise(F.lit("NORMAL"))
    )
    return newest.select("hour_bucket", "play_count", "mean_count", "stddev_count", status.alias("anomaly_status"))


def hourly_quality_monitor(plays: DataFrame, fact: DataFrame, as_of) -> DataFrame:
    """Freshness, last-hour completeness, today's activity and the newest hour's status, as one row."""
    anomaly = volume_anomaly(hourly_volume(fact, as_of)).select("hour_bucket", "play_count", "anomaly_status")
    merged = one_row(
        [
            bronze_freshness(plays, as_of),
            silver_completeness(fact, as_of),
            gold_activity(fact, as_of),
            anomaly,
        ]
    )
    return merged.select(
        "new_records",
        "total_records",
        "unique_users",
        "unique_tracks",
        "avg_duration",
        "total_plays",
        "active_users",
        "active_artists",
        "hour_bucket",
        "play_count",
        "anomaly_status",
    )
