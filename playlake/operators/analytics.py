"""Reports over landed, staged and fact plays: duplicates, daily charts, mixes, delays, cohorts.

Each report is grouped aggregation first; per-group shares are a second small aggregation joined
back, and top-k per day relies on Spark's per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions.numeric import pct
from playlake.functions.timeparse import event_time_text, iso_wall_clock

LINEAGE = ["filename", "loaded_at", "file_date"]


def duplicate_event_report(plays: DataFrame) -> DataFrame:
    """Event ids landed more than once: copies, files, exact copies and payload variants.

    Whole rows are collapsed first (one row per distinct row with its multiplicity), so even an
    event id with a huge number of copies is reduced map-side before any per-id grouping.
    """
    cols = plays.columns
    payload_cols = [c for c in cols if c not in LINEAGE]
    ids = plays.filter(F.col("event_id").isNotNull() & (F.col("event_id") != ""))
    distinct_rows = ids.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("event_id").agg(
        F.sum("_n").alias("copies"),
        F.countDistinct("filename").alias("files"),
        (F.sum("_n") - F.count(F.lit(1))).alias("exact_copies"),
        F.count_distinct(F.struct(*payload_cols)).alias("payload_variants"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return per_id.filter(F.col("copies") > 1).select(
        "event_id",
        F.col("copies").cast("bigint"),
        "files",
        F.col("exact_copies").cast("bigint"),
        "payload_variants",
        "first_loaded",
        "last_loaded",
    )


def daily_top_tracks(fact: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks of each day (ties to the smaller track key), ranked 1..k."""
    per_day = fact.groupBy("date_key", "track_key").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("date_key").orderBy(F.col("plays").desc(), F.col("track_key").asc())
    top = per_day.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(tracks.select("track_key", "track_name"), "track_key", "left").select(
        "date_key", "rank", "track_key", "track_name", "plays"
    )


def _daily_share(per_group: DataFrame, group: str) -> DataFrame:
    totals = per_group.groupBy("date_key").agg(F.sum("plays").alias("_day_plays"))
    return per_group.join(totals, "date_key").withColumn("share_pct", pct("plays", "_day_plays")).drop(
        "_day_plays"
    )


def regional_trends(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Daily plays and listeners per region name, with each region's share of the day."""
    # One row per (day, region code, listener) before the join: plays are summed, listeners
    # stay countable.
    per_listener = fact.filter(F.col("region_key").isNotNull()).groupBy("date_key", "region_key", "user_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_region = (
        per_listener.join(regions.select("region_key", "region_name"), "region_key")
        .groupBy("date_key", "region_name")
        .agg(F.sum("n").cast("bigint").alias("plays"), F.countDistinct("user_key").alias("listeners"))
    )
    return _daily_share(per_region, "region_name").select(
        "date_key", "region_name", "plays", "listeners", "share_pct"
    )


def genre_daily_mix(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """Daily plays per genre family with each family's share of the day's plays with an artist."""
    per_artist = fact.groupBy("date_key", "artist_key").agg(F.count(F.lit(1)).alias("n"))
    per_genre = (
        per_artist.join(artists.select("artist_key", "genre_category"), "artist_key")
        .groupBy("date_key", "genre_category")
        .agg(F.sum("n").cast("bigint").alias("plays"))
    )
    return _daily_share(per_genre, "genre_category").select("date_key", "genre_category", "plays", "share_pct")


def late_arrival_profile(plays: DataFrame) -> DataFrame:
    """Landing delay (load time minus event time) bucketed per load date."""
    event_time = iso_wall_clock(event_time_text(plays.columns))
    delay_us = F.timestamp_diff("MICROSECOND", event_time, F.col("loaded_at"))
    d = F.col("_delay_us")
    bucket = (
        F.when(d.isNull(), F.lit("no_time"))
        .when(d < 0, F.lit("early"))
        .when(d <= 300 * 10**6, F.lit("0-5m"))
        .when(d <= 3600 * 10**6, F.lit("5m-1h"))
        .when(d <= 86400 * 10**6, F.lit("1h-24h"))
        .otherwise(F.lit(">24h"))
    )
    return (
        plays.select("file_date", delay_us.alias("_delay_us"))
        .groupBy("file_date", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("_delay_us").alias("_max_us"))
        .select(
            "file_date",
            "bucket",
            "rows",
            F.floor(F.col("_max_us") / F.lit(10**6)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def approx_daily_reach(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact plays and HLL sketch estimates of distinct listeners and tracks per day.

    The sketches (Apache DataSketches HLL, 2^k buckets, about 0.8% relative error at k = 14)
    are exact while a day has few distinct values and fixed-size however large it grows, and
    sketches of different days can be merged for longer ranges.
    """
    return fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("plays"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_key", lg_config_k)).cast("double").alias("approx_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("track_key", lg_config_k)).cast("double").alias("approx_tracks"),
    )


def approx_play_time_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per track: exact play count and sketch estimates of the median and 90th percentile played time."""
    q = F.percentile_approx("play_duration_ms", [0.5, 0.9], accuracy)
    return (
        fact.filter(F.col("track_key").isNotNull() & F.col("play_duration_ms").isNotNull())
        .groupBy("track_key")
        .agg(F.count(F.lit(1)).alias("plays"), q.alias("_q"))
        .select(
            "track_key",
            "plays",
            F.col("_q")[0].cast("double").alias("p50_ms"),
            F.col("_q")[1].cast("double").alias("p90_ms"),
        )
    )


def user_retention_cohorts(staged: DataFrame) -> DataFrame:
    """Weekly retention by first-play week (weeks start Monday), zeros included.

    Activity is reduced to distinct (listener, week) pairs first; every later step works on
    weeks, not plays.
    """
    week = F.date_trunc("week", "event_timestamp").cast("date")
    active = staged.select("user_id", week.alias("week")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    last_week = active.agg(F.max("week").alias("w")).first()["w"]
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = sizes.select(
        "cohort_week",
        "cohort_size",
        F.explode(
            F.sequence(F.lit(0), (F.datediff(F.lit(last_week), "cohort_week") / 7).cast("int"))
        ).alias("week_offset"),
    )
    counts = (
        active.join(cohorts, "user_id")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return offsets.join(counts, ["cohort_week", "week_offset"], "left").select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        pct(F.coalesce("active_users", F.lit(0)), "cohort_size").alias("retention_pct"),
    )

