"""Marts: the artist leaderboard and the daily KPI dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake import session
from playlake.functions import labels
from playlake.functions.numeric import pct
from playlake.operators.dimensions import run_time


def rank_with_gaps(df: DataFrame, value: str, name: str, within: list[str] | None = None) -> DataFrame:
    """Add ``RANK() OVER ([PARTITION BY within] ORDER BY value DESC)`` as column ``name``.

    A rank with gaps is 1 + the number of rows with a strictly greater value, so it is computed
    from the histogram of values rather than by sorting every row in one task: the histogram
    has one row per distinct value (at most about sqrt(2 x total) distinct counts for counts that
    sum to a total), the running sum runs over that, and the ranks are joined back.
    """
    within = within or []
    hist = df.groupBy(*within, value).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*within).orderBy(F.col(value).desc()) if within else Window.orderBy(
        F.col(value).desc()
    )
    ahead = F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(*within, value, (F.coalesce(ahead, F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, [*within, value], "left")


def artist_performance(stats: DataFrame, run_at=None) -> DataFrame:
    """Artist leaderboard: ranks by plays and listeners, rank in genre family, and a segment."""
    # One row per artist, read four times below (three rank histograms and the base rows).
    active = stats.filter(F.col("total_plays") > 0).select(
        "artist_key",
        "artist_name",
        "genre",
        "genre_category",
        "total_plays",
        "unique_listeners",
        "total_tracks",
        "engagement_ratio",
        "popularity_tier",
        "top_region",
        "top_region_percentage",
    )
    session.scratch_root(stats.sparkSession)
    active = active.checkpoint()
    ranked = rank_with_gaps(active, "total_plays", "rank_total_plays")
    ranked = rank_with_gaps(ranked, "unique_listeners", "rank_unique_listeners")
    ranked = rank_with_gaps(ranked, "total_plays", "rank_in_genre", within=["genre_category"])
    return ranked.select(
        "artist_key",
        "artist_name",
        "genre",
        "genre_category",
        "total_plays",
        "unique_listeners",
        "total_tracks",
        "engagement_ratio",
        "popularity_tier",
        "top_region",
        "top_region_percentage",
        "rank_total_plays",
        "rank_unique_listeners",
        "rank_in_genre",
        labels.artist_segment(F.col("popularity_tier"), F.col("engagement_ratio")).alias(
            "artist_segment"
        ),
        run_time(run_at).alias("analyzed_at"),
    )


def kpi_dashboard(daily: DataFrame, calendar: DataFrame, run_at=None) -> DataFrame:
    """Daily KPI mart with seven-row rolling means and growth, joined to the calendar.

    The windows count rows, not days: a day without plays has no row and stretches the
    "7d" frame. The window runs over one row per day, which stays small at any data volume.
    """
    w = Window.orderBy("date_key")
    windowed = daily.select(
        "*",
        F.avg("total_plays").over(w.rowsBetween(-6, 0)).alias("avg_plays_7d"),
        F.avg("unique_users").over(w.rowsBetween(-6, 0)).alias("avg_users_7d"),
        F.lag("total_plays", 7).over(w).alias("_lag_plays"),
        F.lag("unique_users", 7).over(w).alias("_lag_users"),
    )
    trended = windowed.select(
        "*",
        pct(F.col("total_plays") - F.col("_lag_plays"), "_lag_plays").alias("plays_growth_7d_pct"),
        pct(F.col("unique_users") - F.col("_lag_users"), "_lag_users").alias("users_growth_7d_pct"),
    )
    cal = calendar.select(F.col("time_key").alias("date_key"), "full_date")
    return trended.join(cal, "date_key").select(
        "date_key",
        "full_date",
        "total_plays",
        "unique_users",
        "unique_tracks",
        "unique_artists",
        "completion_rate_pct",
        "premium_rate_pct",
        "avg_plays_7d",
        "avg_users_7d",
        "mobile_plays",
        "desktop_plays",
        "speaker_plays",
        "morning_plays",
        "afternoon_plays",
        "evening_plays",
        "night_plays",
        "plays_growth_7d_pct",
        "users_growth_7d_pct",
        pct("mobile_plays", "total_plays").alias("mobile_ratio_pct"),
        pct("premium_plays", "total_plays").alias("premium_ratio_pct"),
        run_time(run_at).alias("calculated_at"),
    )
