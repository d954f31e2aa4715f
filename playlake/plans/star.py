"""Builds the staged plays and the star schema from the landed ``plays`` table of a lake folder.

``Star`` is a small lazy holder: each model is defined once on top of the staged plays, so any
query reading several models shares one staging subplan (Spark reuses its shuffle).
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import session
from playlake.operators import dimensions, facts, gold, marts, staging
from playlake.sources.tables import read_table


def latest_load(plays: DataFrame) -> dt.datetime | None:
    """Greatest ``loaded_at``: the logical run time of a refresh that runs after the last load."""
    return plays.agg(F.max("loaded_at").alias("m")).first()["m"]


class Star:
    """Staged plays, dimensions, fact, gold tables and marts over one ``plays`` DataFrame.

    ``as_of`` is the logical run time: it dates tenure and is stamped into the audit columns,
    so rebuilding from the same input gives the same rows. By default it is the latest load.
    """

    def __init__(self, plays: DataFrame, as_of: dt.datetime | None = None, staged: DataFrame | None = None):
        self.plays = plays
        self.as_of = as_of if as_of is not None else latest_load(plays)
        self._staged = staged

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> "Star":
        session.configure(spark)
        if as_of is None:
            as_of = latest_load(read_table(spark, root, "plays"))
        return cls(read_table(spark, root, "plays"), as_of)

    @cached_property
    def staged(self) -> DataFrame:
        """Staged plays, written once: every model of this star reads the same rows.

        The table is this star's own, so a later star in the same session sees newer files.
        """
        if self._staged is not None:
            return self._staged
        spark = self.plays.sparkSession
        path = f"{session.scratch_root(spark)}/staged-{uuid.uuid4().hex}"
        staging.stage_plays(self.plays).write.parquet(path)
        return spark.read.parquet(path)

    @cached_property
    def artists(self) -> DataFrame:
        return dimensions.dim_artists(self.staged, self.as_of)

    @cached_property
    def devices(self) -> DataFrame:
        return dimensions.dim_devices(self.staged, self.as_of)

    @cached_property
    def regions(self) -> DataFrame:
        return dimensions.dim_regions(self.staged, self.as_of)

    @cached_property
    def tracks(self) -> DataFrame:
        return dimensions.dim_tracks(self.staged, self.as_of)

    @cached_property
    def users(self) -> DataFrame:
        return dimensions.dim_users(self.staged, self.as_of, self.as_of)

    @cached_property
    def calendar(self) -> DataFrame:
        return dimensions.dim_time(dimensions.event_date_bounds(self.staged), self.as_of)

    @cached_property
    def fact(self) -> DataFrame:
        return facts.fact_plays(self.staged, self.as_of)

    @cached_property
    def daily(self) -> DataFrame:
        return gold.fct_daily_plays(self.fact, self.devices, self.as_of)

    @cached_property
    def artist_stats(self) -> DataFrame:
        return gold.dim_artist_stats(self.fact, self.artists, self.regions, self.as_of)

    @cached_property
    def track_stats(self) -> DataFrame:
        return gold.dim_track_stats(self.fact, self.tracks, self.artists, self.as_of)

    @cached_property
    def user_behavior(self) -> DataFrame:
        return gold.dim_user_behavior(self.fact, self.users, self.artists, self.as_of)

    @cached_property
    def artist_performance(self) -> DataFrame:
        return marts.artist_performance(self.artist_stats, self.as_of)

    @cached_property
    def kpi_dashboard(self) -> DataFrame:
        return marts.kpi_dashboard(self.daily, self.calendar, self.as_of)
