"""Incremental loads: strict high-water mark, lookback upsert, idempotent reruns, backfill laws."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from playlake.operators import staging
from playlake.plans import jobs, refresh
from playlake.sources.warehouse import Warehouse
from tests.test_star import PLAY_SCHEMA, play


def _plays(spark, rows):
    return spark.createDataFrame(rows, PLAY_SCHEMA)


def test_rows_staged_by_date_come_from_all_copies_up_to_then(spark):
    def copy(event, played, day):
        return play(event, "u", "t", played, "mobile", "2024-01-01T10:00:00", loaded=dt.datetime(2024, 1, day, 12))

    rows = [copy("e1", 1, 1), copy("e1", 2, 3), copy("e2", 3, 2), copy("e2", 4, 2), copy("e1", 5, 4), copy("e3", 6, 4)]
    passing = staging.passing_rows(_plays(spark, rows))
    by_date = staging.staged_by_date(passing)
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    for day in days:
        todays = passing.where(F.col("file_date") == F.lit(day)).select("event_id")
        want = staging.dedupe(passing.where(F.col("file_date") <= F.lit(day))).join(todays, "event_id", "left_semi")
        got = by_date.where(F.col("as_of_date") == F.lit(day)).drop("as_of_date")
        assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))
    assert by_date.count() == 5


def test_refresh_loads_plays_that_land_a_day_late(spark, tmp_folder):
    def day(d):
        return dt.datetime(2024, 1, d, 12)

    first = [
        play("e1", "u", "t", 1, "mobile", "2024-01-01T10:00:00", loaded=day(1)),
        play("e2", "u", "t", 1, "mobile", "2024-01-03T10:00:00", loaded=day(3)),
    ]
    late = [play("e3", "u", "t", 1, "mobile", "2024-01-02T10:00:00", loaded=day(4))]
    wh, full = Warehouse(spark, tmp_folder + "/wh"), Warehouse(spark, tmp_folder + "/full")
    refresh.refresh_lake_to_gold(_plays(spark, first), wh, day(3))
    refresh.refresh_lake_to_gold(_plays(spark, first + late), wh, day(4))
    refresh.refresh_lake_to_gold(_plays(spark, first + late), full, day(4))
    for table in ("fact_plays", "fct_daily_plays", "dim_artist_stats"):
        a, b = (w.read(table).drop("created_at", "calculated_at", "updated_at") for w in (wh, full))
        assert a.exceptAll(b.select(a.columns)).count() == 0 and a.count() == b.count(), table


def test_next_job_counts_a_file_landed_from_outside(spark, tmp_folder):
    def land(name, event):
        _plays(spark, [play(event, "u", "t", 1, "mobile", "2024-01-01T10:00:00")]).coalesce(1).write.parquet(tmp_folder + "/" + name)
        part = next(f for f in os.listdir(tmp_folder + "/" + name) if f.startswith("part-"))
        os.makedirs(tmp_folder + "/plays.parquet", exist_ok=True)
        shutil.copy(f"{tmp_folder}/{name}/{part}", f"{tmp_folder}/plays.parquet/{name}.parquet")

    land("one", "e1")
    assert jobs.fct_daily_plays(spark, tmp_folder).agg(F.sum("total_plays")).first()[0] == 1
    land("two", "e2")
    assert jobs.fct_daily_plays(spark, tmp_folder).agg(F.sum("total_plays")).first()[0] == 2
