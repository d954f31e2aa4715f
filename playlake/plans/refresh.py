"""The scheduled refresh: landed plays to staged plays, star schema, gold tables and marts.

One run, as of a logical time ``as_of`` (after the last load):

1. stage the landed plays and publish them once, as a table and a view; every model below reads the
   written table;
2. rebuild the six dimensions;
3. load the fact incrementally (everything from ten minutes behind the high-water mark on, and all
   events with a copy landed since the last run, however late; upsert on ``play_key``, only
   touched date partitions rewritten);
4. rebuild the four gold tables and both marts from the written fact and dimensions;
5. run the fifteen declared data tests and write the audit row for the run.

A rerun with no new input rewrites identical tables and the same audit row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators import dimensions, gold, marts, quality, staging
from playlake.operators.dimensions import time_literal
from playlake.plans.incremental import FactStore, RunLock, incremental_load
from playlake.sources.warehouse import Warehouse

JOB_NAME = "playlake_refresh"


def landed_since_last_run(plays: DataFrame, wh: Warehouse) -> DataFrame:
    """Landed rows that the last audited run can't have seen (all of them on a first run)."""
    if not wh.exists("refresh_audit"):
        return plays
    last = wh.read("refresh_audit").agg(F.max("execution_date").cast("timestamp_ntz").alias("last_run"))
    return plays.join(F.broadcast(last), F.col("last_run").isNull() | (F.col("loaded_at") >= F.col("last_run")))


def refresh_lake_to_gold(plays: DataFrame, wh: Warehouse, as_of) -> DataFrame:
    """Run the refresh into ``wh`` and return the audit row it wrote."""
    spark = plays.sparkSession
    with RunLock(spark, wh.path("_refresh.lock")):
        staged = wh.publish(staging.stage_plays(plays), "stage_plays")
        wh.publish_view("stage_plays")
        wh.publish(staging.quarantine(plays), "staging_quarantine")

        dims = {
            "dim_artists": dimensions.dim_artists(staged, as_of),
            "dim_devices": dimensions.dim_devices(staged, as_of),
            "dim_regions": dimensions.dim_regions(staged, as_of),
            "dim_tracks": dimensions.dim_tracks(staged, as_of),
            "dim_users": dimensions.dim_users(staged, as_of, as_of),
            "dim_time": dimensions.dim_time(dimensions.event_date_bounds(staged), as_of),
        }
        d = {name: wh.publish(df, name) for name, df in dims.items()}

        store = FactStore(spark, wh.path("fact_plays"), wh.path("_scratch"))
        incremental_load(store, staged, as_of, landed=landed_since_last_run(plays, wh))
        fact = store.read()

        daily = wh.publish(gold.fct_daily_plays(fact, d["dim_devices"], as_of), "fct_daily_plays")
        artist_stats = wh.publish(
            gold.dim_artist_stats(fact, d["dim_artists"], d["dim_regions"], as_of), "dim_artist_stats"
        )
        wh.publish(gold.dim_track_stats(fact, d["dim_tracks"], d["dim_artists"], as_of), "dim_track_stats")
        wh.publish(gold.dim_user_behavior(fact, d["dim_users"], d["dim_artists"], as_of), "dim_user_behavior")
        wh.publish(marts.artist_performance(artist_stats, as_of), "artist_performance")
        wh.publish(marts.kpi_dashboard(daily, d["dim_time"], as_of), "kpi_dashboard")

        models = {
            "dim_artists": d["dim_artists"],
            "dim_tracks": d["dim_tracks"],
            "fact_plays": fact,
            "fct_daily_plays": daily,
            "dim_artist_stats": artist_stats,
        }
        not_null = quality.check_not_null(models).agg(F.bool_and("passed").alias("ok_not_null"))
        unique = quality.check_unique(models).agg(F.bool_and("passed").alias("ok_unique"))
        orphans = quality.check_relationship(fact, d["dim_users"]).agg(
            (F.count(F.lit(1)) == 0).alias("ok_relationship")
        )

        day = F.to_date(time_literal(as_of).cast("timestamp_ntz"))
        counts = quality.one_row(
            [
                plays.agg(F.count_if(F.col("file_date") == day).alias("bronze_count")),
                fact.agg(F.count_if(F.col("date_key") == day).alias("silver_count")),
                daily.agg(F.count_if(F.col("date_key") == day).alias("gold_count")),
                not_null,
                unique,
                orphans,
            ]
        )
        audit = counts.select(
            F.date_format(day, "yyyyMMdd").alias("run_id"),
            F.lit(JOB_NAME).alias("dag_name"),
            time_literal(as_of).cast("timestamp").alias("execution_date"),
            "bronze_count",
            "silver_count",
            "gold_count",
            (F.col("ok_not_null") & F.col("ok_unique") & F.col("ok_relationship")).alias("success"),
        )
        (
            audit.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(wh.path("refresh_audit"))
        )
    run_id = audit_run_id(as_of)
    return (
        wh.read("refresh_audit")
        .withColumn("run_id", F.col("run_id").cast("string"))
        .filter(F.col("run_id") == run_id)
        .select("run_id", "dag_name", "execution_date", "bronze_count", "silver_count", "gold_count", "success")
    )


def audit_run_id(as_of) -> str:
    return as_of.strftime("%Y%m%d") if hasattr(as_of, "strftime") else str(as_of)[:10].replace("-", "")
