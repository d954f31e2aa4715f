"""Runnable jobs: each takes a session and a lake folder and returns the job's result.

A lake folder holds one Parquet dataset per landed table (``plays``, ``interactions``,
``play_messages``, ``play_records``, ``track_catalog``, ``lake_objects``). Jobs over ``plays``
run as of the latest load unless told otherwise; that time is also the run time written into
audit columns, so a rerun over unchanged input reproduces its output exactly.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import session
from playlake.operators import (
    analytics,
    audiences,
    catalog,
    clustering,
    facts,
    gold,
    quality,
    royalties,
    sequences,
    serving,
    songs,
    staging,
    validation,
)
from playlake.operators.dimensions import time_literal
from playlake.plans import flat_chart, incremental, refresh
from playlake.plans.star import Star
from playlake.functions.timeparse import iso_instant
from playlake.sources import broker, jdbc, lake
from playlake.sources.tables import read_table
from playlake.sources.warehouse import Warehouse


def _star(spark: SparkSession, root: str) -> Star:
    return Star.from_folder(spark, root)


# --- staging ---------------------------------------------------------------------------------


def extract_plays(spark: SparkSession, root: str) -> DataFrame:
    return staging.extract_plays(_star(spark, root).plays)


def stage_plays(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_plays(_star(spark, root).plays)


def staging_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows that staging drops, counted by reason from the quarantine table that keeps them."""
    wh = Warehouse.for_input(spark, root, "staging")
    kept = wh.publish(staging.quarantine(_star(spark, root).plays), "staging_quarantine")
    return staging.count_reasons(kept)


# --- dimensions and fact ---------------------------------------------------------------------


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).artists


def dim_devices(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).devices


def dim_regions(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).regions


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).calendar


def dim_tracks(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).tracks


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).users


def fact_plays(spark: SparkSession, root: str) -> DataFrame:
    """The play fact, written with one folder for each event date."""
    s = _star(spark, root)
    fact = facts.fact_plays(staging.stage_plays(s.plays), s.as_of)
    path = Warehouse.for_input(spark, root, "star").path("fact_plays")
    facts.write_fact(fact, path)
    return spark.read.parquet(path).select(fact.columns)


# --- gold and marts --------------------------------------------------------------------------


def fct_daily_plays(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).daily


def daily_device_plays(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return gold.daily_device_plays(s.fact, s.devices)


def daily_daypart_plays(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_daypart_plays(_star(spark, root).fact)


def artist_region_share(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return gold.artist_region_share(s.fact, s.regions)


def dim_artist_stats(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).artist_stats


def dim_track_stats(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).track_stats


def dim_user_behavior(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).user_behavior


def artist_performance(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).artist_performance


def kpi_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).kpi_dashboard


# --- flat interaction path -------------------------------------------------------------------


def _interactions(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, "interactions")


def _clean_events(spark: SparkSession, root: str) -> DataFrame:
    return songs.song_events(songs.flat_events(_interactions(spark, root)))


def load_flat_events(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.for_input(spark, root, "flat")
    loaded = flat_chart.load_flat_events(_interactions(spark, root), wh)
    return loaded.select(*songs.FLAT_COLUMNS)


def song_events(spark: SparkSession, root: str) -> DataFrame:
    return _clean_events(spark, root)


def top_songs(spark: SparkSession, root: str) -> DataFrame:
    return songs.top_songs(_clean_events(spark, root))


def user_engagement(spark: SparkSession, root: str) -> DataFrame:
    return songs.user_engagement(_clean_events(spark, root))


def song_catalog(spark: SparkSession, root: str) -> DataFrame:
    return songs.song_catalog(_interactions(spark, root))


def song_interaction_mix(spark: SparkSession, root: str) -> DataFrame:
    return songs.song_interaction_mix(_clean_events(spark, root))


def flat_song_chart(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.for_input(spark, root, "flat")
    return flat_chart.publish_song_chart(_interactions(spark, root), wh)


def song_master(spark: SparkSession, root: str) -> DataFrame:
    """The songs of staged plays, interactions, relational plays and the catalogue, matched by name."""
    records, catalogue = (read_table(spark, root, name) for name in ("play_records", "track_catalog"))
    return songs.song_master(_star(spark, root).staged, _clean_events(spark, root), records, catalogue)


# --- validation, enrichment and batch profiles -----------------------------------------------


def validate_required(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_required(_star(spark, root).plays)


def validate_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_timestamp(_star(spark, root).plays)


def enrich_time(spark: SparkSession, root: str) -> DataFrame:
    return validation.enrich_time(_star(spark, root).plays)


def enrich_completion(spark: SparkSession, root: str) -> DataFrame:
    return validation.enrich_completion(_star(spark, root).plays)


def stamp_processing(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return validation.stamp_summary(s.plays, s.as_of)


def batch_profile(spark: SparkSession, root: str) -> DataFrame:
    return validation.batch_profile(_star(spark, root).plays)


def device_distribution(spark: SparkSession, root: str) -> DataFrame:
    return validation.device_distribution(_star(spark, root).plays)


def hourly_distribution(spark: SparkSession, root: str) -> DataFrame:
    return validation.hourly_distribution(_star(spark, root).plays)


# --- broker records --------------------------------------------------------------------------


def _messages(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, root, "play_messages")


def latest_message_text(messages: DataFrame) -> str:
    """Latest broker time as ISO 8601 text (UTC, microseconds): the processing time of a drain."""
    return messages.agg(
        F.date_format(F.max("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("t")
    ).first()["t"]


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return broker.decode_messages(_messages(spark, root))


def message_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Which fields and value types producers send on each topic, and since when."""
    return broker.message_field_report(_messages(spark, root))


def validate_presence(spark: SparkSession, root: str) -> DataFrame:
    messages = _messages(spark, root)
    return broker.validate_presence(messages, latest_message_text(messages))


# --- data tests and monitors -----------------------------------------------------------------


def _models(s: Star) -> dict[str, DataFrame]:
    return {
        "dim_artists": s.artists,
        "dim_tracks": s.tracks,
        "fact_plays": s.fact,
        "fct_daily_plays": s.daily,
        "dim_artist_stats": s.artist_stats,
    }


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_models(_star(spark, root)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_models(_star(spark, root)))


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return quality.check_relationship(s.fact, s.users)


def bronze_freshness(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return quality.bronze_freshness(s.plays, s.as_of)


def silver_completeness(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return quality.silver_completeness(s.fact, s.as_of)


def gold_activity(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return quality.gold_activity(s.fact, s.as_of)


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return quality.hourly_volume(s.fact, s.as_of)


def volume_anomaly(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return quality.volume_anomaly(quality.hourly_volume(s.fact, s.as_of))


def hourly_quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return quality.hourly_quality_monitor(s.plays, s.fact, s.as_of)


# --- serving tables --------------------------------------------------------------------------


def _serving_plays(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return serving.serving_plays(read_table(spark, root, "play_records"), s.users)


def serving_plays(spark: SparkSession, root: str) -> DataFrame:
    return _serving_plays(spark, root)


def serving_user_metrics(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    plays = serving.serving_plays(read_table(spark, root, "play_records"), s.users)
    return serving.serving_user_metrics(plays, s.as_of)


def serving_artist_metrics(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return serving.serving_artist_metrics(read_table(spark, root, "play_records"), s.as_of)


def serving_insert_new_plays(spark: SparkSession, root: str) -> DataFrame:
    """Insert staged plays into a serving copy of the play records; ids already held are kept."""
    s = _star(spark, root)
    wh = Warehouse.for_input(spark, root, "serving")
    if not wh.exists("play_records"):
        wh.publish(read_table(spark, root, "play_records").select(*serving.PLAY_RECORD_COLUMNS), "play_records")
    target = wh.read("play_records")
    new_rows = serving.insert_if_absent(target, serving.staged_as_records(s.staged, s.as_of))
    wh.append(new_rows, "play_records")
    return wh.read("play_records")


def reconcile_serving_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per day, what is missing or different in the lake or the serving table.

    The table ``serving_differences`` keeps every play that isn't the same on both sides, with the
    names of the columns that differ."""
    compared = serving.compare_with_serving(_star(spark, root).staged, read_table(spark, root, "play_records"))
    wh = Warehouse.for_input(spark, root, "serving")
    wh.publish(compared.where("outcome <> 'matched'"), "serving_differences")
    return serving.count_outcomes(compared)


def catalog_clean_export(spark: SparkSession, root: str) -> DataFrame:
    """Clean the catalogue and replace a relational table with it (embedded database here)."""
    session.configure(spark)
    cleaned = catalog.clean_catalog(read_table(spark, root, "track_catalog"))
    url = f"jdbc:derby:{session.local_path(session.scratch_root(spark))}/playlake/catalog_db;create=true"
    jdbc.export_jdbc(cleaned, url, "TRACK_CATALOG")
    return jdbc.read_jdbc(spark, url, "TRACK_CATALOG")


# --- reports ---------------------------------------------------------------------------------


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.duplicate_event_report(_star(spark, root).plays)


def daily_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return analytics.daily_top_tracks(s.fact, s.tracks)


def regional_trends(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return analytics.regional_trends(s.fact, s.regions)


def genre_daily_mix(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return analytics.genre_daily_mix(s.fact, s.artists)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_arrival_profile(_star(spark, root).plays)


def approx_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_daily_reach(_star(spark, root).fact)


def approx_play_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_play_time_quantiles(_star(spark, root).fact)


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_retention_cohorts(_star(spark, root).staged)


def track_history_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return sequences.track_history_snapshot(_star(spark, root).staged)


def user_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return sequences.user_history_scd2(_star(spark, root).staged)


def premium_upgrades_daily(spark: SparkSession, root: str) -> DataFrame:
    return sequences.premium_upgrades_daily(sequences.user_history_scd2(_star(spark, root).staged))


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sequences.listening_sessions(_star(spark, root).staged)


def monthly_royalty_shares(spark: SparkSession, root: str) -> DataFrame:
    return royalties.monthly_royalty_shares(_star(spark, root).fact)


def similar_tracks(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return audiences.similar_tracks(read_table(spark, root, "listening_history"))


def listener_taste_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clustering.taste_clusters(_star(spark, root).user_behavior)


# --- incremental loads and the scheduled refresh ---------------------------------------------

DEFAULT_CUT = dt.datetime(2024, 3, 15)


def plays_after_high_water(spark: SparkSession, root: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Staged plays strictly after the newest event of a fact loaded from rows landed before ``cut``."""
    s = _star(spark, root)
    before = s.plays.filter(F.col("loaded_at") < time_literal(cut).cast("timestamp_ntz"))
    mark = incremental.high_water_mark(staging.stage_plays(before))
    return incremental.after_mark(s.staged, mark).select("event_id", "event_timestamp")


def upsert_plays(spark: SparkSession, root: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Fact loaded from rows landed before ``cut``, then upserted with a 10-minute lookback."""
    s = _star(spark, root)
    wh = Warehouse.for_input(spark, root, "upsert")
    store = incremental.FactStore(spark, wh.path("fact_plays"), wh.path("_scratch"))
    before = s.plays.filter(F.col("loaded_at") < time_literal(cut).cast("timestamp_ntz"))
    store.replace(facts.fact_plays(staging.stage_plays(before), s.as_of))
    incremental.incremental_load(store, s.staged, s.as_of)
    return store.read().select(
        "play_key", "event_id", "event_timestamp", "date_key", "play_duration_ms", "play_completion_type"
    )


def backfill_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The fact left by one incremental load per load date, starting from an empty fact."""
    s = _star(spark, root)
    wh = Warehouse.for_input(spark, root, "backfill")
    run = wh.path(f"run-{uuid.uuid4().hex}")
    store = incremental.FactStore(spark, f"{run}/fact_plays", f"{run}/_scratch")
    incremental.backfill_by_day(s.plays, store, run_at=s.as_of)
    return store.read().select("play_key", "event_id", "event_timestamp", "date_key")


def refresh_lake_to_gold(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return refresh.refresh_lake_to_gold(s.plays, Warehouse.for_input(spark, root, "lakehouse"), s.as_of)


# --- landing zone ----------------------------------------------------------------------------


def _run_folder(spark: SparkSession, root: str, name: str) -> str:
    """A fresh folder for one run of a landing job (so reading back shows exactly this run)."""
    return Warehouse.for_input(spark, root, name).path(f"run-{uuid.uuid4().hex}")


def latest_interaction_text(interactions: DataFrame) -> str:
    """Latest interaction instant as UTC text: the processing time of a landing run."""
    instant = iso_instant(F.col("timestamp"))
    return interactions.agg(
        F.date_format(F.max(instant), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")
    ).first()["t"]


def land_hourly(spark: SparkSession, root: str) -> DataFrame:
    interactions = _interactions(spark, root)
    path = _run_folder(spark, root, "landing")
    lake.land_hourly(interactions, path, latest_interaction_text(interactions))
    return lake.read_hourly(spark, path, interactions.schema)


def land_daily(spark: SparkSession, root: str) -> DataFrame:
    messages = _messages(spark, root)
    path = _run_folder(spark, root, "landing")
    streams = messages.filter(F.col("topic") == "music-streams")
    lake.land_daily(streams, path, latest_message_text(messages).replace("T", " "))
    return lake.read_daily(spark, path)


def land_json_arrays(spark: SparkSession, root: str) -> DataFrame:
    plays = _star(spark, root).plays
    path = _run_folder(spark, root, "landing") + "/raw"
    lake.land_json_arrays(plays, path, "file_date")
    return lake.read_json_arrays(spark, path, plays.schema)


def land_parquet(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    path = _run_folder(spark, root, "landing") + "/processed"
    enriched = lake.with_event_time(s.plays, s.as_of)
    lake.land_parquet(enriched, path)
    return lake.read_parquet(spark, path, enriched.schema)


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    session.configure(spark)
    return lake.lake_inventory(read_table(spark, root, "lake_objects"))
