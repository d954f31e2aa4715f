"""From landed play events to staged plays.

``extract_plays`` types the landed fields. ``stage_plays`` cleans them and keeps one row per
event id. ``quarantine`` returns every row staging drops, with the first reason, so that staged
plus quarantined rows always equal the input.

Deduplication is a grouped ``max_by`` rather than a window: the aggregation combines map-side,
so an event id that was landed very many times never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake import session
from playlake.functions.timeparse import event_time_text, iso_wall_clock

TRACK_PLAY = "track_play"

STAGED_COLUMNS = [
    "event_id",
    "user_id",
    "user_region",
    "user_premium",
    "track_id",
    "track_name",
    "artist_id",
    "artist_name",
    "genre",
    "duration_ms",
    "play_duration_ms",
    "device_type",
    "event_timestamp",
    "explicit",
    "danceability",
    "energy",
    "valence",
    "completed",
    "filename",
    "loaded_at",
    "file_date",
]

REJECT_REASONS = [
    "not_track_play",
    "missing_time",
    "missing_user",
    "missing_track",
    "missing_event_id",
    "superseded",
]


def _typed(plays: DataFrame) -> DataFrame:
    """All landed rows with the event fields typed (no row dropped)."""
    audio = F.col("audio_features")
    return plays.select(
        "event_id",
        "event_type",
        "user_id",
        "user_region",
        "user_premium",
        "track_id",
        "track_name",
        "artist_id",
        "artist_name",
        "genre",
        F.col("duration_ms").cast("bigint").alias("duration_ms"),
        F.col("play_duration_ms").cast("bigint").alias("play_duration_ms"),
        "device_type",
        iso_wall_clock(event_time_text(plays.columns)).alias("event_timestamp"),
        "explicit",
        audio.getField("danceability").alias("danceability"),
        audio.getField("energy").alias("energy"),
        audio.getField("valence").alias("valence"),
        "completed",
        "filename",
        "loaded_at",
        "file_date",
    )


def extract_plays(plays: DataFrame) -> DataFrame:
    """Track-play events with typed fields and flattened audio features; repeats stay."""
    return _typed(plays).filter(F.col("event_type") == TRACK_PLAY).select(*STAGED_COLUMNS)


def _first_reason() -> F.Column:
    """First staging rule a typed row breaks, or NULL when it passes every row-level rule."""
    return (
        F.when(~F.coalesce(F.col("event_type") == TRACK_PLAY, F.lit(False)), F.lit("not_track_play"))
        .when(F.col("event_timestamp").isNull(), F.lit("missing_time"))
        .when(F.col("user_id").isNull() | (F.col("user_id") == ""), F.lit("missing_user"))
        .when(F.col("track_id").isNull(), F.lit("missing_track"))
        .when(F.col("event_id").isNull() | (F.col("event_id") == ""), F.lit("missing_event_id"))
    )


def _cleaned(typed: DataFrame, *extra: str) -> DataFrame:
    return typed.select(
        "event_id",
        "user_id",
        F.lower("user_region").alias("user_region"),
        "user_premium",
        "track_id",
        F.trim("track_name").alias("track_name"),
        "artist_id",
        F.trim("artist_name").alias("artist_name"),
        F.lower("genre").alias("genre"),
        *STAGED_COLUMNS[9:],
        *extra,
    )


def _recency_key() -> F.Column:
    # Latest load wins, then the later event time, then the greater file name. Copies still tied
    # are ordered by their whole content, so the same input always stages the same row.
    return F.struct("loaded_at", "event_timestamp", "filename", F.struct(*STAGED_COLUMNS).alias("row"))


def passing_rows(plays: DataFrame) -> DataFrame:
    """Typed, cleaned rows that pass every row-level staging rule (copies not yet resolved)."""
    return _cleaned(_typed(plays).filter(_first_reason().isNull()))


def stage_plays(plays: DataFrame) -> DataFrame:
    """Typed, cleaned plays with exactly one row per event id.

    Keeps ``track_play`` events with a parseable time, a track and non-empty user and event ids;
    lower-cases region and genre, trims track and artist names. Among copies of an event the one
    loaded last wins, then the later event time, then the greater file name (then the greater
    content, so reruns agree).
    """
    return dedupe(passing_rows(plays))


def dedupe(passing: DataFrame) -> DataFrame:
    """One row per event id among rows that passed the row-level rules (see ``stage_plays``)."""
    # The key holds the row, so its maximum is enough and no second copy of the row is shuffled.
    return passing.groupBy("event_id").agg(F.max(_recency_key())["row"].alias("r")).select("r.*")


def staged_by_date(passing: DataFrame) -> DataFrame:
    """For each event and each date on which a copy of it landed, the row staged from all copies up to then.

    ``as_of_date`` is that date. Copies without a ``file_date`` are left out.
    """
    # Rows go by event only once; the copies of one date are combined before the running maximum.
    copies = passing.where("file_date IS NOT NULL").repartition("event_id")
    latest = copies.groupBy("event_id", F.col("file_date").alias("as_of_date")).agg(F.max(_recency_key()).alias("k"))
    so_far = Window.partitionBy("event_id").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    return latest.select(F.max("k").over(so_far)["row"].alias("r"), "as_of_date").select("r.*", "as_of_date")


def quarantine(plays: DataFrame) -> DataFrame:
    """Every landed row staging drops, as staged-shape columns plus ``reason``.

    Rows failing a row-level rule carry that first rule. Rows that pass but lose the
    per-event dedupe are 'superseded'; exact copies of the winning row count as superseded
    except one.
    """
    typed = _typed(plays).withColumn("reason", _first_reason())
    failed = _cleaned(typed.filter(F.col("reason").isNotNull()), "reason")
    passing = passing_rows(plays)
    # Only events landed more than once can lose the dedupe. Their rows get an id, pinned by a
    # checkpoint so that both uses below see the same ids; the id breaks the last ties, so
    # exactly one row per event wins and every other row of that event is superseded. The
    # winner comes from a map-side-combined aggregation joined back on the event id.
    repeated = passing.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    session.scratch_root(plays.sparkSession)
    copies = (
        passing.join(repeated.select("event_id"), "event_id", "left_semi")
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    winners = copies.groupBy("event_id").agg(
        F.max_by("_row_id", F.struct(_recency_key(), F.col("_row_id"))).alias("_win_id")
    )
    superseded = (
        copies.join(winners, "event_id")
        .filter(F.col("_row_id") != F.col("_win_id"))
        .select(*STAGED_COLUMNS)
        .withColumn("reason", F.lit("superseded"))
    )
    return failed.unionByName(superseded)


def staging_rejects(plays: DataFrame) -> DataFrame:
    """Rows staging drops, counted per first reason."""
    return count_reasons(quarantine(plays))


def count_reasons(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows, counted per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
