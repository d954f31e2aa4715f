"""The flat interaction path: flat bronze, clean song events, song chart and engagement.

Interactions arrive in two producer shapes (one sends ``song_title``, the other ``song_name``).
Flat bronze keeps nine text fields. Clean events parse the time as a UTC instant and drop
events without ids or time; every event type is kept.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.keys import uuid5_dns
from playlake.functions.numeric import pct
from playlake.functions.timeparse import iso_instant

FLAT_COLUMNS = [
    "event_id",
    "user_id",
    "song_id",
    "artist_name",
    "song_name",
    "event_type",
    "device_type",
    "country",
    "timestamp",
]


def _text(df: DataFrame, name: str) -> F.Column:
    return F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")


def flat_events(interactions: DataFrame, *keep: str) -> DataFrame:
    """Nine text fields per interaction; the title falls back from ``song_name`` to ``song_title``.

    ``keep`` names extra columns (such as lineage) to carry along unchanged.
    """
    title = F.coalesce(_text(interactions, "song_name"), _text(interactions, "song_title"))
    cols = [title.alias(c) if c == "song_name" else _text(interactions, c).alias(c) for c in FLAT_COLUMNS]
    return interactions.select(*cols, *keep)


def song_events(flat: DataFrame) -> DataFrame:
    """Events with ``event_ts`` parsed as an instant; events lacking ids or a valid time dropped."""
    events = flat.select(
        *[c for c in FLAT_COLUMNS if c != "timestamp"],
        iso_instant(F.col("timestamp")).alias("event_ts"),
    )
    return events.dropna(subset=["event_id", "user_id", "song_id", "event_ts"])


CHART_KEY = ["song_id", "song_name", "artist_name"]


def chart_counts(events: DataFrame) -> DataFrame:
    """Plays and skips per (song id, name, artist); songs with neither stay with zeros."""
    et = F.col("event_type")
    return events.groupBy(*CHART_KEY).agg(
        F.count_if(et == "play").alias("total_plays"),
        F.count_if(et == "skip").alias("total_skips"),
    )


def chart_order(chart: DataFrame) -> DataFrame:
    return chart.orderBy(F.col("total_plays").desc(), *[F.col(c).asc() for c in CHART_KEY])


def top_songs(events: DataFrame) -> DataFrame:
    """The full song chart (no limit), ordered by plays descending then by the song key."""
    return chart_order(chart_counts(events))


def user_engagement(events: DataFrame) -> DataFrame:
    """Plays, skips and playlist additions per user, device, country and UTC day."""
    et = F.col("event_type")
    grouped = events.groupBy(
        "user_id", "device_type", "country", F.date_trunc("day", "event_ts").alias("day")
    ).agg(
        F.count_if(et == "play").alias("plays"),
        F.count_if(et == "skip").alias("skips"),
        F.count_if(et == "add_to_playlist").alias("playlist_adds"),
    )
    return grouped.orderBy(
        F.col("plays").desc(), "user_id", "device_type", "country", "day"
    )


def song_catalog(interactions: DataFrame) -> DataFrame:
    """Every distinct (artist, title) with its name-based id: UUIDv5 of ``artist::title``."""
    title = F.coalesce(_text(interactions, "song_name"), _text(interactions, "song_title"))
    pairs = (
        interactions.select(F.col("artist_name"), title.alias("title"))
        .dropna(subset=["artist_name", "title"])
        .distinct()
    )
    return pairs.select(
        "artist_name",
        "title",
        uuid5_dns(F.concat(F.col("artist_name"), F.lit("::"), F.col("title"))).alias("song_id"),
    )


INTERACTION_TYPES = [
    ("plays", "play"),
    ("pauses", "pause"),
    ("skips", "skip"),
    ("saves", "save"),
    ("shares", "share"),
    ("playlist_adds", "add_to_playlist"),
    ("completes", "complete"),
]


def song_interaction_mix(events: DataFrame) -> DataFrame:
    """Per song: a count per interaction type, distinct listeners, save and skip rates."""
    et = F.col("event_type")
    counts = events.groupBy("song_id").agg(
        *[F.count_if(et == t).alias(name) for name, t in INTERACTION_TYPES],
        F.countDistinct("user_id").alias("listeners"),
    )
    return counts.select(
        "song_id",
        *[name for name, _ in INTERACTION_TYPES],
        "listeners",
        pct("saves", "plays").alias("save_rate_pct"),
        pct("skips", F.col("plays") + F.col("skips")).alias("skip_rate_pct"),
    )


def song_master(staged: DataFrame, events: DataFrame, records: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per song over four sources that share no song id, matched by artist and title.

    Names count as equal when they are in composed Unicode form, lower case and without spaces at the
    ends. Each source is counted by its own spellings first, so that only different ones are composed
    and shuffled. ``sources`` tells in how many of the four a song occurs.
    """
    n = F.count(F.lit(1))
    parts = {
        "plays": (staged, "artist_name", "track_name", n),
        "streams": (events, "artist_name", "song_name", F.count_if(F.col("event_type") == "play")),
        "serving_plays": (records, "artist_name", "track_name", n),
        "popularity": (catalog, "artist", "track", F.max("popularity")),
    }
    spelled = None
    for place, (name, (rows, artist, title, measure)) in enumerate(parts.items()):
        own = rows.groupBy(F.col(artist).alias("artist"), F.col(title).alias("title")).agg(measure.cast("bigint").alias(name))
        own = own.withColumn("source", F.lit(place))
        spelled = own if spelled is None else spelled.unionByName(own, allowMissingColumns=True)
    rows = spelled.withColumns({name: compared_name(F.col(name)) for name in ("artist", "title")})
    counts = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("plays", "streams", "serving_plays")]
    found = rows.where("artist != '' and title != ''").groupBy("artist", "title")
    return found.agg(*counts, F.max("popularity").cast("int").alias("popularity"), F.count_distinct("source").cast("int").alias("sources"))


def compared_name(name: F.Column) -> F.Column:
    """The form in which names are compared: lower case, trimmed, and composed (NFC) at last, as
    lower case can bring a letter and its accent together."""

    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return composed(F.lower(F.trim(name)))
