"""Independent DuckDB statements of what the landing jobs read back."""

from __future__ import annotations

from playlake.operators.songs_sql import iso_instant_sql
from playlake.operators.star_sql import AS_OF, iso_wall_clock_sql
from playlake.operators.validation_sql import _TEXT, _VALID

_LATEST_INTERACTION = f"(SELECT max({iso_instant_sql('\"timestamp\"')}) FROM interactions)"

LAND_HOURLY = f"""
SELECT *, strftime({_LATEST_INTERACTION} AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
       strftime({_LATEST_INTERACTION} AT TIME ZONE 'UTC', '%H') AS hour
FROM interactions"""

_LATEST_MESSAGE = "((SELECT max(\"timestamp\") FROM play_messages) AT TIME ZONE 'UTC')"

LAND_DAILY = f"""
SELECT {_TEXT} AS payload, strftime({_LATEST_MESSAGE}, '%Y') AS year,
       strftime({_LATEST_MESSAGE}, '%m') AS month, strftime({_LATEST_MESSAGE}, '%d') AS day
FROM play_messages
WHERE topic = 'music-streams' AND value IS NOT NULL AND {_VALID}"""

LAND_JSON_ARRAYS = "SELECT * FROM plays"

LAND_PARQUET = f"""
SELECT *, {iso_wall_clock_sql('coalesce(event_timestamp, "timestamp")')} AS event_time,
       CAST({AS_OF} AS TIMESTAMPTZ) AS processed_at
FROM plays"""

LAKE_INVENTORY = """
SELECT count(*)::BIGINT AS file_count, coalesce(sum(size), 0)::BIGINT AS total_bytes,
       round(coalesce(sum(size), 0) / 1048576.0, 2) AS total_mib,
       coalesce(list(key ORDER BY key)[1:10], []) AS first_files
FROM lake_objects"""
