"""Independent DuckDB statements of what the streaming jobs hold after draining their input."""

from __future__ import annotations

from playlake.operators.songs_sql import EVENTS_CTE
from playlake.operators.star_sql import STAGED_CTE, iso_wall_clock_sql
from playlake.operators.validation_sql import _TEXT, _VALID

STREAM_SONG_CHART = f"""WITH {EVENTS_CTE}
SELECT song_id, song_name, artist_name,
       count(*) FILTER (WHERE event_type = 'play')::BIGINT AS total_plays,
       count(*) FILTER (WHERE event_type = 'skip')::BIGINT AS total_skips
FROM events GROUP BY ALL"""

STREAM_DEDUPE_PLAYS = f"""WITH {STAGED_CTE}
SELECT event_id, user_id, track_id, event_timestamp, play_duration_ms, filename, loaded_at FROM staged"""

STREAM_HOURLY_VOLUME = f"""WITH {STAGED_CTE}
SELECT date_trunc('hour', event_timestamp) AS hour_bucket, count(*)::BIGINT AS play_count
FROM staged GROUP BY 1"""

_AS_OF = "((SELECT max(\"timestamp\") FROM play_messages) AT TIME ZONE 'UTC')"
_AS_OF_TEXT = f"strftime({_AS_OF}, '%Y-%m-%dT%H:%M:%S.%f')"

_OBJECTS = f"""
valid AS (
  SELECT topic, "partition", "offset", CASE WHEN {_VALID} THEN {_TEXT} END AS t
  FROM play_messages WHERE topic = 'music-plays' AND value IS NOT NULL
),
objects AS (
  SELECT topic, "partition", "offset", j, json_keys(j) AS keys
  FROM (SELECT *, CASE WHEN t IS NOT NULL AND json_type(t) = 'OBJECT' THEN t END AS j FROM valid)
  WHERE j IS NOT NULL
)"""

STREAM_LAND_BRONZE = f"""WITH {_OBJECTS}
SELECT topic, "partition", "offset", j ->> 'user_id' AS user_id, j ->> 'track_id' AS track_id,
       j ->> 'played_at' AS played_at,
       CASE WHEN list_contains(keys, 'processed_at') THEN j ->> 'processed_at' ELSE {_AS_OF_TEXT} END AS processed_at,
       strftime({_AS_OF}, '%Y-%m-%d') AS date, strftime({_AS_OF}, '%H') AS hour
FROM objects
WHERE list_contains(keys, 'user_id') AND list_contains(keys, 'track_id') AND list_contains(keys, 'played_at')"""


def _falsy(path: str) -> str:
    t = f"json_type(j, '{path}')"
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'VARCHAR' AND (j ->> '{path}') = '') "
        f"OR ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(j ->> '{path}' AS DOUBLE) = 0) "
        f"OR ({t} = 'BOOLEAN' AND NOT try_cast(j ->> '{path}' AS BOOLEAN)) "
        f"OR ({t} = 'ARRAY' AND json_array_length(j, '{path}') = 0) "
        f"OR ({t} = 'OBJECT' AND len(json_keys(j, '{path}')) = 0))"
    )


_TIME_PATH = (
    "CASE WHEN list_contains(keys, 'event_timestamp') THEN '$.event_timestamp' "
    "WHEN list_contains(keys, 'timestamp') THEN '$.timestamp' "
    "WHEN list_contains(keys, 'played_at') THEN '$.played_at' END"
)

STREAM_VALIDATE_ENRICH = f"""WITH
all_messages AS (
  SELECT topic, "partition", "offset", CASE WHEN t IS NOT NULL AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT topic, "partition", "offset", CASE WHEN value IS NOT NULL AND {_VALID} THEN {_TEXT} END AS t
        FROM play_messages WHERE topic = 'music-plays')
),
keyed AS (
  SELECT *, json_keys(j) AS keys FROM all_messages
),
timed AS (
  SELECT *, {_TIME_PATH} AS tp FROM keyed
),
timed2 AS (
  SELECT *, CASE WHEN tp IS NOT NULL AND json_type(j, tp) = 'VARCHAR' THEN j ->> tp END AS time_text,
         CASE WHEN tp IS NULL THEN TRUE ELSE (json_type(j, tp) = 'NULL'
           OR (json_type(j, tp) = 'VARCHAR' AND (j ->> tp) = '')
           OR (json_type(j, tp) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(j ->> tp AS DOUBLE) = 0)
           OR (json_type(j, tp) = 'BOOLEAN' AND NOT try_cast(j ->> tp AS BOOLEAN))
           OR (json_type(j, tp) = 'ARRAY' AND json_array_length(j, tp) = 0)
           OR (json_type(j, tp) = 'OBJECT' AND len(json_keys(j, tp)) = 0)) END AS time_falsy
  FROM timed
),
tagged AS (
  SELECT *, {iso_wall_clock_sql('time_text')} AS wall,
    CASE WHEN j IS NULL THEN 'unparseable'
         WHEN {_falsy('$.event_id')} THEN 'missing_event_id'
         WHEN {_falsy('$.user_id')} THEN 'missing_user_id'
         WHEN {_falsy('$.track_id')} THEN 'missing_track_id'
         WHEN {_falsy('$.artist_id')} THEN 'missing_artist_id'
         WHEN time_falsy THEN 'missing_time'
         WHEN {_falsy('$.track_name')} THEN 'missing_track_name'
         WHEN {_falsy('$.artist_name')} THEN 'missing_artist_name'
         WHEN time_text IS NOT NULL AND {iso_wall_clock_sql('time_text')} IS NULL THEN 'bad_timestamp'
    END AS reject_reason,
    try_cast(j ->> 'play_duration_ms' AS DOUBLE) AS played, try_cast(j ->> 'duration_ms' AS DOUBLE) AS dur
  FROM timed2
)
SELECT topic, "partition", "offset", j ->> 'event_id' AS event_id,
       CASE WHEN reject_reason IS NULL THEN CAST(wall AS DATE) END AS event_date,
       CASE WHEN reject_reason IS NULL THEN CAST(hour(wall) AS INTEGER) END AS event_hour,
       CASE WHEN reject_reason IS NULL THEN dayname(wall) END AS event_day_of_week,
       CASE WHEN reject_reason IS NULL THEN isodow(wall) IN (6, 7) END AS is_weekend,
       CASE WHEN reject_reason IS NULL AND played IS NOT NULL AND dur IS NOT NULL AND played <> 0 AND dur <> 0
            THEN least(played / dur, 1.0) END AS completion_ratio,
       CASE WHEN reject_reason IS NULL AND played IS NOT NULL AND dur IS NOT NULL AND played <> 0 AND dur <> 0
            THEN least(played / dur, 1.0) >= 0.9 END AS is_completed,
       CASE WHEN reject_reason IS NULL THEN 'proc_' || strftime({_AS_OF}, '%Y%m%d_%H%M%S_%f') END AS processing_id,
       reject_reason
FROM tagged"""
