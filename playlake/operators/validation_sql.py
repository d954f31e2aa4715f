"""Independent DuckDB statements of the validation, enrichment and broker-record jobs."""

from __future__ import annotations

from playlake.operators.star_sql import AS_OF, iso_wall_clock_sql

TIME_TEXT = 'coalesce(event_timestamp, "timestamp")'

VALIDATE_REQUIRED = """
SELECT CASE WHEN event_id IS NULL OR event_id = '' THEN 'missing_event_id'
            WHEN user_id IS NULL OR user_id = '' THEN 'missing_user_id'
            WHEN track_id IS NULL OR track_id = '' THEN 'missing_track_id'
            WHEN artist_id IS NULL OR artist_id = '' THEN 'missing_artist_id'
            WHEN coalesce(event_timestamp, "timestamp") IS NULL
              OR coalesce(event_timestamp, "timestamp") = '' THEN 'missing_event_timestamp'
            WHEN track_name IS NULL OR track_name = '' THEN 'missing_track_name'
            WHEN artist_name IS NULL OR artist_name = '' THEN 'missing_artist_name' END AS reject_reason,
       count(*)::BIGINT AS rows
FROM plays GROUP BY 1"""

VALIDATE_TIMESTAMP = f"""
SELECT CASE WHEN t IS NULL OR t = '' THEN 'absent'
            WHEN {iso_wall_clock_sql('t')} IS NOT NULL THEN 'valid' ELSE 'invalid' END AS outcome,
       count(*)::BIGINT AS rows
FROM (SELECT {TIME_TEXT} AS t FROM plays) GROUP BY 1"""

ENRICH_TIME = f"""
SELECT time_text, event_time, CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour, dayname(event_time) AS event_day_of_week,
       isodow(event_time) IN (6, 7) AS is_weekend
FROM (SELECT time_text, {iso_wall_clock_sql('time_text')} AS event_time
      FROM (SELECT DISTINCT {TIME_TEXT} AS time_text FROM plays))
WHERE event_time IS NOT NULL"""

RATIO = (
    "(CASE WHEN play_duration_ms IS NULL OR duration_ms IS NULL OR play_duration_ms = 0 "
    "OR duration_ms = 0 THEN NULL ELSE least(play_duration_ms::DOUBLE / duration_ms::DOUBLE, 1.0) END)"
)

ENRICH_COMPLETION = f"""
SELECT duration_ms, play_duration_ms, {RATIO} AS completion_ratio, {RATIO} >= 0.9 AS is_completed
FROM (SELECT DISTINCT duration_ms, play_duration_ms FROM plays)"""

STAMP_PROCESSING = f"""
SELECT CAST({AS_OF} AS TIMESTAMPTZ) AS processed_at,
       'proc_' || strftime({AS_OF}, '%Y%m%d_%H%M%S_%f') AS processing_id, count(*)::BIGINT AS rows
FROM plays"""

BATCH_PROFILE = f"""
SELECT filename, count(*)::BIGINT AS batch_size, count(DISTINCT user_id)::BIGINT AS unique_users,
       count(DISTINCT track_id)::BIGINT AS unique_tracks, count(DISTINCT artist_id)::BIGINT AS unique_artists,
       CAST(round(CAST(sum(CAST({RATIO} AS DECIMAL(24,12))) / count({RATIO}) AS DECIMAL(38,12)), 6)
            AS DOUBLE) AS avg_completion_ratio
FROM plays GROUP BY filename"""

DEVICE_DISTRIBUTION = """
SELECT device_type, count(*)::BIGINT AS events FROM plays WHERE device_type IS NOT NULL GROUP BY 1"""

HOURLY_DISTRIBUTION = f"""
SELECT CAST(hour(t) AS INTEGER) AS event_hour, count(*)::BIGINT AS events
FROM (SELECT {iso_wall_clock_sql(TIME_TEXT)} AS t FROM plays)
WHERE t IS NOT NULL GROUP BY 1 ORDER BY 1"""

# JSON text of a record's value: valid UTF-8 and valid JSON, with no repeated top-level keys.
_TEXT = "try(decode(value))"
_VALID = (
    f"(json_valid({_TEXT}) AND (json_type({_TEXT}) <> 'OBJECT' "
    f"OR len(json_keys({_TEXT})) = len(list_distinct(json_keys({_TEXT})))))"
)

DECODE_MESSAGES = f"""
SELECT topic, "partition", "offset", try(decode("key")) AS "key",
       CASE WHEN {_VALID} THEN {_TEXT} END AS payload, "timestamp",
       CASE WHEN headers IS NULL THEN NULL ELSE
         map_from_entries(list_transform(
           list_filter(list_filter(headers, lambda h: h."key" IS NOT NULL),
                       lambda h, i: NOT list_contains(
                         list_transform(list_slice(list_filter(headers, lambda x: x."key" IS NOT NULL),
                                                   i + 1, len(headers)), lambda y: y."key"), h."key")),
           lambda h: {{'key': h."key", 'value': decode(h."value")}})) END AS headers
FROM play_messages
WHERE value IS NOT NULL AND octet_length(value) > 0"""

_REQUIRED = ("user_id", "track_id", "played_at")

VALIDATE_PRESENCE = f"""
SELECT topic, "partition", "offset", missing_key IS NULL AS accepted, missing_key,
       CASE WHEN list_contains(keys, 'processed_at') THEN j ->> 'processed_at'
            WHEN missing_key IS NULL THEN strftime((SELECT max("timestamp") FROM play_messages)
                                                   AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END
         AS processed_at
FROM (
  SELECT *, CASE {' '.join(f"WHEN NOT list_contains(keys, '{k}') THEN '{k}'" for k in _REQUIRED)} END
              AS missing_key
  FROM (SELECT topic, "partition", "offset", {_TEXT} AS j, json_keys({_TEXT}) AS keys
        FROM play_messages
        WHERE value IS NOT NULL AND {_VALID} AND json_type({_TEXT}) = 'OBJECT')
)"""


MESSAGE_FIELD_REPORT = f"""
WITH texts AS (
  SELECT topic, "timestamp", CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND {_VALID} THEN {_TEXT} END AS t
  FROM play_messages
),
objects AS (
  SELECT topic, "timestamp", CASE WHEN t IS NOT NULL AND json_type(t) = 'OBJECT' THEN t END AS j FROM texts
),
entries AS (
  SELECT topic, "timestamp", e.key AS field,
         CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
  FROM objects, LATERAL (SELECT unnest(json_keys(j)) AS key, unnest(list_transform(json_keys(j), lambda k: json_type(j, '$."' || k || '"'))) AS type) e
  WHERE j IS NOT NULL
  UNION ALL
  SELECT topic, "timestamp", '', 'invalid' FROM objects WHERE j IS NULL
)
SELECT topic, field, json_type, count(*)::BIGINT AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM entries GROUP BY ALL"""
