"""Independent DuckDB statements of the declared data tests and the hourly monitors."""

from __future__ import annotations

from playlake.operators.quality import NOT_NULL, UNIQUE
from playlake.operators.star_sql import AS_OF, ARTIST_STATS_CTE, DAILY_CTE, STAR

_MODELS = {
    "dim_artists": "artists",
    "dim_tracks": "tracks",
    "fact_plays": "fact",
    "fct_daily_plays": "daily",
    "dim_artist_stats": "artist_stats",
}
_WITH = f"WITH {STAR},{DAILY_CTE},{ARTIST_STATS_CTE}"

CHECK_NOT_NULL = _WITH + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {_MODELS[m]}"
    for m, c in NOT_NULL
)

CHECK_UNIQUE = _WITH + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*)::BIGINT AS repeated_values, "
    f"coalesce(sum(n - 1), 0)::BIGINT AS extra_rows, count(*) = 0 AS passed "
    f"FROM (SELECT {c}, count(*) AS n FROM {_MODELS[m]} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
    for m, c in UNIQUE
)

CHECK_RELATIONSHIP = f"""WITH {STAR}
SELECT user_key, count(*)::BIGINT AS orphan_plays FROM fact
WHERE user_key IS NOT NULL AND user_key NOT IN (SELECT user_key FROM users WHERE user_key IS NOT NULL)
GROUP BY 1"""

_HOUR = f"BETWEEN {AS_OF} - INTERVAL 1 HOUR AND {AS_OF}"

BRONZE_FRESHNESS = f"SELECT count(*) FILTER (WHERE loaded_at {_HOUR})::BIGINT AS new_records FROM plays"

SILVER_COMPLETENESS = f"""WITH {STAR}
SELECT count(*)::BIGINT AS total_records, count(DISTINCT user_key)::BIGINT AS unique_users,
       count(DISTINCT track_key)::BIGINT AS unique_tracks, avg(play_duration_ms) AS avg_duration
FROM fact WHERE event_timestamp {_HOUR}"""

GOLD_ACTIVITY = f"""WITH {STAR}
SELECT count(*)::BIGINT AS total_plays, count(DISTINCT user_key)::BIGINT AS active_users,
       count(DISTINCT artist_key)::BIGINT AS active_artists
FROM fact WHERE date_key = CAST({AS_OF} AS DATE)"""

_HOURLY_CTE = f"""
hourly AS (
  SELECT date_trunc('hour', event_timestamp) AS hour_bucket, count(*)::BIGINT AS play_count
  FROM fact
  WHERE event_timestamp > {AS_OF} - INTERVAL 24 HOUR AND event_timestamp <= {AS_OF}
  GROUP BY 1
),
anomaly AS (
  SELECT h.hour_bucket, h.play_count, s.mean_count, s.stddev_count,
         CASE WHEN s.stddev_count IS NOT NULL AND h.play_count > s.mean_count + 2 * s.stddev_count THEN 'HIGH'
              WHEN s.stddev_count IS NOT NULL AND h.play_count < s.mean_count - 2 * s.stddev_count THEN 'LOW'
              ELSE 'NORMAL' END AS anomaly_status
  FROM hourly h
  JOIN (SELECT avg(play_count) AS mean_count, stddev_samp(play_count) AS stddev_count,
               max(hour_bucket) AS newest FROM hourly) s ON h.hour_bucket = s.newest
)"""

HOURLY_VOLUME = f"WITH {STAR},{_HOURLY_CTE} SELECT * FROM hourly"

VOLUME_ANOMALY = f"WITH {STAR},{_HOURLY_CTE} SELECT * FROM anomaly"

HOURLY_QUALITY_MONITOR = f"""WITH {STAR},{_HOURLY_CTE}
SELECT (SELECT count(*) FILTER (WHERE loaded_at {_HOUR}) FROM plays)::BIGINT AS new_records,
       r.total_records, r.unique_users, r.unique_tracks, r.avg_duration,
       t.total_plays, t.active_users, t.active_artists,
       a.hour_bucket, a.play_count, a.anomaly_status
FROM (SELECT count(*)::BIGINT AS total_records, count(DISTINCT user_key)::BIGINT AS unique_users,
             count(DISTINCT track_key)::BIGINT AS unique_tracks, avg(play_duration_ms) AS avg_duration
      FROM fact WHERE event_timestamp {_HOUR}) r
CROSS JOIN (SELECT count(*)::BIGINT AS total_plays, count(DISTINCT user_key)::BIGINT AS active_users,
                   count(DISTINCT artist_key)::BIGINT AS active_artists
            FROM fact WHERE date_key = CAST({AS_OF} AS DATE)) t
LEFT JOIN anomaly a ON TRUE"""
