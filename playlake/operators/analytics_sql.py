"""Independent DuckDB statements of the reports in ``analytics`` and ``sequences``."""

from __future__ import annotations

from playlake.operators.star_sql import STAR, iso_wall_clock_sql, pct_sql

_EVENT_COLS = (
    'event_id, event_type, user_id, user_region, user_premium, track_id, track_name, artist_id, '
    'artist_name, genre, duration_ms, play_duration_ms, device_type, "timestamp", event_timestamp, '
    "explicit, audio_features, completed"
)

DUPLICATE_EVENT_REPORT = f"""
SELECT event_id, count(*)::BIGINT AS copies, count(DISTINCT filename)::BIGINT AS files,
       (count(*) - count(DISTINCT ({_EVENT_COLS}, filename, loaded_at, file_date)))::BIGINT AS exact_copies,
       count(DISTINCT ({_EVENT_COLS}))::BIGINT AS payload_variants,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM plays WHERE event_id IS NOT NULL AND event_id <> ''
GROUP BY event_id HAVING count(*) > 1"""

DAILY_TOP_TRACKS = f"""WITH {STAR}
SELECT date_key, CAST(rn AS INTEGER) AS rank, track_key, track_name, plays FROM (
  SELECT p.*, t.track_name,
         row_number() OVER (PARTITION BY date_key ORDER BY plays DESC, track_key) AS rn
  FROM (SELECT date_key, track_key, count(*)::BIGINT AS plays FROM fact GROUP BY ALL) p
  LEFT JOIN tracks t USING (track_key))
WHERE rn <= 10"""

REGIONAL_TRENDS = f"""WITH {STAR},
per AS (
  SELECT date_key, region_name, count(*)::BIGINT AS plays, count(DISTINCT user_key)::BIGINT AS listeners
  FROM fact JOIN regions USING (region_key) GROUP BY ALL
)
SELECT *, {pct_sql('plays', 'sum(plays) OVER (PARTITION BY date_key)')} AS share_pct FROM per"""

GENRE_DAILY_MIX = f"""WITH {STAR},
per AS (
  SELECT date_key, genre_category, count(*)::BIGINT AS plays
  FROM fact JOIN artists USING (artist_key) GROUP BY ALL
)
SELECT *, {pct_sql('plays', 'sum(plays) OVER (PARTITION BY date_key)')} AS share_pct FROM per"""

LATE_ARRIVAL_PROFILE = f"""
SELECT file_date, bucket, count(*)::BIGINT AS rows,
       CAST(floor(max(d) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM (
  SELECT file_date, d,
         CASE WHEN d IS NULL THEN 'no_time' WHEN d < 0 THEN 'early' WHEN d <= 300000000 THEN '0-5m'
              WHEN d <= 3600000000 THEN '5m-1h' WHEN d <= 86400000000 THEN '1h-24h' ELSE '>24h' END AS bucket
  FROM (SELECT file_date,
               epoch_us(loaded_at) - epoch_us({iso_wall_clock_sql('coalesce(event_timestamp, "timestamp")')}) AS d
        FROM plays))
GROUP BY file_date, bucket"""

USER_RETENTION_COHORTS = f"""WITH {STAR},
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_timestamp) AS DATE) AS week FROM staged),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY 1),
sizes AS (SELECT cohort_week, count(*)::BIGINT AS cohort_size FROM cohorts GROUP BY 1),
grid AS (
  SELECT cohort_week, cohort_size,
         CAST(unnest(range(0, date_diff('day', cohort_week, (SELECT max(week) FROM active)) // 7 + 1)) AS INTEGER)
           AS week_offset
  FROM sizes
),
counts AS (
  SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, a.week) // 7 AS INTEGER) AS week_offset,
         count(*)::BIGINT AS active_users
  FROM active a JOIN cohorts c USING (user_id) GROUP BY ALL
)
SELECT g.cohort_week, g.week_offset, g.cohort_size, coalesce(c.active_users, 0)::BIGINT AS active_users,
       {pct_sql('coalesce(c.active_users, 0)', 'g.cohort_size')} AS retention_pct
FROM grid g LEFT JOIN counts c USING (cohort_week, week_offset)"""


def _history(entity: str, attrs: list[str]) -> str:
    a = ", ".join(attrs)
    changed = " OR ".join(f"{x} IS DISTINCT FROM prev_{x}" for x in attrs)
    lags = ", ".join(
        f"lag({x}) OVER (PARTITION BY {entity} ORDER BY event_timestamp, event_id) AS prev_{x}" for x in attrs
    )
    return f"""WITH {STAR},
marked AS (
  SELECT *, CASE WHEN rn = 1 OR {changed} THEN 1 ELSE 0 END AS is_start FROM (
    SELECT {entity}, event_timestamp, event_id, {a}, {lags},
           row_number() OVER (PARTITION BY {entity} ORDER BY event_timestamp, event_id) AS rn
    FROM staged)
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY {entity} ORDER BY event_timestamp, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM marked
),
versions AS (
  SELECT {entity}, version, min(event_timestamp) AS valid_from,
         {", ".join(f"arg_min({x}, rn) AS {x}" for x in attrs)}, count(*)::BIGINT AS plays
  FROM numbered GROUP BY {entity}, version
)
SELECT {entity}, valid_from, lead(valid_from) OVER (PARTITION BY {entity} ORDER BY version) AS valid_to,
       {a}, plays, lead(valid_from) OVER (PARTITION BY {entity} ORDER BY version) IS NULL AS is_current
FROM versions"""


TRACK_HISTORY_SNAPSHOT = _history("track_id", ["track_name", "artist_id", "duration_ms", "explicit"])
USER_HISTORY_SCD2 = _history("user_id", ["user_region", "user_premium"])

PREMIUM_UPGRADES_DAILY = f"""WITH history AS ({USER_HISTORY_SCD2.replace("WITH ", "WITH ", 1)})
SELECT CAST(valid_from AS DATE) AS date, CASE WHEN user_premium THEN 'upgrade' ELSE 'downgrade' END AS direction,
       count(DISTINCT user_id)::BIGINT AS listeners
FROM (SELECT *, lag(user_premium) OVER (PARTITION BY user_id ORDER BY valid_from) AS prev FROM history)
WHERE prev IS NOT NULL AND user_premium IS NOT NULL AND prev <> user_premium
GROUP BY ALL"""

LISTENING_SESSIONS = f"""WITH {STAR},
marked AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR event_timestamp > prev_ts + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
  FROM (SELECT user_id, event_timestamp, event_id, play_duration_ms, track_id,
               lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS prev_ts
        FROM staged)
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM marked
)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*)::BIGINT AS plays, coalesce(sum(play_duration_ms), 0)::BIGINT AS listened_ms,
       count(DISTINCT track_id)::BIGINT AS distinct_tracks
FROM numbered GROUP BY user_id, session"""


SIMILAR_TRACKS = """
WITH heard AS (SELECT DISTINCT user_id, track_id FROM listening_history),
audience AS (SELECT track_id, count(*) AS n FROM heard GROUP BY track_id),
shared AS (
  SELECT a.track_id, b.track_id AS similar_track_id, count(*) AS shared_listeners
  FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.track_id <> b.track_id
  GROUP BY ALL HAVING count(*) >= 3
),
scored AS (
  SELECT s.*, x.n + y.n - shared_listeners AS either
  FROM shared s JOIN audience x ON x.track_id = s.track_id JOIN audience y ON y.track_id = s.similar_track_id
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY track_id
    ORDER BY (shared_listeners::HUGEINT * 1000000000000000000) // either DESC, similar_track_id
  )::INTEGER AS rank FROM scored
)
SELECT track_id, rank, similar_track_id, shared_listeners, shared_listeners / either AS similarity
FROM ranked WHERE rank <= 10"""

MONTHLY_ROYALTY_SHARES = f"""WITH {STAR},
earning AS (
  SELECT date_trunc('month', date_key)::DATE AS month, user_key, artist_key FROM fact
  WHERE artist_key IS NOT NULL AND play_completion_type IS DISTINCT FROM 'Skip'
),
weighed AS (
  SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY month, user_key) AS weight,
         count(*) OVER (PARTITION BY month) AS month_plays FROM earning
),
months AS (SELECT month, count(DISTINCT user_key) AS month_listeners FROM earning GROUP BY month)
SELECT month, artist_key, count(*)::BIGINT AS plays, count(DISTINCT user_key)::BIGINT AS listeners,
       count(*) / any_value(month_plays) AS pro_rata_share,
       sum(weight) / any_value(month_listeners) AS user_centric_share
FROM weighed JOIN months USING (month) GROUP BY month, artist_key"""
