"""Independent DuckDB statements of the serving tables."""

from __future__ import annotations

from playlake.operators.star_sql import AS_OF, RUN_AT, STAR


def round_div_sql(n: str, d: str, scale: int = 2) -> str:
    unit = 10**scale
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
        f"CAST(sign(({n})::BIGINT) * sign(({d})::BIGINT) * "
        f"((abs(({n})::BIGINT) * {2 * unit} + abs(({d})::BIGINT)) // (2 * abs(({d})::BIGINT))) AS DECIMAL(18,0))"
        f" / {unit} END)"
    )


SERVING_PLAYS_CTE = f"""
serving AS (
  SELECT r.id, r.user_id, r.track_id, r.track_name, r.artist_name, r.album_name, r.played_at,
         CAST({round_div_sql('r.duration_ms', '60000')} AS DECIMAL(5,2)) AS duration_minutes,
         r.popularity, r.device_type, u.user_premium AS is_premium,
         CAST(hour(r.played_at) AS INTEGER) AS hour_of_day,
         CAST(dayofweek(r.played_at) + 1 AS INTEGER) AS day_of_week, r.created_at
  FROM play_records r LEFT JOIN users u USING (user_id)
)"""

SERVING_PLAYS = f"WITH {STAR},{SERVING_PLAYS_CTE} SELECT * FROM serving"


def _favorite(col: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT user_id, {col} AS {name} FROM (
    SELECT user_id, {col}, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, {col}) AS rn
    FROM (SELECT user_id, {col}, count(*) AS n FROM serving
          WHERE user_id IS NOT NULL AND {col} IS NOT NULL GROUP BY user_id, {col})) WHERE rn = 1
)"""


SERVING_USER_METRICS = f"""WITH {STAR},{SERVING_PLAYS_CTE},{_favorite('artist_name', 'favorite_artist')},
{_favorite('track_name', 'favorite_track')}
SELECT s.user_id, count(*)::BIGINT AS total_plays,
       CAST(coalesce(sum(duration_minutes), 0) AS DECIMAL(12,2)) AS total_minutes_played,
       any_value(a.favorite_artist) AS favorite_artist, any_value(t.favorite_track) AS favorite_track,
       CAST({round_div_sql('count(*)', 'count(DISTINCT CAST(played_at AS DATE))')} AS DECIMAL(10,2))
         AS avg_daily_plays,
       max(played_at) AS last_played, {RUN_AT} AS created_at, {RUN_AT} AS updated_at
FROM serving s LEFT JOIN favorite_artist a USING (user_id) LEFT JOIN favorite_track t USING (user_id)
WHERE s.user_id IS NOT NULL
GROUP BY s.user_id"""

SERVING_ARTIST_METRICS = f"""
SELECT artist_name, count(*)::BIGINT AS total_plays, count(DISTINCT user_id)::BIGINT AS total_listeners,
       CAST({round_div_sql('sum(popularity)', 'count(popularity)')} AS DECIMAL(5,2)) AS avg_popularity,
       max(popularity) AS peak_popularity, {RUN_AT} AS created_at, {RUN_AT} AS updated_at
FROM play_records WHERE artist_name IS NOT NULL GROUP BY artist_name"""

SERVING_INSERT_NEW_PLAYS = f"""WITH {STAR}
SELECT * FROM play_records
UNION ALL
SELECT event_id AS id, user_id, track_id, track_name, artist_name, NULL AS album_name,
       event_timestamp AS played_at, CAST(duration_ms AS INTEGER) AS duration_ms, NULL AS popularity,
       device_type, NULL AS context_type, CAST({AS_OF} AS TIMESTAMP) AS created_at
FROM staged WHERE event_id NOT IN (SELECT id FROM play_records)"""

CATALOG_CLEAN_EXPORT = """
SELECT track, artist, coalesce(popularity, 0) AS popularity, coalesce(release_date, '1970-01-01') AS release_date
FROM (SELECT DISTINCT * FROM track_catalog)"""

RECONCILE_SERVING_PLAYS = f"""WITH {STAR},
sides AS (
  SELECT CASE WHEN s.event_id IS NOT NULL THEN s.event_timestamp ELSE r.played_at END::DATE AS play_date,
         s.event_id IS NOT NULL AS in_lake, r.id IS NOT NULL AS in_serving,
         s.user_id IS NOT DISTINCT FROM r.user_id AND s.track_id IS NOT DISTINCT FROM r.track_id
           AND s.duration_ms IS NOT DISTINCT FROM r.duration_ms
           AND s.event_timestamp IS NOT DISTINCT FROM r.played_at AS same
  FROM staged s FULL JOIN play_records r ON r.id = s.event_id
)
SELECT play_date, count(*) FILTER (in_lake AND in_serving AND same) AS matched,
       count(*) FILTER (in_lake AND in_serving AND NOT same) AS different,
       count(*) FILTER (NOT in_serving) AS only_in_lake, count(*) FILTER (NOT in_lake) AS only_in_serving
FROM sides GROUP BY play_date"""
