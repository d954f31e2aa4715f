"""Independent SQL statements of the staging, star-schema, gold and mart models.

Written for DuckDB over views named after the landed tables, each statement restates one model
from its definition (window functions where the Spark jobs use grouped ``max_by``, integer
arithmetic for percentages). Tests run them next to the Spark jobs and compare the results.
The logical run time is the latest load, as in the jobs.
"""

from __future__ import annotations

from playlake.functions.timeparse import ISO_8601_PATTERN


def iso_wall_clock_sql(text: str) -> str:
    """DuckDB expression: the wall clock an ISO 8601 text names, NULL when it is not one."""
    p = ISO_8601_PATTERN.replace("'", "''")

    def g(i: int) -> str:
        return f"regexp_extract({text}, '{p}', {i})"

    def num(i: int) -> str:
        return f"coalesce(try_cast(nullif({g(i)}, '') AS INTEGER), 0)"

    zone = g(8)
    zone_ok = (
        f"({zone} IN ('', 'Z') OR (try_cast(substr({zone}, 2, 2) AS INTEGER) < 24 "
        f"AND try_cast(substr({zone}, 5, 2) AS INTEGER) < 60))"
    )
    text_ts = (
        f"{g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || "
        f"coalesce(nullif({g(4)}, ''), '00') || ':' || coalesce(nullif({g(5)}, ''), '00') || ':' || "
        f"coalesce(nullif({g(6)}, ''), '00') || '.' || coalesce(nullif({g(7)}, ''), '0')"
    )
    return (
        f"(CASE WHEN regexp_full_match({text}, '{p}') AND {num(4)} < 24 AND {num(5)} < 60 "
        f"AND {num(6)} < 60 AND {zone_ok} THEN try_cast({text_ts} AS TIMESTAMP) END)"
    )


def pct_sql(n: str, d: str) -> str:
    """DuckDB expression for the exact half-away-from-zero percentage with two decimals."""
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
        f"CAST(CAST(sign(({n})::BIGINT) * sign(({d})::BIGINT) * "
        f"((abs(({n})::BIGINT) * 20000 + abs(({d})::BIGINT)) // (2 * abs(({d})::BIGINT))) "
        f"AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END)"
    )


AS_OF = "(SELECT max(loaded_at) FROM plays)"

# Final tie-break among copies: the whole staged row, greatest first, NULL lowest.
_CONTENT_DESC = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "event_id", "user_id", "lower(user_region)", "user_premium", "track_id", "trim(track_name, ' ')",
        "artist_id", "trim(artist_name, ' ')", "lower(genre)", "duration_ms", "play_duration_ms",
        "device_type", "event_timestamp", "explicit", "danceability", "energy", "valence", "completed",
        "filename", "loaded_at", "file_date",
    ]
)
RUN_AT = f"CAST({AS_OF} AS TIMESTAMPTZ)"

TYPED_CTE = f"""
typed AS (
  SELECT event_id, event_type, user_id, user_region, user_premium, track_id, track_name,
         artist_id, artist_name, genre, duration_ms, play_duration_ms, device_type,
         {iso_wall_clock_sql('coalesce(event_timestamp, "timestamp")')} AS event_timestamp,
         explicit, audio_features.danceability AS danceability, audio_features.energy AS energy,
         audio_features.valence AS valence, completed, filename, loaded_at, file_date
  FROM plays
)"""

STAGED_CTE = f"""{TYPED_CTE},
staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT event_id, user_id, lower(user_region) AS user_region, user_premium, track_id,
           trim(track_name, ' ') AS track_name, artist_id, trim(artist_name, ' ') AS artist_name,
           lower(genre) AS genre, duration_ms, play_duration_ms, device_type, event_timestamp,
           explicit, danceability, energy, valence, completed, filename, loaded_at, file_date,
           row_number() OVER (PARTITION BY event_id
                              ORDER BY loaded_at DESC, event_timestamp DESC, filename DESC,
                                       {_CONTENT_DESC}) AS rn
    FROM typed
    WHERE event_type = 'track_play' AND event_timestamp IS NOT NULL AND track_id IS NOT NULL
      AND user_id IS NOT NULL AND user_id <> '' AND event_id IS NOT NULL AND event_id <> ''
  ) WHERE rn = 1
)"""

EXTRACT_PLAYS = f"""WITH {TYPED_CTE}
SELECT * EXCLUDE (event_type) FROM typed WHERE event_type = 'track_play'"""

STAGE_PLAYS = f"""WITH {STAGED_CTE}
SELECT * FROM staged"""

STAGING_REJECTS = f"""WITH {TYPED_CTE},
reasons AS (
  SELECT event_id, loaded_at, event_timestamp, filename,
    CASE WHEN event_type IS DISTINCT FROM 'track_play' THEN 'not_track_play'
         WHEN event_timestamp IS NULL THEN 'missing_time'
         WHEN user_id IS NULL OR user_id = '' THEN 'missing_user'
         WHEN track_id IS NULL THEN 'missing_track'
         WHEN event_id IS NULL OR event_id = '' THEN 'missing_event_id' END AS reason
  FROM typed
),
ranked AS (
  SELECT reason, row_number() OVER (PARTITION BY CASE WHEN reason IS NULL THEN event_id END,
                                                   reason IS NULL
                                     ORDER BY loaded_at DESC, event_timestamp DESC, filename DESC) AS rn
  FROM reasons
)
SELECT coalesce(reason, 'superseded') AS reason, count(*)::BIGINT AS rows
FROM ranked WHERE reason IS NOT NULL OR rn > 1
GROUP BY 1"""

GENRE_CASE = """CASE WHEN g IN ('sertanejo', 'forró', 'piseiro') THEN 'Sertanejo'
     WHEN g IN ('funk', 'funk carioca') THEN 'Funk'
     WHEN g IN ('samba', 'pagode') THEN 'Samba'
     WHEN g IN ('mpb', 'bossa nova') THEN 'MPB'
     WHEN g IN ('rock', 'rock nacional') THEN 'Rock'
     WHEN g IN ('pop', 'pop nacional') THEN 'Pop'
     WHEN g IN ('eletrônica', 'house', 'techno') THEN 'Eletrônica'
     WHEN g IN ('rap', 'hip hop') THEN 'Rap/Hip Hop'
     ELSE 'Outros' END"""

ARTISTS_CTE = f"""
artists AS (
  SELECT md5(artist_id) AS artist_key, artist_id, artist_name, genre,
         {GENRE_CASE.replace('g IN', 'genre IN')} AS genre_category,
         CAST(length(artist_name) AS INTEGER) AS name_length,
         {RUN_AT} AS created_at, {RUN_AT} AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY artist_id
                                     ORDER BY event_timestamp DESC, event_id DESC) AS rn
        FROM staged WHERE artist_id IS NOT NULL)
  WHERE rn = 1
)"""

DEVICES_CTE = f"""
devices AS (
  SELECT md5(device_type) AS device_key, device_type,
         CASE WHEN device_type IN ('mobile', 'tablet') THEN 'Mobile'
              WHEN device_type = 'desktop' THEN 'Desktop'
              WHEN device_type = 'smart_speaker' THEN 'Smart Speaker'
              WHEN device_type = 'car_system' THEN 'Car System' ELSE 'Other' END AS device_category,
         CASE WHEN device_type IN ('mobile', 'tablet') THEN 'Portable' ELSE 'Fixed' END AS device_mobility,
         {RUN_AT} AS created_at
  FROM (SELECT DISTINCT device_type FROM staged WHERE device_type IS NOT NULL)
)"""

REGIONS_CTE = f"""
regions AS (
  SELECT md5(region_code) AS region_key, region_code,
         CASE region_code WHEN 'southeast' THEN 'Sudeste' WHEN 'south' THEN 'Sul'
              WHEN 'northeast' THEN 'Nordeste' WHEN 'north' THEN 'Norte'
              WHEN 'midwest' THEN 'Centro-Oeste' ELSE 'Desconhecida' END AS region_name,
         CASE region_code WHEN 'southeast' THEN 'SP,RJ,MG,ES' WHEN 'south' THEN 'PR,SC,RS'
              WHEN 'northeast' THEN 'BA,PE,CE,MA' WHEN 'north' THEN 'AM,PA,RO,AC'
              WHEN 'midwest' THEN 'DF,GO,MT,MS' ELSE 'Outros' END AS states,
         {RUN_AT} AS created_at
  FROM (SELECT DISTINCT user_region AS region_code FROM staged WHERE user_region IS NOT NULL)
)"""

TRACKS_CTE = f"""
tracks AS (
  SELECT md5(track_id) AS track_key, track_id, track_name, artist_id, duration_ms, explicit,
         danceability, energy, valence,
         CASE WHEN duration_ms < 180000 THEN 'Curta (<3min)'
              WHEN duration_ms BETWEEN 180000 AND 300000 THEN 'Média (3-5min)'
              ELSE 'Longa (>5min)' END AS duration_category,
         CASE WHEN danceability > 0.7 THEN 'Alta Dançabilidade'
              WHEN danceability > 0.4 THEN 'Média Dançabilidade'
              ELSE 'Baixa Dançabilidade' END AS danceability_category,
         CASE WHEN energy > 0.7 THEN 'Alta Energia' WHEN energy > 0.4 THEN 'Média Energia'
              ELSE 'Baixa Energia' END AS energy_category,
         {RUN_AT} AS created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY track_id
                                     ORDER BY event_timestamp DESC, event_id DESC) AS rn
        FROM staged)
  WHERE rn = 1
)"""

USERS_CTE = f"""
device_counts AS (
  SELECT user_id, device_type, count(*) AS n FROM staged GROUP BY ALL
),
preferred AS (
  SELECT user_id, device_type AS preferred_device FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY n DESC, device_type ASC NULLS LAST) AS rn
    FROM device_counts) WHERE rn = 1
),
latest_user AS (
  SELECT user_id, user_region, user_premium FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY event_timestamp DESC, event_id DESC) AS rn
    FROM staged) WHERE rn = 1
),
users AS (
  SELECT md5(s.user_id) AS user_key, s.user_id, l.user_region, l.user_premium, p.preferred_device,
         s.first_play_date, s.last_play_date, s.total_plays,
         CAST(date_diff('day', CAST(s.first_play_date AS DATE), CAST({AS_OF} AS DATE)) AS INTEGER)
           AS days_since_first_play,
         CASE WHEN s.total_plays > 1000 THEN 'Power User' WHEN s.total_plays > 100 THEN 'Active User'
              ELSE 'Casual User' END AS user_segment,
         {RUN_AT} AS created_at, {RUN_AT} AS updated_at
  FROM (SELECT user_id, min(event_timestamp) AS first_play_date, max(event_timestamp) AS last_play_date,
               count(*)::BIGINT AS total_plays
        FROM staged GROUP BY user_id) s
  JOIN latest_user l USING (user_id)
  LEFT JOIN preferred p USING (user_id)
)"""

FACT_CTE = f"""
fact AS (
  SELECT md5(event_id) AS play_key, md5(user_id) AS user_key, md5(track_id) AS track_key,
         md5(artist_id) AS artist_key, md5(device_type) AS device_key, md5(user_region) AS region_key,
         CAST(event_timestamp AS DATE) AS date_key, event_id, event_timestamp, duration_ms,
         play_duration_ms, completed, danceability, energy, valence, explicit, user_premium,
         CASE WHEN play_duration_ms >= duration_ms * 0.9 THEN 1 ELSE 0 END AS is_completed_play,
         CASE WHEN play_duration_ms < 30000 THEN 'Skip'
              WHEN play_duration_ms < duration_ms * 0.5 THEN 'Partial' ELSE 'Full' END
           AS play_completion_type,
         CASE WHEN duration_ms IS NULL OR duration_ms = 0 OR play_duration_ms IS NULL THEN NULL
              ELSE play_duration_ms::DOUBLE / duration_ms::DOUBLE END AS completion_ratio,
         CAST(hour(event_timestamp) AS INTEGER) AS hour_of_day,
         CASE WHEN hour(event_timestamp) BETWEEN 6 AND 11 THEN 'Morning'
              WHEN hour(event_timestamp) BETWEEN 12 AND 17 THEN 'Afternoon'
              WHEN hour(event_timestamp) BETWEEN 18 AND 23 THEN 'Evening' ELSE 'Night' END AS time_of_day,
         {RUN_AT} AS created_at
  FROM staged
)"""

CALENDAR_CTE = f"""
calendar AS (
  SELECT d AS time_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
         CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
         CAST(day(date_trunc('month', d) - INTERVAL 1 DAY) AS INTEGER) AS days_in_previous_month,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
         CASE WHEN month(d) IN (12, 1, 2) THEN 'Summer' WHEN month(d) IN (3, 4, 5) THEN 'Autumn'
              WHEN month(d) IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END AS season,
         {RUN_AT} AS created_at
  FROM (SELECT CAST(unnest(generate_series(min(CAST(event_timestamp AS DATE)),
                                           max(CAST(event_timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS d
        FROM staged)
)"""


def _m6(col: str) -> str:
    # Exact decimal sum, then round half up through a decimal.
    return (
        f"CAST(round(CAST(sum(CAST({col} AS DECIMAL(24,12))) / count({col}) AS DECIMAL(38,12)), 6) "
        f"AS DOUBLE)"
    )


DAILY_CTE = f"""
daily AS (
  SELECT date_key, count(*)::BIGINT AS total_plays, count(DISTINCT user_key)::BIGINT AS unique_users,
         count(DISTINCT track_key)::BIGINT AS unique_tracks,
         count(DISTINCT artist_key)::BIGINT AS unique_artists,
         sum(is_completed_play)::BIGINT AS completed_plays,
         {_m6('completion_ratio')} AS avg_completion_ratio, {_m6('danceability')} AS avg_danceability,
         {_m6('energy')} AS avg_energy, {_m6('valence')} AS avg_valence,
         count(*) FILTER (WHERE user_premium)::BIGINT AS premium_plays,
         count(*) FILTER (WHERE explicit)::BIGINT AS explicit_plays,
         {pct_sql('sum(is_completed_play)', 'count(*)')} AS completion_rate_pct,
         {pct_sql('count(*) FILTER (WHERE user_premium)', 'count(*)')} AS premium_rate_pct,
         sum(CASE WHEN device_category = 'Mobile' THEN 1 END)::BIGINT AS mobile_plays,
         sum(CASE WHEN device_category = 'Desktop' THEN 1 END)::BIGINT AS desktop_plays,
         sum(CASE WHEN device_category = 'Smart Speaker' THEN 1 END)::BIGINT AS speaker_plays,
         sum(CASE WHEN time_of_day = 'Morning' THEN 1 END)::BIGINT AS morning_plays,
         sum(CASE WHEN time_of_day = 'Afternoon' THEN 1 END)::BIGINT AS afternoon_plays,
         sum(CASE WHEN time_of_day = 'Evening' THEN 1 END)::BIGINT AS evening_plays,
         sum(CASE WHEN time_of_day = 'Night' THEN 1 END)::BIGINT AS night_plays,
         {RUN_AT} AS created_at
  FROM fact f LEFT JOIN devices d USING (device_key)
  GROUP BY date_key
)"""

STAR = f"{STAGED_CTE},{ARTISTS_CTE},{DEVICES_CTE},{REGIONS_CTE},{TRACKS_CTE},{USERS_CTE},{FACT_CTE}"

DIM_ARTISTS = f"WITH {STAR} SELECT * FROM artists"
DIM_DEVICES = f"WITH {STAR} SELECT * FROM devices"
DIM_REGIONS = f"WITH {STAR} SELECT * FROM regions"
DIM_TRACKS = f"WITH {STAR} SELECT * FROM tracks"
DIM_USERS = f"WITH {STAR} SELECT * FROM users"
DIM_TIME = f"WITH {STAR},{CALENDAR_CTE} SELECT * FROM calendar"
FACT_PLAYS = f"WITH {STAR} SELECT * FROM fact"
FCT_DAILY_PLAYS = f"WITH {STAR},{DAILY_CTE} SELECT * FROM daily"

DAILY_DEVICE_PLAYS = f"""WITH {STAR}
SELECT date_key, device_category, count(*)::BIGINT AS plays
FROM fact JOIN devices USING (device_key) GROUP BY ALL"""

DAILY_DAYPART_PLAYS = f"""WITH {STAR}
SELECT date_key, time_of_day, count(*)::BIGINT AS plays FROM fact GROUP BY ALL"""

REGION_SHARE_CTE = f"""
region_plays AS (
  SELECT artist_key, region_name, count(*)::BIGINT AS plays
  FROM fact JOIN regions USING (region_key)
  WHERE artist_key IS NOT NULL
  GROUP BY ALL
),
region_share AS (
  SELECT artist_key, region_name, plays,
         {pct_sql('plays', 'sum(plays) OVER (PARTITION BY artist_key)')} AS region_percentage
  FROM region_plays
)"""

ARTIST_REGION_SHARE = f"WITH {STAR},{REGION_SHARE_CTE} SELECT * FROM region_share"

ARTIST_STATS_CTE = f"""{REGION_SHARE_CTE},
top_region AS (
  SELECT artist_key, region_name AS top_region, region_percentage AS top_region_percentage FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_key ORDER BY plays DESC, region_name) AS rn
    FROM region_share) WHERE rn = 1
),
artist_stats AS (
  SELECT a.artist_key, a.artist_name, a.genre, a.genre_category,
         count(*)::BIGINT AS total_plays, count(DISTINCT f.user_key)::BIGINT AS unique_listeners,
         count(DISTINCT f.track_key)::BIGINT AS total_tracks,
         {_m6('f.completion_ratio')} AS avg_completion_ratio, {_m6('f.danceability')} AS avg_danceability,
         {_m6('f.energy')} AS avg_energy, {_m6('f.valence')} AS avg_valence,
         sum(f.is_completed_play)::BIGINT AS completed_plays,
         min(f.event_timestamp) AS first_play_date, max(f.event_timestamp) AS last_play_date,
         any_value(t.top_region) AS top_region, any_value(t.top_region_percentage) AS top_region_percentage,
         {pct_sql('count(DISTINCT f.user_key)', 'count(*)')} AS engagement_ratio,
         CAST(date_diff('day', CAST(min(f.event_timestamp) AS DATE), CAST(max(f.event_timestamp) AS DATE))
              AS INTEGER) AS days_active,
         CASE WHEN count(*) > 10000 THEN 'Superstar' WHEN count(*) > 1000 THEN 'Popular'
              WHEN count(*) > 100 THEN 'Emerging' ELSE 'Niche' END AS popularity_tier,
         {RUN_AT} AS calculated_at
  FROM fact f JOIN artists a USING (artist_key) LEFT JOIN top_region t USING (artist_key)
  GROUP BY a.artist_key, a.artist_name, a.genre, a.genre_category
)"""

DIM_ARTIST_STATS = f"WITH {STAR},{ARTIST_STATS_CTE} SELECT * FROM artist_stats"

DIM_TRACK_STATS = f"""WITH {STAR},
per_track AS (
  SELECT track_key, count(*)::BIGINT AS total_plays, count(DISTINCT user_key)::BIGINT AS unique_listeners,
         {_m6('completion_ratio')} AS avg_completion_ratio, sum(is_completed_play)::BIGINT AS completed_plays,
         min(event_timestamp) AS first_play_date, max(event_timestamp) AS last_play_date,
         {_m6('danceability')} AS avg_danceability, {_m6('energy')} AS avg_energy,
         {_m6('valence')} AS avg_valence
  FROM fact GROUP BY track_key
)
SELECT p.track_key, t.track_name, a.artist_name, t.duration_ms, t.duration_category, t.explicit,
       p.total_plays, p.unique_listeners, p.avg_completion_ratio, p.completed_plays,
       p.first_play_date, p.last_play_date, p.avg_danceability, p.avg_energy, p.avg_valence,
       {pct_sql('p.completed_plays', 'p.total_plays')} AS completion_rate,
       {pct_sql('p.unique_listeners', 'p.total_plays')} AS listener_retention_rate,
       CAST(date_diff('day', CAST(p.first_play_date AS DATE), CAST(p.last_play_date AS DATE)) AS INTEGER)
         AS days_in_rotation,
       CASE WHEN p.total_plays > 5000 THEN 'Viral' WHEN p.total_plays > 1000 THEN 'Hit'
            WHEN p.total_plays > 100 THEN 'Popular' ELSE 'Regular' END AS popularity_tier,
       {RUN_AT} AS calculated_at
FROM per_track p JOIN tracks t USING (track_key) JOIN artists a ON a.artist_id = t.artist_id"""

DIM_USER_BEHAVIOR = f"""WITH {STAR},
genre_counts AS (
  SELECT f.user_key, a.genre, count(*) AS n FROM fact f JOIN artists a USING (artist_key) GROUP BY ALL
),
fav AS (
  SELECT user_key, genre AS favorite_genre FROM (
    SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY n DESC, genre ASC NULLS LAST) AS rn
    FROM genre_counts) WHERE rn = 1
),
per_user AS (
  SELECT user_key, count(*)::BIGINT AS total_plays,
         count(DISTINCT track_key)::BIGINT AS unique_tracks_played,
         count(DISTINCT artist_key)::BIGINT AS unique_artists_played,
         {_m6('completion_ratio')} AS avg_completion_ratio,
         {_m6('danceability')} AS avg_danceability_preference,
         {_m6('energy')} AS avg_energy_preference, {_m6('valence')} AS avg_valence_preference,
         min(event_timestamp) AS first_play_date, max(event_timestamp) AS last_play_date,
         count(DISTINCT device_key)::BIGINT AS devices_used,
         count(*) FILTER (WHERE time_of_day = 'Morning')::BIGINT AS morning_plays,
         count(*) FILTER (WHERE time_of_day = 'Afternoon')::BIGINT AS afternoon_plays,
         count(*) FILTER (WHERE time_of_day = 'Evening')::BIGINT AS evening_plays,
         count(*) FILTER (WHERE time_of_day = 'Night')::BIGINT AS night_plays
  FROM fact GROUP BY user_key
)
SELECT p.user_key, u.user_id, u.user_region, u.user_premium, u.preferred_device, u.user_segment,
       p.total_plays, p.unique_tracks_played, p.unique_artists_played, p.avg_completion_ratio,
       p.avg_danceability_preference, p.avg_energy_preference, p.avg_valence_preference,
       p.first_play_date, p.last_play_date, p.devices_used, p.morning_plays, p.afternoon_plays,
       p.evening_plays, p.night_plays, fav.favorite_genre,
       CAST(date_diff('day', CAST(p.first_play_date AS DATE), CAST(p.last_play_date AS DATE)) AS INTEGER)
         AS user_lifetime_days,
       {pct_sql('p.unique_tracks_played', 'p.total_plays')} AS exploration_rate,
       CASE WHEN round(p.avg_completion_ratio, 6) > 0.8 THEN 'Completer'
            WHEN round(p.avg_completion_ratio, 6) > 0.5 THEN 'Partial Listener' ELSE 'Skipper' END
         AS listening_behavior,
       CASE WHEN round(p.avg_energy_preference, 6) > 0.7 THEN 'High Energy'
            WHEN round(p.avg_energy_preference, 6) > 0.4 THEN 'Medium Energy' ELSE 'Low Energy' END
         AS energy_preference,
       {RUN_AT} AS calculated_at
FROM per_user p JOIN users u USING (user_key) LEFT JOIN fav USING (user_key)"""

ARTIST_PERFORMANCE = f"""WITH {STAR},{ARTIST_STATS_CTE}
SELECT artist_key, artist_name, genre, genre_category, total_plays, unique_listeners, total_tracks,
       engagement_ratio, popularity_tier, top_region, top_region_percentage,
       CAST(rank() OVER (ORDER BY total_plays DESC) AS INTEGER) AS rank_total_plays,
       CAST(rank() OVER (ORDER BY unique_listeners DESC) AS INTEGER) AS rank_unique_listeners,
       CAST(rank() OVER (PARTITION BY genre_category ORDER BY total_plays DESC) AS INTEGER) AS rank_in_genre,
       CASE WHEN popularity_tier = 'Superstar' AND engagement_ratio > 50 THEN 'Superstar High Engagement'
            WHEN popularity_tier = 'Superstar' THEN 'Superstar Regular'
            WHEN popularity_tier = 'Popular' AND engagement_ratio > 60 THEN 'Popular Rising'
            ELSE popularity_tier END AS artist_segment,
       {RUN_AT} AS analyzed_at
FROM artist_stats WHERE total_plays > 0"""

KPI_DASHBOARD = f"""WITH {STAR},{CALENDAR_CTE},{DAILY_CTE},
trended AS (
  SELECT *,
    avg(total_plays) OVER w7 AS avg_plays_7d, avg(unique_users) OVER w7 AS avg_users_7d,
    lag(total_plays, 7) OVER w AS lag_plays, lag(unique_users, 7) OVER w AS lag_users
  FROM daily
  WINDOW w AS (ORDER BY date_key), w7 AS (ORDER BY date_key ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT t.date_key, c.full_date, t.total_plays, t.unique_users, t.unique_tracks, t.unique_artists,
       t.completion_rate_pct, t.premium_rate_pct, t.avg_plays_7d, t.avg_users_7d,
       t.mobile_plays, t.desktop_plays, t.speaker_plays, t.morning_plays, t.afternoon_plays,
       t.evening_plays, t.night_plays,
       {pct_sql('t.total_plays - t.lag_plays', 't.lag_plays')} AS plays_growth_7d_pct,
       {pct_sql('t.unique_users - t.lag_users', 't.lag_users')} AS users_growth_7d_pct,
       {pct_sql('t.mobile_plays', 't.total_plays')} AS mobile_ratio_pct,
       {pct_sql('t.premium_plays', 't.total_plays')} AS premium_ratio_pct,
       {RUN_AT} AS calculated_at
FROM trended t JOIN calendar c ON c.time_key = t.date_key"""
