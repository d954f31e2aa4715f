"""Independent DuckDB statements of the flat interaction path (see ``songs``)."""

from __future__ import annotations

from playlake.functions.timeparse import ISO_8601_PATTERN
from playlake.operators.star_sql import STAGED_CTE, iso_wall_clock_sql, pct_sql


def iso_instant_sql(text: str) -> str:
    """DuckDB expression: the UTC instant an ISO 8601 text names (no offset means UTC)."""
    p = ISO_8601_PATTERN.replace("'", "''")
    zone = f"regexp_extract({text}, '{p}', 8)"
    minutes = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)"
    )
    wall = iso_wall_clock_sql(text)
    return f"CAST(({wall}) - {minutes} * INTERVAL 1 MINUTE AS TIMESTAMPTZ)"


FLAT_CTE = """
flat AS (
  SELECT event_id, user_id, song_id, artist_name, coalesce(song_name, song_title) AS song_name,
         event_type, device_type, country, "timestamp"
  FROM interactions
)"""

EVENTS_CTE = f"""{FLAT_CTE},
events AS (
  SELECT event_id, user_id, song_id, artist_name, song_name, event_type, device_type, country,
         {iso_instant_sql('"timestamp"')} AS event_ts
  FROM flat
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND song_id IS NOT NULL
    AND {iso_wall_clock_sql('"timestamp"')} IS NOT NULL
)"""

LOAD_FLAT_EVENTS = f"WITH {FLAT_CTE} SELECT * FROM flat"

SONG_EVENTS = f"WITH {EVENTS_CTE} SELECT * FROM events"

TOP_SONGS = f"""WITH {EVENTS_CTE}
SELECT song_id, song_name, artist_name,
       count(*) FILTER (WHERE event_type = 'play')::BIGINT AS total_plays,
       count(*) FILTER (WHERE event_type = 'skip')::BIGINT AS total_skips
FROM events GROUP BY ALL
ORDER BY total_plays DESC, song_id NULLS FIRST, song_name NULLS FIRST, artist_name NULLS FIRST"""

FLAT_SONG_CHART = TOP_SONGS

USER_ENGAGEMENT = f"""WITH {EVENTS_CTE}
SELECT user_id, device_type, country, date_trunc('day', event_ts) AS day,
       count(*) FILTER (WHERE event_type = 'play')::BIGINT AS plays,
       count(*) FILTER (WHERE event_type = 'skip')::BIGINT AS skips,
       count(*) FILTER (WHERE event_type = 'add_to_playlist')::BIGINT AS playlist_adds
FROM events GROUP BY ALL
ORDER BY plays DESC, user_id NULLS FIRST, device_type NULLS FIRST, country NULLS FIRST, day"""

SONG_CATALOG = """
SELECT artist_name, title,
       lower(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-' ||
             printf('%x', (('0x' || substr(h, 17, 1))::INTEGER & 3) | 8) || substr(h, 18, 3) || '-' ||
             substr(h, 21, 12)) AS song_id
FROM (
  SELECT artist_name, title,
         sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(artist_name || '::' || title)) AS h
  FROM (SELECT DISTINCT artist_name, coalesce(song_name, song_title) AS title FROM interactions)
  WHERE artist_name IS NOT NULL AND title IS NOT NULL
)"""

SONG_INTERACTION_MIX = f"""WITH {EVENTS_CTE},
counts AS (
  SELECT song_id,
         count(*) FILTER (WHERE event_type = 'play')::BIGINT AS plays,
         count(*) FILTER (WHERE event_type = 'pause')::BIGINT AS pauses,
         count(*) FILTER (WHERE event_type = 'skip')::BIGINT AS skips,
         count(*) FILTER (WHERE event_type = 'save')::BIGINT AS saves,
         count(*) FILTER (WHERE event_type = 'share')::BIGINT AS shares,
         count(*) FILTER (WHERE event_type = 'add_to_playlist')::BIGINT AS playlist_adds,
         count(*) FILTER (WHERE event_type = 'complete')::BIGINT AS completes,
         count(DISTINCT user_id)::BIGINT AS listeners
  FROM events GROUP BY song_id
)
SELECT *, {pct_sql('saves', 'plays')} AS save_rate_pct,
       {pct_sql('skips', 'plays + skips')} AS skip_rate_pct
FROM counts"""



def _compared(name: str) -> str:
    return f"nfc_normalize(lower(trim({name}, ' ')))"


SONG_MASTER = f"""
WITH {STAGED_CTE}, {EVENTS_CTE},
found AS (
  SELECT 1 AS source, artist_name AS a, track_name AS t, NULL::INTEGER AS popularity, NULL AS event_type FROM staged
  UNION ALL SELECT 2, artist_name, song_name, NULL, event_type FROM events
  UNION ALL SELECT 3, artist_name, track_name, NULL, NULL FROM play_records
  UNION ALL SELECT 4, artist, track, popularity, NULL FROM track_catalog
)
SELECT {_compared('a')} AS artist, {_compared('t')} AS title,
       count(*) FILTER (source = 1)::BIGINT AS plays,
       count(*) FILTER (source = 2 AND event_type = 'play')::BIGINT AS streams,
       count(*) FILTER (source = 3)::BIGINT AS serving_plays,
       max(popularity) FILTER (source = 4) AS popularity, count(DISTINCT source)::INTEGER AS sources
FROM found WHERE {_compared('a')} <> '' AND {_compared('t')} <> ''
GROUP BY 1, 2"""
