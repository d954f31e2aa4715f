"""Independent DuckDB statements of the incremental loads and the refresh audit row."""

from __future__ import annotations

from playlake.operators.quality_sql import CHECK_NOT_NULL, CHECK_RELATIONSHIP, CHECK_UNIQUE
from playlake.operators.star_sql import AS_OF, FACT_CTE, STAGED_CTE, STAR

CUT = "TIMESTAMP '2024-03-15 00:00:00'"

# Staged plays and fact over the rows landed before the cut, as separately named relations.
_BEFORE = (
    STAGED_CTE.replace("FROM plays", f"FROM (SELECT * FROM plays WHERE loaded_at < {CUT})")
    .replace("typed AS", "typed_before AS")
    .replace("FROM typed\n", "FROM typed_before\n")
    .replace("staged AS", "staged_before AS")
)
_FACT_BEFORE = FACT_CTE.replace("fact AS", "fact_before AS").replace("FROM staged", "FROM staged_before")

PLAYS_AFTER_HIGH_WATER = f"""WITH {STAGED_CTE},{_BEFORE}
SELECT event_id, event_timestamp FROM staged
WHERE (SELECT max(event_timestamp) FROM staged_before) IS NULL
   OR event_timestamp > (SELECT max(event_timestamp) FROM staged_before)"""

UPSERT_PLAYS = f"""WITH {STAR},{_BEFORE},{_FACT_BEFORE},
mark AS (SELECT max(event_timestamp) AS m FROM fact_before),
incoming AS (
  SELECT * FROM fact WHERE (SELECT m FROM mark) IS NULL
     OR event_timestamp >= (SELECT m FROM mark) - INTERVAL 10 MINUTE
)
SELECT play_key, event_id, event_timestamp, date_key, play_duration_ms, play_completion_type FROM incoming
UNION ALL
SELECT play_key, event_id, event_timestamp, date_key, play_duration_ms, play_completion_type FROM fact_before
WHERE play_key NOT IN (SELECT play_key FROM incoming)"""

REFRESH_LAKE_TO_GOLD = f"""WITH {STAR}
SELECT strftime({AS_OF}, '%Y%m%d') AS run_id, 'playlake_refresh' AS dag_name,
       CAST({AS_OF} AS TIMESTAMPTZ) AS execution_date,
       (SELECT count(*) FROM plays WHERE file_date = CAST({AS_OF} AS DATE))::BIGINT AS bronze_count,
       (SELECT count(*) FROM fact WHERE date_key = CAST({AS_OF} AS DATE))::BIGINT AS silver_count,
       (SELECT count(DISTINCT date_key) FROM fact WHERE date_key = CAST({AS_OF} AS DATE))::BIGINT AS gold_count,
       (SELECT bool_and(passed) FROM ({CHECK_NOT_NULL}))
         AND (SELECT bool_and(passed) FROM ({CHECK_UNIQUE}))
         AND (SELECT count(*) = 0 FROM ({CHECK_RELATIONSHIP})) AS success"""
