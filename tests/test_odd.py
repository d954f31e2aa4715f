"""Jobs on the odd tables (nulls, repeated rows, repeated keys): they run, and laws hold."""

import pytest
from pyspark.sql import functions as F

from playlake.operators import staging
from playlake.plans import jobs
from playlake.plans.star import Star
from tests.frames import diff_rows, duckdb_rows, spark_rows
from playlake.operators import analytics_sql, star_sql, songs_sql, serving_sql

ODD_CHECKED = {
    "stage_plays": star_sql.STAGE_PLAYS,
    "dim_users": star_sql.DIM_USERS,
    "fct_daily_plays": star_sql.FCT_DAILY_PLAYS,
    "dim_artist_stats": star_sql.DIM_ARTIST_STATS,
    "top_songs": songs_sql.TOP_SONGS,
    "serving_user_metrics": serving_sql.SERVING_USER_METRICS,
    "reconcile_serving_plays": serving_sql.RECONCILE_SERVING_PLAYS,
    "similar_tracks": analytics_sql.SIMILAR_TRACKS,
    "monthly_royalty_shares": analytics_sql.MONTHLY_ROYALTY_SHARES,
}


@pytest.mark.parametrize("name", sorted(ODD_CHECKED))
def test_odd_tables_match_sql(spark, odd_dir, name):
    cols, rows = spark_rows(getattr(jobs, name)(spark, odd_dir))
    sql_cols, sql_rows = duckdb_rows(ODD_CHECKED[name], odd_dir)
    assert cols == sql_cols
    assert diff_rows(rows, sql_rows) == ""


def test_odd_laws(spark, odd_dir):
    s = Star.from_folder(spark, odd_dir)
    staged, plays = s.staged.count(), s.plays.count()
    assert staging.staging_rejects(s.plays).agg(F.sum("rows")).first()[0] + staged == plays
    assert s.staged.select("event_id").distinct().count() == staged
    assert s.daily.agg(F.sum("total_plays")).first()[0] == s.fact.count()
    assert s.users.count() == s.users.select("user_id").distinct().count()
