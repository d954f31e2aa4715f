"""Physical plans: no Python UDFs, no Cartesian products, pruned scans, pushed-down filters."""

import pytest

from playlake.plans import jobs

PLAN_JOBS = [
    "stage_plays", "fact_plays", "fct_daily_plays", "dim_artist_stats", "dim_track_stats",
    "dim_user_behavior", "artist_performance", "kpi_dashboard", "top_songs", "user_engagement",
    "daily_top_tracks", "duplicate_event_report", "listening_sessions", "track_history_snapshot",
    "hourly_quality_monitor", "serving_user_metrics", "decode_messages", "song_catalog",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_udf_or_cartesian_product(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plan has {forbidden}"


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.device_distribution(spark, small_dir))
    assert "ReadSchema: struct<device_type:string>" in plan
    assert "PushedFilters: [IsNotNull(device_type)]" in plan
