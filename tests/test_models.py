"""Approximate and model-based jobs: error bounds, fixed points and laws."""

import math

import pytest
from pyspark.sql import functions as F

from playlake.operators import analytics, clustering
from playlake.plans.star import Star


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return Star.from_folder(spark, small_dir)


def test_approx_daily_reach_within_five_percent(star):
    approx = {r.date_key: r for r in analytics.approx_daily_reach(star.fact).collect()}
    for r in star.daily.collect():
        a = approx[r.date_key]
        assert a.plays == r.total_plays
        assert abs(a.approx_users - r.unique_users) <= 0.05 * r.unique_users
        assert abs(a.approx_tracks - r.unique_tracks) <= 0.05 * r.unique_tracks


def test_approx_quantiles_within_five_percent_of_nearest_rank(star):
    got = {r.track_key: r for r in analytics.approx_play_time_quantiles(star.fact).collect()}
    values = {}
    for r in star.fact.filter(F.col("play_duration_ms").isNotNull()).select("track_key", "play_duration_ms").collect():
        values.setdefault(r.track_key, []).append(r.play_duration_ms)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in ((0.5, got[key].p50_ms), (0.9, got[key].p90_ms)):
            exact = vals[max(0, math.ceil(q * n) - 1)]
            assert got[key].plays == n
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9


def test_taste_clusters_are_a_kmeans_fixed_point(star):
    rows = clustering.taste_clusters(star.user_behavior, k=5).collect()
    feats = {
        r.user_key: (r.avg_danceability_preference, r.avg_energy_preference, r.avg_valence_preference)
        for r in star.user_behavior.dropna(subset=clustering.FEATURES).collect()
    }
    assert {r.user_key for r in rows} == set(feats)
    centres = {r.cluster: (r.c_dance, r.c_energy, r.c_valence) for r in rows}
    for c, centre in centres.items():
        members = [feats[r.user_key] for r in rows if r.cluster == c]
        assert members
        for i in range(3):
            assert abs(sum(m[i] for m in members) / len(members) - centre[i]) < 1e-9
    for r in rows:
        d = {c: sum((feats[r.user_key][i] - centres[c][i]) ** 2 for i in range(3)) for c in centres}
        assert d[r.cluster] <= min(d.values()) + 1e-9
