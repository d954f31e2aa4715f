"""Similar audiences against a comparison of all pairs of sets."""

from fractions import Fraction
from itertools import combinations

from playlake.operators.audiences import similar_tracks


def _brute_force(rows, k, min_shared):
    audiences = {}
    for user, track in rows:
        if user is not None and track is not None:
            audiences.setdefault(track, set()).add(user)
    links = {}
    for a, b in combinations(audiences, 2):
        shared = len(audiences[a] & audiences[b])
        if shared >= min_shared:
            likeness = Fraction(shared, len(audiences[a] | audiences[b]))
            links.setdefault(a, []).append((-likeness, b, shared))
            links.setdefault(b, []).append((-likeness, a, shared))
    return sorted(
        (a, rank, b, shared, float(-likeness))
        for a, found in links.items()
        for rank, (likeness, b, shared) in enumerate(sorted(found)[:k], 1)
    )


def test_similar_tracks_equal_brute_force_with_very_active_listeners(spark):
    rows = [(f"u{u}", f"t{t}") for u in range(40) for t in range(60) if (u * 7 + t * t) % 11 < 3]
    rows += [(f"busy{n}", f"t{t}") for n in range(3) for t in range(90)]  # heard everything
    rows += rows[:50] + [(None, "t1"), ("u1", None), ("u1", "heard once")]
    history = spark.createDataFrame(rows, "user_id string, track_id string")
    for part_tracks in (7, 256):
        got = similar_tracks(history, 4, 3, part_tracks).collect()
        assert sorted(map(tuple, got)) == _brute_force(rows, 4, 3)
    assert similar_tracks(history.limit(0)).count() == 0
