"""Listener taste clusters: k-means on mean danceability, energy and valence.

Initial centres come from Spark ML's k-means (k-means|| seeding); Lloyd steps then run as plain
DataFrame jobs until the assignment no longer changes, so the result is an exact fixed point:
each centre is the mean of its members and each listener sits with its nearest centre. Only the
k centres (3 numbers each) ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake import session

#: Centres that move no further than this have settled.
TOLERANCE = 1e-12
FEATURES = ["avg_danceability_preference", "avg_energy_preference", "avg_valence_preference"]


def _nearest(centres: list[tuple[float, float, float]]) -> Column:
    """Index of the nearest centre (squared Euclidean distance; ties to the lower index)."""
    dists = [
        sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(FEATURES)) for c in centres
    ]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best


def taste_clusters(behavior: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """One row per listener with all three means: ``cluster`` and its centre."""
    session.scratch_root(behavior.sparkSession)
    points = behavior.select("user_key", *FEATURES).dropna(subset=FEATURES).checkpoint()
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(assembled)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    while True:
        means = (
            points.withColumn("cluster", _nearest(centres))
            .groupBy("cluster")
            .agg(*[F.avg(f).alias(f) for f in FEATURES])
            .orderBy("cluster")
            .collect()
        )
        updated = [tuple(float(r[f]) for f in FEATURES) for r in means]
        moved = max((abs(a - b) for old, new in zip(centres, updated, strict=True) for a, b in zip(old, new, strict=True)), default=0.0)
        if moved <= TOLERANCE:
            break
        centres = updated
    assigned = points.withColumn("cluster", _nearest(centres))
    lookup = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    centre = F.element_at(lookup, F.col("cluster") + 1)
    return assigned.select(
        "user_key",
        F.col("cluster").cast("int").alias("cluster"),
        centre[0].alias("c_dance"),
        centre[1].alias("c_energy"),
        centre[2].alias("c_valence"),
    )
