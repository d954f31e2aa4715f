"""Tracks compared by who listens to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_TRACKS = 256


def similar_tracks(
    history: DataFrame, k: int = 10, min_shared: int = 3, part_tracks: int = PART_TRACKS
) -> DataFrame:
    """For each track the ``k`` tracks whose audience is most like its own.

    An audience is the set of listeners who played the track. Two tracks are as similar as the share
    of listeners in both audiences among those in either; at least ``min_shared`` must be in both.
    Equal similarities go to the smaller track id.

    Tracks meet once for each listener they share. The tracks of a very active listener are cut
    into parts of about ``part_tracks`` and each two parts meet on their own, so such a listener's
    work is spread over many tasks and no listener is left out.
    """
    heard = history.where("user_id is not null and track_id is not null").select("user_id", "track_id").distinct()
    # A smaller audience can't share enough listeners with any other.
    audiences = heard.groupBy("track_id").agg(F.count(F.lit(1)).alias("audience")).where(F.col("audience") >= min_shared)
    heard = heard.join(audiences, "track_id")
    parts = heard.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / part_tracks).cast("int").alias("parts"))
    track = F.struct("track_id", "audience")
    heard = heard.join(parts, "user_id").select(
        "user_id",
        track.alias("track"),
        F.pmod(F.xxhash64("track_id"), "parts").cast("int").alias("part"),
        F.sequence(F.lit(0), F.col("parts") - 1).alias("others"),
    )
    left = heard.select("user_id", F.col("part").alias("i"), F.explode("others").alias("j"), F.col("track").alias("a"))
    right = heard.select("user_id", F.explode("others").alias("i"), F.col("part").alias("j"), F.col("track").alias("b"))
    pairs = left.join(right, ["user_id", "i", "j"]).where("a.track_id < b.track_id").groupBy("a", "b")
    shared = pairs.agg(F.count(F.lit(1)).alias("shared_listeners")).where(F.col("shared_listeners") >= min_shared)

    either = F.col("a.audience") + F.col("b.audience") - F.col("shared_listeners")
    both_ways = F.explode(
        F.array(
            F.struct(F.col("a.track_id").alias("track_id"), F.col("b.track_id").alias("similar_track_id")),
            F.struct(F.col("b.track_id").alias("track_id"), F.col("a.track_id").alias("similar_track_id")),
        )
    )
    links = shared.select(both_ways.alias("link"), "shared_listeners", either.alias("either")).select(
        "link.*", "shared_listeners", "either"
    )
    # The first 62 binary digits of the similarity: they tell any two different fractions of up to
    # 2^31 listeners apart, which a double doesn't.
    high = F.expr("(shared_listeners * 2147483648L) div either")
    low = F.expr("(((shared_listeners * 2147483648L) % either) * 2147483648L) div either")
    best = Window.partitionBy("track_id").orderBy(high.desc(), low.desc(), "similar_track_id")
    return (
        links.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(
            "track_id",
            "rank",
            "similar_track_id",
            "shared_listeners",
            (F.col("shared_listeners") / F.col("either")).alias("similarity"),
        )
    )
