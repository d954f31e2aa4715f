"""Artists' shares of a month's royalties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_royalty_shares(fact: DataFrame) -> DataFrame:
    """Each artist's share of a month, by total plays and listener by listener.

    Skips and plays without an artist earn nothing. ``pro_rata_share`` is the artist's part of all
    plays of the month. For ``user_centric_share`` every listener weighs the same and splits that
    weight over artists by their own plays, so nobody moves another listener's money by playing more.

    Plays are counted per listener and artist first; all later steps work on these counts.
    """
    earning = fact.where("artist_key is not null and not (play_completion_type <=> 'Skip')")
    month = F.trunc("date_key", "month").alias("month")
    heard = earning.groupBy(month, "user_key", "artist_key").agg(F.count(F.lit(1)).alias("plays"))
    own_plays = F.sum("plays").over(Window.partitionBy("month", "user_key"))
    shares = heard.withColumn("weight", F.col("plays") / own_plays).groupBy("month", "artist_key").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("weight").alias("weight")
    )
    listeners = heard.select("month", "user_key").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("month_listeners"))
    months = heard.groupBy("month").agg(F.sum("plays").alias("month_plays")).join(listeners, "month")
    return shares.join(months, "month").select(
        "month",
        "artist_key",
        "plays",
        "listeners",
        (F.col("plays") / F.col("month_plays")).alias("pro_rata_share"),
        (F.col("weight") / F.col("month_listeners")).alias("user_centric_share"),
    )
