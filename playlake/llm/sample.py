"""Small samples for fitting, of a size that doesn't depend on the table's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(table: DataFrame, key: Column, rows: int, longest: int) -> list[tuple]:
    """``rows`` rows of ``table`` with the smallest hashes of ``key``: the same ones each time.

    The last column is the text to fit on; rows where it is null, empty or over ``longest``
    characters are passed over, so that what the driver gets is bounded.
    """
    text = F.col(table.columns[-1])
    usable = table.where((F.length(text) > 0) & (F.length(text) <= longest))
    # Each task sends its own smallest hashes to the driver, so most rows are left out before.
    total = table.count()
    share = min(1.0, 4 * rows / total) if total else 1.0
    ranked = usable.withColumn("_rank", F.xxhash64(key))
    ranked = ranked.where(F.col("_rank") <= F.lit(int((share - 0.5) * (2**64 - 2**12))))
    ordered = ranked.orderBy("_rank", *table.columns).limit(rows)
    return [tuple(row) for row in ordered.select(table.columns).collect()]
