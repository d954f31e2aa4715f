"""A filter of fixed size that tells which rows may belong to a set of ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^26 bits: 8 MB, whatever the number of ids.
FILTER_BITS = 1 << 26
_SPREAD = 0x9E3779B1  # odd factor that scatters neighbouring ids
_PART = 1_000_003  # the part above 33 bits, where Spark's row numbers hold the partition, moves ids by so much
_WORD = 32768  # bits that Spark's bitmap functions keep in one row


class IdFilter:
    """Bitmap of hashed ids, built by Spark and broadcast to the tasks that read a large table.

    It spares them work for most rows that a later join would drop. With more ids than bits it
    lets more rows through, so it never replaces that join.
    """

    def __init__(self, ids: DataFrame):
        spark = ids.sparkSession
        low, high = (F.pmod(part, F.lit(1 << 31)) for part in (F.col(ids.columns[0]), F.shiftright(ids.columns[0], 33)))
        at = F.pmod(F.pmod(low + high * F.lit(_PART), F.lit(1 << 31)) * F.lit(_SPREAD), F.lit(FILTER_BITS))
        words = (
            ids.select(at.alias("at"))
            .groupBy(F.floor(F.col("at") / _WORD).alias("word"))
            .agg(F.bitmap_construct_agg(F.col("at") % _WORD).alias("bits"))
        )
        bits = np.zeros((FILTER_BITS // _WORD, _WORD // 8), dtype=np.uint8)
        for word, found in words.toLocalIterator():
            bits[word] = np.frombuffer(found, dtype=np.uint8)
        self.bits = spark.sparkContext.broadcast(bits.reshape(-1))

    def may_hold(self, ids: pa.Array) -> pa.Array:
        """For each id whether it may be in the set; nulls are not."""
        values = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        moved = values % (1 << 31) + (values >> 33) % (1 << 31) * _PART
        at = moved % (1 << 31) * _SPREAD % FILTER_BITS
        found = (self.bits.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        return pa.array(found.astype(bool) & ids.is_valid().to_numpy(zero_copy_only=False))
