"""Idempotent micro-batch sinks for ``foreachBatch``.

A micro-batch can be replayed after a failure, so every sink here computes the new content of
the partitions a batch touches from (current content, batch rows) and swaps those partitions in
with dynamic partition overwrite. Replaying a batch rewrites the same content; nothing is
appended twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.sources.warehouse import path_exists


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def merge_partitions(
    updates: DataFrame,
    path: str,
    partition_col: str,
    scratch: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions of ``path`` that ``updates`` touch with ``merge(current, updates)``.

    ``merge`` receives the current rows of the touched partitions (None for a new table) and the
    batch rows, and returns the full new content of those partitions.
    """
    spark = updates.sparkSession
    updates = updates.persist()
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not touched:
        updates.unpersist()
        return
    current = None
    if path_exists(spark, path):
        current = spark.read.parquet(path).filter(F.col(partition_col).isin(touched))
    stage = f"{scratch.rstrip('/')}/merge-{uuid.uuid4().hex}"
    merge(current, updates).write.parquet(stage)
    updates.unpersist()
    (
        spark.read.parquet(stage)
        .sortWithinPartitions(partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    _delete(spark, stage)


def keep_latest(key: str | list[str], order: list[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule: one row per key, the greatest by ``order`` (then by whole content) among
    current and batch rows."""

    def merge(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        rows = updates if current is None else current.unionByName(updates.select(*current.columns))
        cols = rows.columns
        return (
            rows.groupBy(key)
            .agg(
                F.max_by(
                    F.struct(*[F.col(c) for c in cols]),
                    F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in cols])),
                ).alias("r")
            )
            .select("r.*")
        )

    return merge
