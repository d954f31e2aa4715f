"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall clock for time arithmetic, adaptive execution so joins
# against small dimensions become broadcasts only after their real size is measured, and
# skew handling for hot keys (one hit track or listener can hold a large share of plays).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of this block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Remove the shuffle files of each action in this block as soon as it ends.

    For jobs of many checkpointed steps, whose files would otherwise stay until the driver's memory
    is next cleaned. An action on the same DataFrame a second time has to shuffle anew.
    """
    return _settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def many_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Spare the driver's memory while many small files are read in this block.

    Spark would keep the listings of files read before, and list files given by name in a task each,
    whose records the driver keeps as well.
    """
    return _settings(
        spark,
        {
            "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
        },
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def scratch_root(spark: SparkSession) -> str:
    """Folder for job outputs that must outlive a task: the shared checkpoint folder.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. Only a session that names
    none (a local test session) gets a fresh private folder.
    """
    root = checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = tempfile.mkdtemp(prefix="playlake-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    return checkpoint_dir(spark).rstrip("/")


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path (for tools that take file-system paths)."""
    return path[len("file:"):] if path.startswith("file:") else path


def local_session(app: str = "playlake", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and command-line runs (no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
