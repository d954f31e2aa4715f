"""A folder of published Parquet tables (the lake's silver and gold layers).

Tables are replaced whole (``publish``) or appended (``append``). Readers always go through
``read``, so a job that writes a model and reads it back cuts the lineage there: later stages
scan the written files instead of recomputing the model.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from playlake import session


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file is there, on any file system; failures to look are errors."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, input_root: str, name: str = "warehouse") -> "Warehouse":
        """The warehouse a job keeps for one input folder, under the session's shared scratch root.

        The same input folder always maps to the same warehouse, so reruns see earlier loads.
        """
        tag = re.sub(r"[^A-Za-z0-9_.-]", "_", input_root.rstrip("/").split("/")[-1])
        digest = hashlib.sha1(input_root.encode("utf-8")).hexdigest()[:10]
        return cls(spark, f"{session.scratch_root(spark)}/playlake/{name}/{tag}-{digest}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_or_empty(self, name: str, schema) -> DataFrame:
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], schema)

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table with ``df`` and return the written table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def publish_view(self, name: str, view: str | None = None) -> None:
        """Offer a published table to SQL users as the view ``view`` (default: the table's name)."""
        self.spark.sql(f"CREATE OR REPLACE VIEW `{view or name}` AS SELECT * FROM parquet.`{self.path(name)}`")

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
