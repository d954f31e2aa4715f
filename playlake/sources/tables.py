"""Access to the landed tables of one lake folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "plays",
    "play_messages",
    "interactions",
    "play_records",
    "track_catalog",
    "lake_objects",
    "listening_history",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table. Parquet carries its own schema; nothing is inferred from data."""
    return spark.read.parquet(table_path(root, name))
