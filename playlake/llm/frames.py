"""Files of Zstandard frames, written and read by Spark on any file system it knows.

Each row of a table becomes one frame; tasks write one file each, through Spark's own commit, so
a lost or repeated task leaves no half or double file. Spark's text writer puts a separator after
every row. Here that is an empty skippable frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Files are planned for so many characters of text each. Spark reads a file of frames as one value,
#: which may have 2 GB at most.
FILE_CHARS = 1 << 27
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)


def skippable(content: bytes, kind: int = 0) -> bytes:
    """A frame that readers ignore; ``kind`` (0 to 15) tells its purpose."""
    return struct.pack("<II", 0x184D2A50 + kind, len(content)) + content


def skippable_content(data: memoryview, at: int = 0) -> memoryview:
    """What the skippable frame that starts ``at`` a position holds."""
    magic, size = struct.unpack_from("<II", data, at)
    if magic & 0xFFFFFFF0 != 0x184D2A50:
        raise ValueError(f"no skippable frame at byte {at}")
    return data[at + 8 : at + 8 + size]


def file_count(table: DataFrame, column: str, chars: int = FILE_CHARS) -> int:
    """How many tasks should write ``table``, at least as many as Spark's shuffles have, so that no file grows too large."""
    total = table.agg(F.sum(F.length(column).cast("long"))).first()[0] or 0
    return max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // chars))


def write_frames(frames: DataFrame, path: str, suffix: str) -> None:
    """Write the one binary column of ``frames``, in row order, to new files under ``path``."""
    column = F.col(frames.columns[0]).cast("string").alias("value")
    writer = frames.select(column).write.option("lineSep", SEPARATOR.decode("latin-1"))
    writer.option("compression", "none").format("text").save(f"{path}/{suffix}")


def read_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """(content) of every file that ``write_frames`` left there; empty ones are left out."""
    files = spark.read.format("binaryFile").load(f"{path}/{suffix}/part-*")
    return files.where("length > 0").select("content")
