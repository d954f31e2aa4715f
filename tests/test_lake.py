"""Landing writers and readers: round trips, file limits, line numbers and strict loads."""

import json
import os

import pytest

from playlake.plans import flat_chart
from playlake.sources.tables import read_table
from playlake.sources.warehouse import Warehouse


def _spoiled(path):
    """Overwrite a file made for the test, keeping its size and time, so that only opening it would tell."""
    before = os.stat(path)
    with open(path, "r+b") as file:
        file.write(b"\0" * before.st_size)
    os.utime(path, ns=(before.st_atime_ns, before.st_mtime_ns))


def test_flat_bronze_opens_new_files_only(spark, small_dir, tmp_folder):
    inbox, wh = os.path.join(tmp_folder, "inbox"), Warehouse(spark, os.path.join(tmp_folder, "wh"))
    events = read_table(spark, small_dir, "interactions")
    events.coalesce(1).write.parquet(inbox)
    n = events.count()
    assert flat_chart.load_flat_events(spark.read.schema(events.schema).parquet(inbox), wh).count() == n
    (old,) = (os.path.join(inbox, name) for name in os.listdir(inbox) if name.startswith("part-"))
    _spoiled(old)
    for checksum in (name for name in os.listdir(inbox) if name.startswith(".part-")):
        os.remove(os.path.join(inbox, checksum))
    events.limit(7).coalesce(1).write.mode("append").parquet(inbox)
    for _ in range(2):
        assert flat_chart.load_flat_events(spark.read.schema(events.schema).parquet(inbox), wh).count() == n + 7


def _array_folders(root, days=4):
    """Made-up array files, two in each day's folder."""
    for day in range(days):
        os.makedirs(os.path.join(root, "raw", f"[{day}] a b"))
        for part in range(2):
            with open(os.path.join(root, "raw", f"[{day}] a b", f"{part}.json"), "w") as fh:
                json.dump([{"event_id": f"{day}-{part}-{i}"} for i in range(2)], fh)
