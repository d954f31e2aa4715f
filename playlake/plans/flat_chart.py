"""Flat path: interactions to flat bronze, clean song events and the published song chart.

Flat bronze is append-only. A manifest beside it names the files that were loaded, and a load opens
only others, so loading the same input twice adds nothing. A load that stops half-way isn't in the
manifest, and the next one replaces its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators import songs
from playlake.sources import lake
from playlake.sources.warehouse import Warehouse

FLAT_BRONZE = "flat_bronze"
SONG_EVENTS = "song_events"
TOP_SONGS = "top_songs"


def load_flat_events(interactions: DataFrame, wh: Warehouse) -> DataFrame:
    """Append the flat rows of files not loaded before; return the whole flat bronze table.

    ``interactions`` is read from files as it is, so that Spark can leave out those already loaded.
    """
    files = {lake.plain_path(path): path for path in interactions.inputFiles()}
    new, load_id = lake.not_yet_loaded(lake.file_states(wh.spark, list(files.values())), wh, FLAT_BRONZE)
    new = new.persist()
    # One for each new file. Spark writes three slashes in one place and one in another.
    paths = [files[lake.plain_path(r["path"])].replace("file:///", "file:/", 1) for r in new.select("path").collect()]
    if paths or load_id == 1:
        rows = songs.flat_events(interactions.where(F.col("_metadata.file_path").isin(paths)))
        rows.select(*songs.FLAT_COLUMNS).write.mode("overwrite").parquet(f"{wh.path(FLAT_BRONZE)}/load_id={load_id}")
        lake.record_load(new, wh, FLAT_BRONZE, load_id)
    new.unpersist()
    return wh.read(FLAT_BRONZE).select(*songs.FLAT_COLUMNS)


def publish_song_chart(interactions: DataFrame, wh: Warehouse) -> DataFrame:
    """Load flat bronze, publish clean song events and the chart; return the chart in order."""
    flat = load_flat_events(interactions, wh)
    events = wh.publish(songs.song_events(flat.select(*songs.FLAT_COLUMNS)), SONG_EVENTS)
    # Written in chart order: a range-partitioned sort, one ordered file per partition.
    wh.publish(songs.top_songs(events), TOP_SONGS)
    return songs.chart_order(wh.read(TOP_SONGS))
