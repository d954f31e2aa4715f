"""playlake: music-streaming analytics on Spark.

Landed play events and listener interactions are validated, staged, modelled as a star schema
(plays fact plus listener, track, artist, device, region and calendar dimensions) and rolled up
into gold tables, marts, song charts, serving tables and data-quality reports, all as Spark
DataFrame jobs. See README.md for the module map.
"""

__all__ = ["session"]
