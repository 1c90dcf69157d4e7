"""feedway: replicate paged REST / OData feeds into analytics tables with Spark.

The library is a set of DataFrame -> DataFrame operators plus a few writers:

* ``functions``  column expressions: lenient casts, name decoding, control-table coercions.
* ``sources``    page tables (recorded or fetched responses) and the Parquet landing area.
* ``operators``  payload decoding, metadata, change-feed merge, profiles, run reports.
* ``plans``      jobs over a folder of tables, one per report or replication step.
* ``streaming``  Structured Streaming variants of landing, dedup, sync and monitoring.
"""

__version__ = "0.1.0"
