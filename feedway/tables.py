"""Access to the named input tables of a replication deployment.

Every job takes the folder that holds the tables; a table ``name`` lives at
``{folder}/{name}.parquet``.  Nothing here names a concrete folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedway.session import scratch_dir

FEED_ENTITIES = "feed_entities"
METADATA_DOCS = "metadata_docs"
RESPONSE_PAGES = "response_pages"
LANDED_ANSWERS = "landed_answers"
CHANGE_ROWS = "change_rows"
REPLICA_ROWS = "replica_rows"
LOG_LINES = "log_lines"
RUN_OUTCOMES = "run_outcomes"
TASK_DOCS = "task_docs"
RUN_PAGES = "run_pages"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table; Parquet gives column pruning and filter pushdown for free.

    ``spark.sql.files.maxPartitionBytes`` decides how many tasks a scan gets.
    """
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to shared storage and read it back.

    Later steps restart from its files, and the optimizer knows its size when it picks a join.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
