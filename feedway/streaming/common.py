"""Stream plumbing shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from feedway.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder read as a file stream; new files of that table arrive as batches.

    A file stream takes a folder or a pattern; the pattern fits a table kept as one file, too.
    """
    schema = spark.read.parquet(table_path(folder, name)).schema
    return spark.readStream.schema(schema).parquet(table_path(folder, name)[:-1] + "[t]")


def drain(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Run a stream until everything available is processed, from its checkpoint.

    ``availableNow`` processes what exists at start in as many micro-batches as needed and
    stops; a rerun with the same checkpoint resumes where the last committed batch ended.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if timeout_s is None:
        q.awaitTermination()
    elif not q.awaitTermination(timeout_s):
        q.stop()
        raise TimeoutError(f"the stream has not processed everything within {timeout_s} s")


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], mode: str = "append") -> DataStreamWriter:
    return stream.writeStream.outputMode(mode).foreachBatch(fn)
