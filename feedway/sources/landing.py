"""The Parquet landing area: one dataset per entity, partitioned by run (AUDIT_ID).

Writing a run replaces only that run's partition (dynamic partition overwrite), so a retried
run never duplicates rows and other runs are untouched.  A run with no rows writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_ID = "AUDIT_ID"


# Upper bound of rows per landed file, so that a very large run is written as many files.
MAX_RECORDS_PER_FILE = 5_000_000


def write_batches(df: DataFrame, path: str) -> None:
    """Land rows as Parquet partitioned by AUDIT_ID, replacing the runs present in ``df``.

    Rows are brought together by run, so that small runs land as few files; adaptive execution
    splits a huge run over many tasks.  The input runs once.  Files are also limited in rows.
    """
    (
        df.hint("rebalance", AUDIT_ID)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(AUDIT_ID)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """All landed batches of an entity as one table; columns by name, AUDIT_ID as bigint.

    ``mergeSchema`` unions the columns of batches written at different times; a column a
    batch lacks reads as NULL there.
    """
    df = spark.read.option("mergeSchema", "true").parquet(path)
    names = columns or [c for c in df.columns if c != AUDIT_ID]
    return df.select(*[F.col(f"`{c}`") for c in names], F.col(AUDIT_ID).cast("bigint").alias(AUDIT_ID))


def read_run(spark: SparkSession, path: str, run: int, schema: T.StructType) -> DataFrame:
    """One landed run with the columns of ``schema``; only its own folder is listed and read."""
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{AUDIT_ID}={run}").select(*[F.col(f"`{c}`") for c in schema.names])


def landed_runs(spark: SparkSession, path: str) -> DataFrame:
    """Rows per landed run."""
    return read_batches(spark, path).groupBy(AUDIT_ID).agg(F.count(F.lit(1)).alias("ROWS"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def run_folders(spark: SparkSession, path: str) -> set[int]:
    """The runs that have a folder below ``path``, by its listing alone."""
    fs, hpath = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    runs = [n.removeprefix(f"{AUDIT_ID}=") for n in names if n.startswith(f"{AUDIT_ID}=")]
    return {int(r) for r in runs if r.removeprefix("-").isdigit()}


def has_batches(spark: SparkSession, path: str) -> bool:
    """Whether any run has been landed; an empty extraction leaves no partition."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and any(s.getPath().getName().startswith(f"{AUDIT_ID}=") for s in fs.listStatus(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)
