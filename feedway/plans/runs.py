"""Jobs over the run logs (``log_lines``) and run outcomes (``run_outcomes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedway.operators import runs as ops
from feedway.session import scratch_dir
from feedway.tables import LOG_LINES, RUN_OUTCOMES, read_table


def parse_run_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed log records; other lines go to the table ``quarantine`` in ``target`` (by default a fresh scratch folder)."""
    lines = read_table(spark, folder, LOG_LINES)
    ops.quarantined_lines(lines).write.parquet(f"{target or scratch_dir(spark, 'run-log')}/quarantine")
    return ops.log_records(lines).drop("_guid_type")


def quarantined_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ops.quarantined_lines(read_table(spark, folder, LOG_LINES))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.run_summaries(ops.log_records(read_table(spark, folder, LOG_LINES)))


def error_digest(spark: SparkSession, folder: str) -> DataFrame:
    return ops.error_shapes(read_table(spark, folder, RUN_OUTCOMES))


def entity_health(spark: SparkSession, folder: str) -> DataFrame:
    return ops.entity_health(read_table(spark, folder, RUN_OUTCOMES))


def daily_extraction_volume(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_volume(read_table(spark, folder, RUN_OUTCOMES))


def run_status_from_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.job_status(read_table(spark, folder, RUN_OUTCOMES))
