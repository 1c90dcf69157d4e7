"""Streaming jobs over a folder of tables, each drained to completion in a fresh work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedway.session import scratch_dir
from feedway.streaming import deltas, jobs


def streaming_dedup_changes(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.dedup_changes(spark, folder, scratch_dir(spark, "stream-dedup"))


def streaming_landing(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.land_pages(spark, folder, scratch_dir(spark, "stream-landing"))


def streaming_outcomes_to_control(spark: SparkSession, folder: str) -> DataFrame:
    out = jobs.outcomes_to_control(spark, folder, scratch_dir(spark, "stream-outcomes"))
    return out.select(
        "ENTITY_ID", "SOURCE_INSTANCE", "RUNNING_STATUS", "LAST_RUN_ID", "LAST_ERROR_MESSAGE",
        "SOURCE_DELTA_URL", "UPDATED_AT",
    )


def error_rate_windows(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.error_rate_windows(spark, folder, scratch_dir(spark, "stream-logs"))


def incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.incremental_sync(spark, folder, scratch_dir(spark, "stream-sync"))


def replica_version_log(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.replica_version_log(spark, folder, scratch_dir(spark, "stream-versions"))


def live_delta_stream(spark: SparkSession, folder: str) -> DataFrame:
    return deltas.live_delta_stream(spark, folder, scratch_dir(spark, "stream-deltas"))
