"""Jobs over the control table (``feed_entities``) and the run outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedway.functions import control as C
from feedway.functions.names import sanitize_name_col
from feedway.operators import control as ops
from feedway.session import scratch_dir
from feedway.tables import FEED_ENTITIES, RUN_OUTCOMES, read_table

# Parameters of the claim job: the instance, the run id and the claim time.
CLAIM_INSTANCE = "FIELDOPS_EU"
CLAIM_RUN_ID = "run-0001"
CLAIM_AT = dt.datetime(2026, 6, 1, 0, 0, 0)


def _control(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_ENTITIES)


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUN_OUTCOMES)


def unique_control(control: DataFrame) -> DataFrame:
    """One control row per (ENTITY_ID, SOURCE_INSTANCE); repeated rows are copies."""
    return control.dropDuplicates(ops.CONTROL_KEY)


def lenient_coerce(spark: SparkSession, folder: str) -> DataFrame:
    c = _control(spark, folder)
    delta = C.bool_setting("DELTA_INDICATOR", False)
    return c.select(
        "ENTITY_ID", "SOURCE_INSTANCE",
        C.text_setting("SOURCE_CONNECTION_DETAILS").alias("CONNECTION"),
        C.int_setting("POOL_ID", 1).alias("POOL"),
        delta.alias("DELTA"), C.flag(delta).alias("DELTA_FLAG"),
    )


def key_list(spark: SparkSession, folder: str) -> DataFrame:
    keys = C.key_list("KEY_COLUNS")
    return _control(spark, folder).select(
        "ENTITY_ID", "SOURCE_INSTANCE", keys.alias("KEYS"), C.joined_keys(keys).alias("JOINED")
    )


def selection_json(spark: SparkSession, folder: str) -> DataFrame:
    c = _control(spark, folder)
    sel = C.selection_parsed("SELECTION_JSON")
    start, filt = C.selection_member(sel, "start_date"), C.selection_member(sel, "filter")
    return c.select(
        "ENTITY_ID", "SOURCE_INSTANCE",
        (F.col("SELECTION_JSON").isNull() | sel.isNotNull()).alias("VALID"),
        start.alias("START_DATE"), filt.alias("FILTER"),
        C.selection_json(start, filt).alias("CANONICAL"),
    )


def sanitize_names(spark: SparkSession, folder: str) -> DataFrame:
    c = _control(spark, folder)
    names = (
        c.select(F.col("SOURCE_ENTITY").alias("NAME"))
        .union(c.select("DESTINATION_TABLE"))
        .union(c.select("DESTINATION_SCHEMA"))
        .where(F.col("NAME").isNotNull())
        .distinct()
    )
    return names.select("NAME", sanitize_name_col("NAME").alias("SANITIZED"))


def render_path(spark: SparkSession, folder: str) -> DataFrame:
    c = unique_control(_control(spark, folder)).select(*ops.CONTROL_KEY, "PARQUET_FILENAME", "STAGE_DIRECTORY")
    o = _outcomes(spark, folder).select("OUTCOME_ID", "RUN_GUID", "AUDIT_ID", *ops.CONTROL_KEY)
    j = o.join(c, ops.CONTROL_KEY, "inner")
    name = C.render_name(F.col("PARQUET_FILENAME"), F.col("AUDIT_ID"), F.col("RUN_GUID"))
    directory = C.normalize_directory("STAGE_DIRECTORY")
    return j.select(
        "OUTCOME_ID", "ENTITY_ID", name.alias("NAME"), directory.alias("DIRECTORY"),
        C.join_path(directory, name).alias("PATH"),
    )


def normalize_control(spark: SparkSession, folder: str) -> DataFrame:
    return ops.normalized_settings(_control(spark, folder))


def flatten_control(spark: SparkSession, folder: str) -> DataFrame:
    return ops.flattened_settings(ops.normalized_settings(_control(spark, folder)))


def claim_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Claim the instance's active idle entities; the marked control table is written back."""
    marked, claimed = ops.claim(_control(spark, folder), CLAIM_INSTANCE, CLAIM_RUN_ID, CLAIM_AT, status=1)
    marked.write.mode("overwrite").parquet(scratch_dir(spark, "control") + "/feed_entities")
    return claimed.select(
        "ENTITY_ID", "SOURCE_INSTANCE", "SOURCE_ENTITY",
        F.col("_pool").alias("POOL_ID"), F.col("_order").alias("ORDER_ID"), "RUN_ORDER",
        "RUNNING_STATUS", "LAST_RUN_ID", "UPDATED_AT",
    )


def record_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes written back: the whole control table is written, other columns unchanged."""
    path = scratch_dir(spark, "control") + "/feed_entities"
    ops.apply_outcomes(_control(spark, folder), _outcomes(spark, folder)).write.mode("overwrite").parquet(path)
    updated = spark.read.parquet(path)
    return updated.select(
        "ENTITY_ID", "SOURCE_INSTANCE", "RUNNING_STATUS", "LAST_RUN_ID", "LAST_ERROR_MESSAGE",
        "SOURCE_DELTA_URL", "UPDATED_AT",
    )


def cursor_state(spark: SparkSession, folder: str) -> DataFrame:
    return ops.resume_points(_control(spark, folder), _outcomes(spark, folder))


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    return ops.request_plans(_control(spark, folder))
