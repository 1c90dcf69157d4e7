"""Run logs and run outcomes: typed log records, run summaries and health reports.

A run log is JSON lines, one object per line with nine fixed fields.  Lines can be torn
(cut off or glued to the next record) or blank; those are quarantined, never guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedway.functions.casts import cast_timestamp
from feedway.functions.control import one_object

LOG_RECORD_SCHEMA = (
    "struct<Id:string,AuditID:string,Guid:string,JobName:string,JobScheduler:string,"
    "level:string,message:string,timestamp:string,context:string>"
)
INTEGER_TEXT = r"^-?[0-9]+$"


def _is_one_object(line):
    return one_object(line).isNotNull()


def log_records(lines: DataFrame) -> DataFrame:
    """Typed records of the lines that hold exactly one JSON object."""
    v = F.try_parse_json("LINE")
    rec = F.from_json("LINE", LOG_RECORD_SCHEMA)
    id_type = F.schema_of_variant(F.try_variant_get(v, "$.Id", "variant"))
    ident = F.when(id_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), rec.getField("Id").try_cast("bigint"))
    good = lines.where(_is_one_object(F.col("LINE")))
    return good.select(
        "LOG_FILE", "LINE_NO",
        ident.alias("ID"),
        rec.getField("AuditID").alias("AUDIT_ID"),
        rec.getField("Guid").alias("GUID"),
        rec.getField("JobName").alias("JOB_NAME"),
        rec.getField("JobScheduler").alias("JOB_SCHEDULER"),
        rec.getField("level").alias("LEVEL"),
        rec.getField("message").alias("MESSAGE"),
        cast_timestamp(rec.getField("timestamp")).alias("TS"),
        rec.getField("context").alias("CONTEXT"),
        F.schema_of_variant(F.try_variant_get(v, "$.Guid", "variant")).alias("_guid_type"),
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, with the reason."""
    blank = F.trim(F.col("LINE")) == ""
    bad = lines.where(~_is_one_object(F.col("LINE")))
    other = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"value":'), "LINE", F.lit(',"end":1}'))), "$.end", "int") == 1
    return bad.select(
        "LOG_FILE", "LINE_NO",
        F.when(blank, "blank").when(other, "not_object").otherwise("not_json").alias("REASON"),
    )


def run_summaries(records: DataFrame) -> DataFrame:
    """Per run (Guid): record and error counts, job status and error ids in numeric order."""
    recs = records.where(F.col("_guid_type") == "STRING")
    first = recs.groupBy("GUID", "ID").agg(
        F.min_by(F.struct("LEVEL", "AUDIT_ID"), F.struct("LOG_FILE", "LINE_NO")).alias("r")
    )
    is_error = F.coalesce(F.col("r.LEVEL") == "ERROR", F.lit(False))
    per_run = first.groupBy("GUID").agg(
        F.max("r.AUDIT_ID").alias("AUDIT_ID"),
        F.count(F.lit(1)).alias("RECORD_COUNT"),
        F.count_if(is_error).alias("ERROR_COUNT"),
        F.array_sort(F.collect_list(F.when(is_error, F.col("ID")))).alias("_ids"),
    )
    ids = F.array_join(F.transform("_ids", lambda x: x.cast("string")), ",")
    return per_run.select(
        "GUID", "AUDIT_ID", "RECORD_COUNT", "ERROR_COUNT",
        F.when(F.col("ERROR_COUNT") == 0, 1).otherwise(2).alias("JOB_STATUS"),
        F.when(F.col("ERROR_COUNT") == 0, "No errors").otherwise(ids).alias("ERROR_IDS"),
    )


def error_shapes(outcomes: DataFrame) -> DataFrame:
    """Failed runs grouped by the shape of their first error line (digits become '#')."""
    first_line = F.regexp_extract(F.col("ERROR_MESSAGE"), r"^([^\r\n]*)", 1)
    pattern = F.regexp_replace(F.regexp_replace(first_line, r"[0-9]+", "#"), r"^\s+|\s+$", "")
    pattern = F.when(F.col("ERROR_MESSAGE").isNotNull(), pattern)
    fails = outcomes.where(F.col("RUNNING_STATUS") == 2).select(pattern.alias("PATTERN"), "ENTITY_ID", "STARTED_AT")
    per_entity = fails.groupBy("PATTERN", "ENTITY_ID").agg(
        F.count(F.lit(1)).alias("_n"), F.min("STARTED_AT").alias("_first"), F.max("STARTED_AT").alias("_last")
    )
    return per_entity.groupBy("PATTERN").agg(
        F.sum("_n").alias("FAILURES"), F.count("ENTITY_ID").alias("ENTITIES"),
        F.min("_first").alias("FIRST_AT"), F.max("_last").alias("LAST_AT"),
    )


def entity_health(outcomes: DataFrame) -> DataFrame:
    """Per entity: run counts by status, last success and the current failure streak."""
    key = ["ENTITY_ID", "SOURCE_INSTANCE"]
    order = F.struct("STARTED_AT", "OUTCOME_ID")
    ok = F.col("RUNNING_STATUS") == 0
    summary = outcomes.groupBy(*key).agg(
        F.count(F.lit(1)).alias("RUNS"),
        F.count_if(ok).alias("SUCCESSES"),
        F.count_if(F.col("RUNNING_STATUS") == 2).alias("FAILURES"),
        F.count_if(F.col("RUNNING_STATUS") == 1).alias("ABANDONED"),
        F.max_by("FINISHED_AT", F.when(ok, order)).alias("LAST_SUCCESS_AT"),
        F.max(F.when(ok, order)).alias("_last_ok"),
        F.max_by("RUNNING_STATUS", order).alias("LAST_STATUS"),
        F.sum(F.when(ok, F.coalesce(F.col("ROWS_LANDED"), F.lit(0))).otherwise(0)).alias("ROWS_LANDED"),
    )
    last_ok = summary.select(*key, "_last_ok")
    streak = (
        outcomes.where(F.col("RUNNING_STATUS") == 2)
        .join(last_ok, key, "left")
        .where(F.col("_last_ok").isNull() | (order > F.col("_last_ok")))
        .groupBy(*key).agg(F.count(F.lit(1)).alias("FAILURE_STREAK"))
    )
    out = summary.join(streak, key, "left")
    return out.select(
        *key, "RUNS", "SUCCESSES", "FAILURES", "ABANDONED", "LAST_SUCCESS_AT",
        F.coalesce(F.col("FAILURE_STREAK"), F.lit(0)).alias("FAILURE_STREAK"),
        "LAST_STATUS", "ROWS_LANDED",
    )


def daily_volume(outcomes: DataFrame) -> DataFrame:
    ok = F.col("RUNNING_STATUS") == 0
    return outcomes.groupBy("ENTITY_ID", F.to_date("STARTED_AT").alias("DAY")).agg(
        F.count(F.lit(1)).alias("RUNS"),
        F.count_if(ok).alias("OK_RUNS"),
        F.sum(F.when(ok, F.coalesce(F.col("ROWS_LANDED"), F.lit(0))).otherwise(0)).alias("ROWS_LANDED"),
    )


def job_status(outcomes: DataFrame) -> DataFrame:
    """Close each job run from its entity outcomes."""
    per_run = outcomes.groupBy("RUN_GUID").agg(
        F.max("AUDIT_ID").alias("AUDIT_ID"),
        F.count(F.lit(1)).alias("ENTITIES"),
        F.count_if(F.col("RUNNING_STATUS") == 2).alias("FAILED"),
        F.count_if(F.col("RUNNING_STATUS") == 1).alias("ABANDONED"),
        F.min("STARTED_AT").alias("STARTED"),
        F.max("FINISHED_AT").alias("FINISHED"),
    )
    status = F.when((F.col("FAILED") == 0) & (F.col("ABANDONED") == 0), 1).otherwise(2)
    return per_run.select("RUN_GUID", "AUDIT_ID", "ENTITIES", "FAILED", "ABANDONED", "STARTED", "FINISHED",
                          status.alias("JOB_STATUS"))
