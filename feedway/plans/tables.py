"""Jobs over landed batches and replicas: scans, typed views, reloads, profiles, maintenance.

Jobs that write (landing, archive, replica definitions, reports) write under a fresh folder
in the session's checkpoint root and never touch the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedway.operators import history as H
from feedway.operators import profile as PR
from feedway.operators import tables as TB
from feedway.operators import typed as TY
from feedway.plans.payloads import INSPECTION_ENTITY, SALES_ENTITY, entity_schema
from feedway.session import scratch_dir
from feedway.sources import landing
from feedway.sources.replica_store import ReplicaStore
from feedway.tables import CHANGE_ROWS, LANDED_ANSWERS, REPLICA_ROWS, read_table

INSPECTION_COLUMNS = [
    "RowNum", "Inspection_Name", "Region", "Location", "Location_Code", "Inspection_Date", "Category",
    "Checklist", "Section", "Question_Code", "Question", "Answer", "Points_Awarded",
]


def entity_columns(spark: SparkSession, folder: str, entity_id: int) -> list[tuple[str, str, bool]]:
    """(column, spark type, nullable) of a landed entity, from its metadata (a few dozen rows)."""
    s = entity_schema(spark, folder, [entity_id]).orderBy("POSITION")
    return [(r.COLUMN_NAME, r.SPARK_TYPE, r.NULLABLE) for r in s.collect()]


def entity_types(spark: SparkSession, folder: str, entity_id: int) -> dict[str, str]:
    return {c: t for c, t, _ in entity_columns(spark, folder, entity_id)}


def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All landed batches of the inspection entity as one table, columns by name."""
    df = read_table(spark, folder, LANDED_ANSWERS)
    return df.select(*[F.col(c) for c in INSPECTION_COLUMNS], F.col("AUDIT_ID").cast("bigint"))


def typed_view(spark: SparkSession, folder: str) -> DataFrame:
    types = entity_types(spark, folder, INSPECTION_ENTITY)
    return TY.typed_view(landing_scan(spark, folder), types)


def full_reload(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the keyless entity's replica, kept in ``target``, by its newest batch, typed.

    Without landed rows the replica stays as it is.
    """
    store = ReplicaStore(spark, target or scratch_dir(spark, "replica"))
    landed = landing_scan(spark, folder)
    batch = TY.typed_view(TY.current_batch(landed), entity_types(spark, folder, INSPECTION_ENTITY))
    newest = landed.select(F.max("AUDIT_ID")).first()[0]
    if newest is not None:
        store.publish(batch, newest)
    return store.current(batch)


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    types = entity_types(spark, folder, SALES_ENTITY)
    return TY.cast_failures(read_table(spark, folder, CHANGE_ROWS), types)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a small report as a Parquet table and return the table as written.

    A report holds a row per column or per run, so it is written as one file; repartition
    (not coalesce) keeps the stages that compute it parallel.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of the landed inspection table, written as a report table."""
    report = PR.profile(read_table(spark, folder, LANDED_ANSWERS))
    return write_report(report, scratch_dir(spark, "report") + "/profile_columns")


def approx_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return PR.approx_profile(read_table(spark, folder, LANDED_ANSWERS))


def numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    return PR.describe(read_table(spark, folder, REPLICA_ROWS))


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return PR.approx_quartiles(read_table(spark, folder, REPLICA_ROWS))


def archive_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every inspection batch but the newest; the source is kept."""
    source = landing_scan(spark, folder)
    newest = source.select(F.max("AUDIT_ID")).scalar()
    batches = source.select("AUDIT_ID").distinct().where(F.col("AUDIT_ID") < newest)
    path = scratch_dir(spark, "archive") + "/landed_answers"
    return TB.archive(spark, source, path, batches, overwrite=True)


def replica_define(spark: SparkSession, folder: str) -> DataFrame:
    """Create the sales replica's typed table if absent, and count constraint violations."""
    columns = entity_columns(spark, folder, SALES_ENTITY)
    TB.ensure_table(spark, scratch_dir(spark, "replica") + "/sales_doc_items", TB.schema_from_columns(columns))
    required = [c for c, _, nullable in columns if not nullable]
    return TB.constraint_violations(read_table(spark, folder, REPLICA_ROWS), required, ["SALES_DOC", "ITEM_NO"])


def landing_batch_delta(spark: SparkSession, folder: str) -> DataFrame:
    return TB.batch_delta(landing_scan(spark, folder), "RowNum", INSPECTION_COLUMNS)


def extract_history(spark: SparkSession, folder: str) -> DataFrame:
    """All extracts of the inspection entity as one table of records with the runs that held them."""
    return H.record_history(landing_scan(spark, folder), INSPECTION_COLUMNS)
