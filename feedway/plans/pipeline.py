"""End-to-end replication: one entity, and a scheduled run over an instance's entities.

For one entity the steps are: land its batches partitioned by run, type them by its EDMX
metadata, then merge the latest change per key (entities with business keys) or replace the
replica with the newest batch (keyless entities), check the replica's constraints, archive
the applied batches with a count check, and record the outcome in the control table.  A
failure is recorded and leaves the replica as it was; other entities go on.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedway.operators import cdc, decoders
from feedway.operators import control as CT
from feedway.operators import metadata as M
from feedway.operators import pages as P
from feedway.operators import schema as S
from feedway.operators import tables as TB
from feedway.operators import typed as TY
from feedway.functions.casts import spark_type_for_edm
from feedway.functions.names import landed_name
from feedway.plans.payloads import SALES_ENTITY, landed_fields, landing_records
from feedway.plans.tables import entity_columns, landing_scan
from feedway.session import scratch_dir
from feedway.sources import landing, replay
from feedway.sources.replica_store import ReplicaStore
from feedway.tables import (
    CHANGE_ROWS, FEED_ENTITIES, METADATA_DOCS, REPLICA_ROWS, RESPONSE_PAGES, read_table,
)

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = (
    "OUTCOME_ID bigint, RUN_GUID string, AUDIT_ID bigint, ENTITY_ID bigint, SOURCE_INSTANCE string, "
    "RUNNING_STATUS int, ERROR_MESSAGE string, DELTA_URL string, ROWS_LANDED bigint, "
    "STARTED_AT timestamp_ntz, FINISHED_AT timestamp_ntz"
)


@dataclass
class EntityResult:
    entity_id: int
    source_instance: str
    status: int
    error: str | None
    rows_landed: int
    replica_path: str | None
    delta_url: str | None
    started_at: dt.datetime
    finished_at: dt.datetime


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _empty_typed(spark: SparkSession, columns: list[tuple[str, str, bool]]) -> DataFrame:
    return spark.createDataFrame([], TB.schema_from_columns([(c, t, True) for c, t, _ in columns]))


def replicate(
    spark: SparkSession,
    workdir: str,
    entity_id: int,
    source_instance: str,
    keys: list[str],
    landed: DataFrame,
    replica: DataFrame,
    columns: list[tuple[str, str, bool]],
    delta_url: str | None = None,
    archive: bool = True,
    archive_overwrite: bool = True,
    delete_after_archive: bool = False,
) -> EntityResult:
    """Replicate one entity from its landed text batches into a new replica version.

    With ``delete_after_archive`` the folder ``live-runs`` lists the landed runs that stay, see
    :func:`feedway.operators.tables.live_rows`.
    """
    started = _now()
    base = f"{workdir}/entity={entity_id}"
    try:
        land_path = f"{base}/landing"
        landing.write_batches(landed, land_path)
        rows_landed = landing.read_batches(spark, land_path).count() if landing.has_batches(spark, land_path) else 0
        if rows_landed == 0:
            return EntityResult(entity_id, source_instance, 0, None, 0, None, delta_url, started, _now())
        landed_back = landing.read_batches(spark, land_path)
        types = {c: t for c, t, _ in columns}
        if keys:
            missing = [k for k in keys if k not in landed_back.columns]
            if missing:
                raise ValueError(f"business keys missing from the landed columns: {missing}")
            result = cdc.cdc_merge(replica, landed_back, keys)
        else:
            result = TY.typed_view(TY.current_batch(cdc.without_metadata(landed_back)), types)
        required = [c for c, _, nullable in columns if not nullable and c in result.columns]
        newest = landed_back.select(F.max("AUDIT_ID")).first()[0]
        replica_path = ReplicaStore(spark, f"{base}/replica").publish(result, newest, required, keys)
        if archive:
            checks = TB.archive(spark, landed_back, f"{base}/archive", landed_back.select("AUDIT_ID"), archive_overwrite,
                                f"{base}/live-runs" if delete_after_archive else None)
            if checks.where(~F.col("OK")).limit(1).count() > 0:
                raise RuntimeError("archive copy does not match the landed batches")
        return EntityResult(entity_id, source_instance, 0, None, rows_landed, replica_path, delta_url, started, _now())
    except Exception as exc:
        log.warning("entity %s failed: %s", entity_id, exc)
        return EntityResult(entity_id, source_instance, 2, f"{type(exc).__name__}: {exc}", 0, None, None, started, _now())


def outcomes_frame(spark: SparkSession, results: list[EntityResult], run_guid: str, audit_id: int) -> DataFrame:
    """Outcome rows of one run (one row per entity attempted)."""
    rows = [
        (i + 1, run_guid, audit_id, r.entity_id, r.source_instance, r.status, r.error, r.delta_url,
         r.rows_landed, r.started_at, r.finished_at)
        for i, r in enumerate(results)
    ]
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


def _control_row(control: DataFrame, entity_id: int):
    return CT.normalized_settings(control).where(F.col("ENTITY_ID") == entity_id).first()


def replicate_entity(spark: SparkSession, folder: str, entity_id: int = SALES_ENTITY) -> DataFrame:
    """The sales entity replicated end to end from its landed change batches."""
    workdir = scratch_dir(spark, "replicate")
    control = read_table(spark, folder, FEED_ENTITIES)
    settings = _control_row(control, entity_id)
    keys = list(settings.BUSINESS_KEYS or [])
    columns = entity_columns(spark, folder, entity_id)
    if entity_id == SALES_ENTITY:
        landed, replica = read_table(spark, folder, CHANGE_ROWS), read_table(spark, folder, REPLICA_ROWS)
    else:
        landed, replica = landing_scan(spark, folder), _empty_typed(spark, columns)
    pages = read_table(spark, folder, RESPONSE_PAGES).where(F.col("ENTITY_ID") == entity_id)
    link = P.page_links(pages, control).agg(F.max_by("DELTA_LINK", F.when(F.col("DELTA_LINK").isNotNull(), F.struct("AUDIT_ID", "PAGE_NO")))).first()[0]
    result = replicate(spark, workdir, entity_id, settings.SOURCE_INSTANCE, keys, landed, replica, columns,
                       delta_url=link, archive=settings.ARCHIVE_ENABLED, archive_overwrite=settings.ARCHIVE_OVERWRITE,
                       delete_after_archive=settings.DELETE_AFTER_ARCHIVE)
    run_guid = str(uuid.uuid4())
    audit_id = landed.select(F.max("AUDIT_ID")).first()[0]
    outcomes = outcomes_frame(spark, [result], run_guid, audit_id)
    CT.apply_outcomes(control, outcomes).write.mode("overwrite").parquet(f"{workdir}/control")
    return spark.read.parquet(result.replica_path) if result.replica_path else replica


def fetched_pages(pages: DataFrame, control: DataFrame, entity_id: int, source_type: str) -> tuple[DataFrame, list]:
    """The recorded pages an entity's extraction strategy reads, per run.

    Single-request sources read page 1 of each run, offset-paged sources their offset chain
    and linked sources their link chain.  A run fails on a failed or unparsable page (as an
    HTTP error would) and, for offset paging, on a short page followed by more rows (rows
    were skipped).  Returns the pages of the runs that succeeded and the failed runs with the
    reason; the entity fails when its newest run failed.
    """
    mine = pages.where(F.col("ENTITY_ID") == entity_id)
    if source_type == "rest_api":
        chain = replay.single_request(mine, control)
        bad = F.when(~F.col("OK"), F.concat(F.lit("request failed for url: "), F.col("URL")))
    elif source_type == "odata_v3":
        chain = replay.offset_paging(mine, control)
        bad = F.when(F.col("GAP"), F.lit("offset paging skipped rows: a short page is followed by more rows")) \
            .when(F.col("STOP_REASON") == "error", F.lit("offset paging stopped at a failed page"))
    elif source_type == "sap":
        chain = replay.link_following(mine, control)
        bad = F.when(F.col("STOP_REASON") == "error", F.lit("link following stopped at a failed or unparsable page")) \
            .when(F.col("STOP_REASON") == "missing", F.lit("a next link leads to a page that was not received"))
    else:
        raise ValueError(f"unknown source type: {source_type}")
    broken = P.quarantine(mine, control).select("PAGE_ID", F.col("REASON").alias("_broken"))
    per_run = chain.withColumn("_bad", bad).join(broken, "PAGE_ID", "left").groupBy("AUDIT_ID").agg(
        F.max(F.coalesce("_bad", "_broken")).alias("REASON"))
    runs = per_run.orderBy("AUDIT_ID").collect()
    failed = [(r.AUDIT_ID, r.REASON) for r in runs if r.REASON is not None]
    if runs and runs[-1].REASON is not None:
        raise RuntimeError(f"run {runs[-1].AUDIT_ID}: {runs[-1].REASON}")
    ok_pages = chain.join(per_run.where(F.col("REASON").isNull()).select("AUDIT_ID"), "AUDIT_ID", "left_semi")
    return mine.join(ok_pages.select("PAGE_ID"), "PAGE_ID", "left_semi"), failed


def _page_landing(spark, folder, entity_id: int, fmt: str, docs: DataFrame, pages: DataFrame, control: DataFrame):
    """An entity's recorded pages as landing rows, columns from its metadata or its pages."""
    declared = M.entity_properties(docs).where(F.col("ENTITY_ID") == entity_id).orderBy("POSITION")
    collisions = M.name_collisions(declared).limit(1).collect()
    if collisions:
        raise ValueError(f"declared names collide without case: {collisions[0].NAMES}")
    fields = landed_fields(r.NAME for r in declared.select("NAME").collect())
    if not fields:
        log.warning("entity %s has no usable metadata; its columns stay text", entity_id)
        p = P.with_formats(pages, control).where((F.col("ENTITY_ID") == entity_id) & (F.col("HTTP_STATUS") == 200))
        conformed = S.conformed_fields(P.records(P.latest_copies(p)))
        firsts = conformed.groupBy("FIELD").agg(F.min(F.struct("AUDIT_ID", "POSITION")).alias("_f")).orderBy("_f")
        fields = landed_fields(r.FIELD for r in firsts.collect())
    return landing_records(pages, control, entity_id, fields), list(fields)


def replication_run(spark: SparkSession, folder: str, instance: str = "ERPCORE_P01") -> DataFrame:
    """A scheduled run for one source instance over its recorded responses.

    Claims the instance's active idle entities, replicates each in execution order from its
    pages, records every outcome in the control table and closes the run with a job status.
    Returns one row per attempted entity with the run's status.
    """
    workdir = scratch_dir(spark, "run")
    run_guid, started = str(uuid.uuid4()), _now()
    control = read_table(spark, folder, FEED_ENTITIES)
    pages = read_table(spark, folder, RESPONSE_PAGES)
    docs = read_table(spark, folder, METADATA_DOCS)
    marked, claimed = CT.claim(control, instance, run_guid, started)
    marked.write.mode("overwrite").parquet(f"{workdir}/control_claimed")
    settings = CT.normalized_settings(control)
    plan = claimed.select("ENTITY_ID", "SOURCE_INSTANCE", "RUN_ORDER").join(
        settings.select("ENTITY_ID", "SOURCE_INSTANCE", "SOURCE_TYPE", "RESPONSE_FORMAT", "BUSINESS_KEYS", "REJECT_REASON",
                        "ARCHIVE_ENABLED", "ARCHIVE_OVERWRITE", "DELETE_AFTER_ARCHIVE"),
        ["ENTITY_ID", "SOURCE_INSTANCE"], "left",
    ).orderBy("RUN_ORDER").collect()
    audit_id = pages.select(F.max("AUDIT_ID")).first()[0] or 0
    results, orders = [], []
    for e in plan:
        t0 = _now()
        try:
            if e.REJECT_REASON:
                raise ValueError(f"control row rejected: {e.REJECT_REASON}")
            if e.RESPONSE_FORMAT not in decoders.KNOWN_FORMATS:
                raise ValueError(f"unknown response format: {e.RESPONSE_FORMAT}")
            chosen, failed_runs = fetched_pages(pages, control, e.ENTITY_ID, e.SOURCE_TYPE)
            for run, reason in failed_runs:
                log.warning("entity %s: recorded run %s not landed: %s", e.ENTITY_ID, run, reason)
            landed, fields = _page_landing(spark, folder, e.ENTITY_ID, e.RESPONSE_FORMAT, docs, chosen, control)
            props = M.entity_properties(docs).where(F.col("ENTITY_ID") == e.ENTITY_ID)
            types = {landed_name(r.NAME): r.EDM_TYPE for r in props.collect()}
            columns = [(f, spark_type_for_edm(types.get(f)), True) for f in fields if f != "AUDIT_ID"] + [("AUDIT_ID", "bigint", False)]
            keys = [k for k in (e.BUSINESS_KEYS or [])]
            links = P.page_links(chosen, control)
            last = links.where(F.col("DELTA_LINK").isNotNull()).orderBy(F.col("AUDIT_ID").desc(), F.col("PAGE_NO").desc()).first()
            result = replicate(spark, workdir, e.ENTITY_ID, e.SOURCE_INSTANCE, keys, landed,
                               _empty_typed(spark, columns), columns, last.DELTA_LINK if last else None,
                               e.ARCHIVE_ENABLED, e.ARCHIVE_OVERWRITE, e.DELETE_AFTER_ARCHIVE)
        except Exception as exc:
            log.warning("entity %s failed: %s", e.ENTITY_ID, exc)
            result = EntityResult(e.ENTITY_ID, e.SOURCE_INSTANCE, 2, f"{type(exc).__name__}: {exc}", 0, None, None, t0, _now())
        results.append(result)
        orders.append(e.RUN_ORDER)
    outcomes = outcomes_frame(spark, results, run_guid, audit_id)
    CT.apply_outcomes(marked, outcomes).write.mode("overwrite").parquet(f"{workdir}/control")
    failed = sum(1 for r in results if r.status != 0)
    job_status = 1 if failed == 0 else 2
    order = spark.createDataFrame(list(zip([r.entity_id for r in results], orders)), "ENTITY_ID bigint, RUN_ORDER int")
    return outcomes.join(order, "ENTITY_ID").select(
        "RUN_GUID", "AUDIT_ID", "ENTITY_ID", "SOURCE_INSTANCE", "RUN_ORDER", "RUNNING_STATUS", "ERROR_MESSAGE",
        "ROWS_LANDED", "DELTA_URL", F.lit(job_status).alias("JOB_STATUS"),
    )


def purge_landing(spark: SparkSession, folder: str, keep_newest: int = 2) -> DataFrame:
    """Retention of the inspection landing: only the newest runs stay listed as live."""
    target = scratch_dir(spark, "live-runs") + "/landed_answers"
    return TB.retain_runs(spark, landing_scan(spark, folder), target, keep_newest=keep_newest)


def landing_write(spark: SparkSession, folder: str, rewrite_lowest: int = 3) -> DataFrame:
    """Land every change batch, land the lowest runs once more, and read the landing back.

    Writing a run again replaces its partition, so the landing holds each row exactly as
    often as the input.
    """
    path = scratch_dir(spark, "landing") + "/change_rows"
    changes = read_table(spark, folder, CHANGE_ROWS)
    landing.write_batches(changes, path)
    lowest = changes.select("AUDIT_ID").distinct().orderBy("AUDIT_ID").limit(rewrite_lowest)
    landing.write_batches(changes.join(lowest, "AUDIT_ID", "left_semi").select(*changes.columns), path)
    return landing.read_batches(spark, path, [c for c in changes.columns if c != "AUDIT_ID"])
