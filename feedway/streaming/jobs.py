"""Streaming variants of the replication jobs.

Each job reads its input table as a file stream, keeps its progress in a checkpoint and its
results in Parquet under a work folder, and is safe to stop and restart: every sink write is
idempotent for the micro-batch that produced it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedway.operators import control as CT, pages as P, runs as R, versions
from feedway.operators.cdc import q
from feedway.plans.payloads import SALES_ENTITY, entity_field_names, landing_records
from feedway.sources import landing
from feedway.sources.replica_store import ReplicaStore
from feedway.streaming.common import drain, for_each_batch, table_stream
from feedway.tables import (
    CHANGE_ROWS, FEED_ENTITIES, LOG_LINES, METADATA_DOCS, REPLICA_ROWS, RESPONSE_PAGES, RUN_OUTCOMES, read_table, stored,
)


def _null_safe_equal(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[f"`{c}`"].eqNullSafe(right[f"`{c}`"]) for c in columns])


# ---- dedup of the landed change stream ----------------------------------------------------

def dedup_stream(spark: SparkSession, stream: DataFrame, workdir: str) -> DataFrame:
    """Each distinct change row once, whatever the micro-batches.

    A run's repeats lie within that run, so each micro-batch is de-duplicated on its own and
    then only against what earlier ones kept of the runs it touches: the state to compare with
    is bounded per AUDIT_ID, and a re-delivered run finds its rows already landed.  A micro-batch
    has one folder, whatever the number of its runs; one that runs again replaces it.  The folder's
    files tell their range of runs, so that those without a touched run are skipped.
    """
    sink = f"{workdir}/changes"
    cols = stream.columns
    kept = T.StructType([*stream.schema.fields, T.StructField("batch", T.LongType())])

    def land(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.distinct()
        if batch_id > 0 and landing.path_exists(spark, sink):
            runs = batch.select("AUDIT_ID").distinct()
            first, last = runs.agg(F.min("AUDIT_ID"), F.max("AUDIT_ID")).first()
            present = spark.read.schema(kept).parquet(sink).where((F.col("batch") < batch_id) & F.col("AUDIT_ID").between(first, last))
            present = present.join(runs, "AUDIT_ID", "left_semi").select(*[q(c) for c in cols])
            fresh = fresh.join(present, _null_safe_equal(fresh, present, cols), "left_anti")
        fresh.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    drain(for_each_batch(stream, land), f"{workdir}/checkpoint")
    return landing.read_batches(spark, sink, [c for c in cols if c != "AUDIT_ID"])


def dedup_changes(spark: SparkSession, folder: str, workdir: str) -> DataFrame:
    """The landed change stream without exact repeats (see :func:`dedup_stream`)."""
    return dedup_stream(spark, table_stream(spark, folder, CHANGE_ROWS), workdir)


# ---- continuous landing of fetched pages --------------------------------------------------

def land_pages(spark: SparkSession, folder: str, workdir: str, entity_id: int = SALES_ENTITY) -> DataFrame:
    """Land an entity's pages as they arrive; equal to the batch landing whatever the arrival.

    Pages are decoded once and kept by micro-batch and run first.  For every run a micro-batch
    touches, the run's landing partition is rebuilt from its stored pages (latest copy of each
    page number), so a retried page replaces its earlier copy.  A micro-batch that runs again
    replaces what it wrote.  Unusable pages go to a quarantine table with their PAGE_ID.
    """
    control = read_table(spark, folder, FEED_ENTITIES)
    fields = entity_field_names(spark, read_table(spark, folder, METADATA_DOCS), entity_id)
    store, target, quarantine = f"{workdir}/pages", f"{workdir}/landing", f"{workdir}/quarantine"
    stream = table_stream(spark, folder, RESPONSE_PAGES).where(F.col("ENTITY_ID") == entity_id)

    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = P.decoded(P.with_formats(batch, control)).drop("BODY")
        decoded.write.mode("overwrite").partitionBy("AUDIT_ID").parquet(f"{store}/batch={batch_id}")
        pages = spark.read.schema(T.StructType([*decoded.schema.fields, T.StructField("batch", T.LongType())])).parquet(store)
        arrived = pages.where(F.col("batch") == batch_id)
        P.quarantine(arrived, control).write.mode("overwrite").parquet(f"{quarantine}/BATCH_ID={batch_id}")
        pages = pages.join(arrived.select("AUDIT_ID").distinct(), "AUDIT_ID", "left_semi").dropDuplicates(["PAGE_ID"])
        landing.write_batches(landing_records(pages, control, entity_id, fields), target)

    drain(for_each_batch(stream, land), f"{workdir}/checkpoint")
    names = [f for f in fields if f != "AUDIT_ID"]
    if not landing.path_exists(spark, target):
        return spark.createDataFrame([], ", ".join(f"`{n}` string" for n in names) + ", AUDIT_ID bigint")
    return landing.read_batches(spark, target, names)


# ---- outcomes to the control table --------------------------------------------------------

def outcomes_to_control(spark: SparkSession, folder: str, workdir: str) -> DataFrame:
    """Apply outcomes to the control table as they arrive, independent of arrival order.

    The stream keeps, per entity, the outcome to apply and the last saved link as a stateful
    max-by aggregation (state bounded by the number of entities); every micro-batch rewrites
    the control table from the control rows and that state.
    """
    control = read_table(spark, folder, FEED_ENTITIES)
    out = f"{workdir}/control"
    per_entity = CT.latest_outcomes(table_stream(spark, folder, RUN_OUTCOMES))

    def publish(state: DataFrame, batch_id: int) -> None:
        CT.apply_outcomes_from_state(control, state).write.mode("overwrite").parquet(out)

    drain(for_each_batch(per_entity, publish, mode="complete"), f"{workdir}/checkpoint")
    return spark.read.parquet(out)


# ---- log monitor ---------------------------------------------------------------------------

def error_rate_windows(spark: SparkSession, folder: str, workdir: str) -> DataFrame:
    """Records and runs per level in ten-minute windows of log time.

    No watermark: every record counts however late it arrives, so the window state is kept
    (complete mode) and the distinct runs of a window are held as a set of run ids.
    """
    out = f"{workdir}/windows"
    recs = R.log_records(table_stream(spark, folder, LOG_LINES)).where(F.col("TS").isNotNull())
    agg = recs.groupBy(F.window("TS", "10 minutes").alias("w"), "LEVEL").agg(
        F.count(F.lit(1)).alias("RECORDS"), F.collect_set("GUID").alias("_runs")
    )

    def publish(state: DataFrame, batch_id: int) -> None:
        state.select(
            F.col("w.start").alias("WINDOW_START"), F.col("w.end").alias("WINDOW_END"), "LEVEL", "RECORDS",
            F.size("_runs").cast("bigint").alias("RUNS"),
        ).write.mode("overwrite").parquet(out)

    drain(for_each_batch(agg, publish, mode="complete"), f"{workdir}/checkpoint")
    return spark.read.parquet(out)


# ---- incremental sync of the replica -------------------------------------------------------

def sync_store(spark: SparkSession, changes: DataFrame, start: DataFrame, workdir: str, keys=("SALES_DOC", "ITEM_NO")) -> ReplicaStore:
    """Apply a stream of landed change batches to a replica, restartably, each run once and in order.

    What arrives is kept under ``workdir`` first, by run.  Only when the stream is drained are the
    runs above the highest one applied merged, all in one version: a run that came in several
    micro-batches is thus one batch, and one that comes late or again is skipped.  The version
    and its history are written in full and only then committed together with the highest run.
    """
    store, received = ReplicaStore(spark, f"{workdir}/replica"), f"{workdir}/received"

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("AUDIT_ID").parquet(f"{received}/batch={batch_id}")

    drain(for_each_batch(changes, keep), f"{workdir}/checkpoint")
    applied, first = store.applied_audit_id(), store.last_commit() is None
    fresh = spark.createDataFrame([], changes.schema)
    if landing.path_exists(spark, received):
        arrived = spark.read.schema(T.StructType([*changes.schema.fields, T.StructField("batch", T.LongType())])).parquet(received)
        fresh = arrived.select(*[q(c) for c in changes.columns]).where(F.lit(applied is None) | (F.col("AUDIT_ID") > F.lit(applied)))
    newest = fresh.select(F.max("AUDIT_ID")).first()[0]
    if newest is None and not first:
        return store
    replica = store.current(start)
    winners = stored(versions.run_winners(replica, fresh, keys), "run-winners")
    path = store.write(versions.merge_runs(replica, winners, keys))
    done = 0 if first else store.history().agg(F.max("VERSION_NO")).first()[0]
    history = versions.version_history(replica, winners, fresh.select("AUDIT_ID").distinct(), keys, done)
    store.write_history(history if first else history.where(F.col("VERSION_NO") > done), path)
    store.commit(path, newest)
    return store


def sync_replica(spark: SparkSession, changes: DataFrame, start: DataFrame, workdir: str, keys=("SALES_DOC", "ITEM_NO")) -> DataFrame:
    """The replica after :func:`sync_store`."""
    return sync_store(spark, changes, start, workdir, keys).current()


def incremental_sync(spark: SparkSession, folder: str, workdir: str) -> DataFrame:
    """The sales replica kept current from the landed change stream."""
    return sync_replica(spark, table_stream(spark, folder, CHANGE_ROWS), read_table(spark, folder, REPLICA_ROWS), workdir)


def replica_version_log(spark: SparkSession, folder: str, workdir: str) -> DataFrame:
    """What each run changed in the sales replica while it was kept current."""
    return sync_store(spark, table_stream(spark, folder, CHANGE_ROWS), read_table(spark, folder, REPLICA_ROWS), workdir).history()
