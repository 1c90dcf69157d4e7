"""Jobs over the landed change feed of the sales-document entity and its replica.

The entity's change batches are ``change_rows`` (all text, one batch per AUDIT_ID) and its
current replica is ``replica_rows`` (typed).  Business keys are SALES_DOC and ITEM_NO,
compared as exact text, with NULL parts grouping together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedway.functions import casts
from feedway.operators import cdc
from feedway.operators.cdc import q
from feedway.operators.ordered import sequence_within_keys
from feedway.session import scratch_dir
from feedway.sources.replica_store import ReplicaStore
from feedway.tables import CHANGE_ROWS, REPLICA_ROWS, read_table

CHANGE_KEYS = ("SALES_DOC", "ITEM_NO")
CARRIED = ["SALES_DOC", "ITEM_NO", "AUDIT_ID", "ODQ_ENTITYCNTR"]


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHANGE_ROWS)


def _replica(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPLICA_ROWS)


def median_run(changes: DataFrame):
    """The run at 1-based position ceil(n/2) of the n distinct AUDIT_IDs, as a scalar."""
    runs = changes.select("AUDIT_ID").distinct()
    return runs.select(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY AUDIT_ID)")).scalar()


# ---- casts of landed text -------------------------------------------------------------

def cast_string_report(spark: SparkSession, folder: str) -> DataFrame:
    c = _changes(spark, folder)
    return c.select(
        *CARRIED,
        casts.cast_string("DESCRIPTION").alias("DESCRIPTION_TEXT"),
        casts.cast_string(q("__metadata")).alias("METADATA_TEXT"),
        casts.cast_string("AUDIT_ID").alias("AUDIT_TEXT"),
    )


def cast_integer_report(spark: SparkSession, folder: str) -> DataFrame:
    return _changes(spark, folder).select(*CARRIED, casts.cast_integer("PRIORITY").alias("PRIORITY_INT"))


def cast_decimal_report(spark: SparkSession, folder: str) -> DataFrame:
    return _changes(spark, folder).select(*CARRIED, casts.cast_decimal("NET_VALUE").alias("NET_VALUE_DEC"))


def cast_double_report(spark: SparkSession, folder: str) -> DataFrame:
    return _changes(spark, folder).select(*CARRIED, casts.cast_double("QUANTITY").alias("QUANTITY_DBL"))


def cast_boolean_report(spark: SparkSession, folder: str) -> DataFrame:
    return _changes(spark, folder).select(*CARRIED, casts.cast_boolean("REJECTED").alias("REJECTED_BOOL"))


def cast_timestamp_report(spark: SparkSession, folder: str) -> DataFrame:
    return _changes(spark, folder).select(*CARRIED, casts.cast_timestamp("CHANGED_ON").alias("CHANGED_ON_TS"))


def drop_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows without the per-record __metadata envelope."""
    return cdc.without_metadata(_changes(spark, folder))


# ---- latest change and merge ----------------------------------------------------------

def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.latest_per_key(_changes(spark, folder), CHANGE_KEYS)


def cdc_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the latest change per key and switch the replica kept in ``target`` to the result.

    A fresh target (by default a scratch folder) starts from the folder's replica.
    """
    store = ReplicaStore(spark, target or scratch_dir(spark, "replica"))
    changes = _changes(spark, folder)
    merged = cdc.cdc_merge(store.current(_replica(spark, folder)), changes, CHANGE_KEYS)
    store.publish(merged, changes.select(F.max("AUDIT_ID")).first()[0], CHANGE_KEYS, CHANGE_KEYS)
    return store.current()


def stale_guarded_merge(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.cdc_merge(_replica(spark, folder), _changes(spark, folder), CHANGE_KEYS, guard_stale=True)


def replica_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The replica after the batches up to the median run only."""
    changes = _changes(spark, folder)
    upto = changes.where(F.col("AUDIT_ID") <= median_run(changes))
    return cdc.cdc_merge(_replica(spark, folder), upto, CHANGE_KEYS)


def replica_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys inserted, updated, deleted and unchanged by the merge; all four classes listed."""
    classes = cdc.cdc_merge_classes(_replica(spark, folder), _changes(spark, folder), CHANGE_KEYS)
    names = ["inserted", "updated", "deleted", "unchanged"]
    counts = classes.agg(*[F.count_if(F.col("CHANGE") == n).alias(n) for n in names])
    stack = "stack(4, " + ", ".join(f"'{n}', `{n}`" for n in names) + ") as (CHANGE, KEYS)"
    return counts.select(F.expr(stack))


# ---- history ----------------------------------------------------------------------------

def _versions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct change rows with their rank; ranks are unique within a key (a total order)."""
    return cdc.distinct_versions(_changes(spark, folder), CHANGE_KEYS)


def change_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's versions numbered in merge order, with the run that superseded each one.

    The last version of a key is the one without a next run (AUDIT_ID is never NULL).
    """
    v = sequence_within_keys(_versions(spark, folder), CHANGE_KEYS, "_rank", following={"NEXT_AUDIT_ID": "AUDIT_ID"})
    is_delete = F.coalesce(F.col("ODQ_CHANGEMODE") == "D", F.lit(False))
    return v.select(
        "SALES_DOC", "ITEM_NO", F.col("_SEQ").alias("VERSION_NO"), "AUDIT_ID", "ODQ_ENTITYCNTR", "ODQ_CHANGEMODE",
        "CHANGED_ON", "NET_VALUE", "NEXT_AUDIT_ID",
        is_delete.alias("IS_DELETE"),
        (F.col("NEXT_AUDIT_ID").isNull() & ~is_delete).alias("IS_CURRENT"),
    )


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Versions whose source change time is older than one delivered before them."""
    v = _versions(spark, folder).withColumn("CHANGED_ON_TS", casts.cast_timestamp("CHANGED_ON"))
    v = sequence_within_keys(v, CHANGE_KEYS, "_rank", running_max={"PREVIOUS_MAX": "CHANGED_ON_TS"})
    late = v.where(F.col("CHANGED_ON_TS") < F.col("PREVIOUS_MAX"))
    return late.select(
        "SALES_DOC", "ITEM_NO", "AUDIT_ID", "ODQ_ENTITYCNTR",
        F.col("CHANGED_ON_TS").alias("CHANGED_ON"), "PREVIOUS_MAX",
        F.timestamp_diff("SECOND", F.col("CHANGED_ON_TS"), F.col("PREVIOUS_MAX")).alias("LAG_SECONDS"),
    )


# ---- per-run and per-key profiles ---------------------------------------------------------

def change_mix_per_run(spark: SparkSession, folder: str) -> DataFrame:
    c = _changes(spark, folder)
    rows = c.groupBy(*[q(x) for x in c.columns]).agg(F.count(F.lit(1)).alias("_n"))
    mode = F.col("ODQ_CHANGEMODE")
    per_run = rows.groupBy("AUDIT_ID").agg(
        F.sum("_n").alias("ROWS"),
        F.sum(F.when(mode == "D", F.col("_n")).otherwise(0)).alias("DELETES"),
        F.sum(F.when(mode.isNull(), F.col("_n")).otherwise(0)).alias("NULL_MODE"),
        F.count_distinct(F.struct(*[q(k) for k in CHANGE_KEYS])).alias("KEYS"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return per_run.select(
        "AUDIT_ID", "ROWS", "DELETES", (F.col("ROWS") - F.col("DELETES")).alias("UPSERTS"),
        "NULL_MODE", "KEYS", (F.col("ROWS") - F.col("_distinct")).alias("REPEATS"),
    )


def _key_counts(c: DataFrame) -> DataFrame:
    per_run = c.groupBy(*[q(k) for k in CHANGE_KEYS], "AUDIT_ID").agg(F.count(F.lit(1)).alias("_n"))
    return per_run.groupBy(*[q(k) for k in CHANGE_KEYS]).agg(
        F.sum("_n").alias("CHANGES"), F.count(F.lit(1)).alias("RUNS")
    )


def hot_key_report(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` keys with the most changes: a top-k, so the limit is the feature."""
    c = _changes(spark, folder)
    total = c.select(F.count(F.lit(1))).scalar()
    order = [F.col("CHANGES").desc(), F.col("SALES_DOC").asc_nulls_first(), F.col("ITEM_NO").asc_nulls_first()]
    top_keys = _key_counts(c).orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return top_keys.select(
        F.row_number().over(w).alias("RANK"), "SALES_DOC", "ITEM_NO", "CHANGES",
        (F.col("CHANGES") / total).alias("SHARE"), "RUNS",
    )


def approx_hot_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all changes.

    Counting is a grouped count with map-side combine, so each task ships one partial count
    per key; the counts are exact, which is within any tolerance of the estimate.
    """
    c = _changes(spark, folder)
    total = c.select(F.count(F.lit(1))).scalar()
    counts = c.groupBy(*[q(k) for k in CHANGE_KEYS]).agg(F.count(F.lit(1)).alias("CHANGES_APPROX"))
    return counts.where(F.col("CHANGES_APPROX") >= total * F.lit(share))


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog distinct-key estimate per run, plus a total row with AUDIT_ID NULL."""
    c = _changes(spark, folder)
    key = F.struct(*[q(k) for k in CHANGE_KEYS])
    return c.rollup("AUDIT_ID").agg(
        F.count(F.lit(1)).alias("ROWS"), F.approx_count_distinct(key, 0.01).alias("KEYS_APPROX")
    )


def replica_key_check(spark: SparkSession, folder: str) -> DataFrame:
    r = _replica(spark, folder)
    rows = r.groupBy(*[q(x) for x in r.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(*[q(k) for k in CHANGE_KEYS]).agg(
        F.sum("_n").alias("ROWS"), (F.count(F.lit(1)) > 1).alias("DIFFERENT")
    )
    null_part = F.col("SALES_DOC").isNull() | F.col("ITEM_NO").isNull()
    return per_key.where(null_part | (F.col("ROWS") > 1)).select(
        "SALES_DOC", "ITEM_NO", "ROWS",
        F.when(null_part, "null_key").otherwise("duplicate").alias("ISSUE"), "DIFFERENT",
    )


def pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    """After a stop at the median run: batches still to apply and those already covered."""
    c = _changes(spark, folder)
    reached = median_run(c)
    per_run = c.groupBy("AUDIT_ID").agg(F.count(F.lit(1)).alias("ROWS"))
    stale = _replica(spark, folder).groupBy("AUDIT_ID").agg(F.count(F.lit(1)).alias("STALE_ROWS"))
    pending = F.col("AUDIT_ID") > reached
    w = Window.partitionBy(pending).orderBy("AUDIT_ID")
    out = per_run.join(stale, "AUDIT_ID", "left")
    return out.select(
        "AUDIT_ID", "ROWS", F.when(pending, "pending").otherwise("covered").alias("STATE"),
        F.when(pending, F.row_number().over(w)).alias("APPLY_ORDER"),
        F.coalesce(F.col("STALE_ROWS"), F.lit(0)).alias("STALE_ROWS"),
    )
