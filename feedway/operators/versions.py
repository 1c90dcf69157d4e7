"""Many runs applied to a replica at once, as if each had been merged on its own.

Merging run by run differs from one merge over all runs in two ways: a key that the replica
holds several times, that one run deletes and a later one adds, ends as one row; and each run's
change of a NULL key is inserted.  Neither needs a merge per run.  Each key's changes are reduced
to one winner per run, and the order of these winners says how many rows the key has after each
run.  One pass over them thus gives the last replica and the history of all versions before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedway.operators import cdc
from feedway.operators.cdc import AUDIT_ID, q

HISTORY_SCHEMA = "VERSION_NO int, APPLIED_AUDIT_ID bigint, ROWS bigint, INSERTED bigint, UPDATED bigint, DELETED bigint"


def _complete(keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, [q(k).isNotNull() for k in keys])


def run_winners(replica: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest change of each key in each run, typed like the replica, with its ``_delete`` flag."""
    return cdc.typed_latest(replica, changes, [*keys, AUDIT_ID])


def last_changes(winners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What is left to merge: a full key's last winner, and each one of a NULL key.

    ``_reset`` marks keys that some run deleted: their replica rows go before the winner is added.
    """
    columns = F.struct(*[q(c).alias(f"_c{i}") for i, c in enumerate(winners.columns)])
    last = winners.where(_complete(keys)).groupBy(*[q(k) for k in keys]).agg(F.max_by(columns, q(AUDIT_ID)).alias("_last"), F.max("_delete").alias("_reset"))
    full = last.select(*[F.col("_last").getField(f"_c{i}").alias(c) for i, c in enumerate(winners.columns)], "_reset")
    return full.unionByName(winners.where(~_complete(keys)).withColumn("_reset", F.lit(False)))


def merge_runs(replica: DataFrame, winners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The replica after each run was merged on its own, in the order of AUDIT_ID."""
    return cdc.merge_latest(replica, last_changes(winners, keys), keys)


def version_history(replica: DataFrame, winners: DataFrame, runs: DataFrame, keys: Sequence[str], version: int = 0) -> DataFrame:
    """One row for the replica as it is, numbered ``version``, and one for each of ``runs`` applied to it.

    Keys without NULL parts count as inserted, updated or deleted by whether the version before
    and the run's own version hold them.  A key has at most one winner per run, so even the
    busiest key has no more rows here than there are runs.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    same = reduce(Column.__and__, [q(k) == F.col(n) for k, n in zip(keys, names)])
    events = winners.where(_complete(keys)).select(*[q(k) for k in keys], AUDIT_ID, "_delete")
    held = replica.select(*[q(k).alias(n) for k, n in zip(keys, names)]).join(events.select(*[q(k) for k in keys]).distinct(), same, "left_semi")
    held = held.groupBy(*names).agg(F.count("*").alias("_held"))
    earlier = Window.partitionBy(*[q(k) for k in keys]).orderBy(AUDIT_ID)
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    events = events.join(held, same, "left").select(
        AUDIT_ID, "_delete", F.coalesce("_held", F.lit(0)).alias("_held"),
        F.lag("_delete").over(earlier).alias("_gone"), F.coalesce(F.max("_delete").over(before), F.lit(False)).alias("_reset"))
    had = F.when(F.col("_gone").isNull(), F.col("_held")).when(F.col("_gone"), 0).when(F.col("_reset") | (F.col("_held") == 0), 1).otherwise(F.col("_held"))
    has = F.when(F.col("_delete"), 0).when(F.col("_reset") | (F.col("_held") == 0), 1).otherwise(F.col("_held"))
    per_run = events.select(AUDIT_ID, had.alias("had"), has.alias("has")).groupBy(AUDIT_ID).agg(
        F.sum(F.col("has") - F.col("had")).alias("added"), F.count_if(F.expr("had = 0 and has > 0")).alias("INSERTED"),
        F.count_if(F.expr("had > 0 and has > 0")).alias("UPDATED"), F.count_if(F.expr("had > 0 and has = 0")).alias("DELETED"))
    loose = winners.where(~_complete(keys) & ~F.col("_delete")).groupBy(AUDIT_ID).agg(F.count("*").alias("loose"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    steps = runs.join(per_run, AUDIT_ID, "left").join(loose, AUDIT_ID, "left").select(
        AUDIT_ID, (zero("added") + zero("loose")).alias("added"), *[zero(c).alias(c) for c in ("INSERTED", "UPDATED", "DELETED")])
    start = replica.agg(F.count("*").alias("added")).select(F.lit(None).cast("bigint").alias(AUDIT_ID), "added", *[F.lit(0).cast("bigint").alias(c) for c in ("INSERTED", "UPDATED", "DELETED")])
    in_order = Window.orderBy(F.col(AUDIT_ID).asc_nulls_first())  # a row per run
    return start.unionByName(steps).select(
        (F.row_number().over(in_order) - 1 + version).cast("int").alias("VERSION_NO"), F.col(AUDIT_ID).alias("APPLIED_AUDIT_ID"),
        F.sum("added").over(in_order).alias("ROWS"), "INSERTED", "UPDATED", "DELETED")
