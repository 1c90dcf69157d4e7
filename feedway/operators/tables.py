"""Table maintenance: replica definition and constraint checks, archiving, batch comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedway.operators.cdc import q
from feedway.sources import landing
from feedway.tables import stored


def schema_from_columns(columns: Sequence[tuple[str, str, bool]]) -> T.StructType:
    """StructType from (name, spark type, nullable) triples."""
    return T.StructType([T.StructField(n, T._parse_datatype_string(t), bool(nullable)) for n, t, nullable in columns])


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty typed Parquet table at ``path`` if none exists; True when created."""
    if landing.path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


def constraint_violations(replica: DataFrame, required: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Checks a warehouse would not enforce: NOT NULL columns and the business key.

    'not_null:C' counts rows where C is NULL; 'primary_key' counts rows whose complete key is
    shared with another row.  Key multiplicities come from a grouped count, not a window.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & q(k).isNotNull()
    per_key = replica.where(has_key).groupBy(*[q(k) for k in keys]).agg(F.count(F.lit(1)).alias("_n"))
    dup = per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("v"))
    nulls = replica.agg(*[F.count_if(q(c).isNull()).alias(f"n{i}") for i, c in enumerate(required)]) if required else None
    out = dup.select(F.lit("primary_key").alias("CONSTRAINT_NAME"), F.col("v").cast("bigint").alias("VIOLATIONS"))
    if nulls is not None:
        stack = f"stack({len(required)}, " + ", ".join(f"'not_null:{c}', n{i}" for i, c in enumerate(required)) \
            + ") as (CONSTRAINT_NAME, VIOLATIONS)"
        out = nulls.select(F.expr(stack)).unionByName(out)
    return out


def archive(
    spark: SparkSession, source: DataFrame, archive_path: str, batches: DataFrame, overwrite: bool = True,
    retained_path: str | None = None,
) -> DataFrame:
    """Copy the chosen runs to an archive dataset partitioned by AUDIT_ID and verify the copy.

    ``batches`` holds the AUDIT_IDs to archive.  With ``overwrite`` a run's earlier copy is
    replaced; without it, runs already archived are left as they are.  Returns per run the
    rows in the source, the rows in the archive afterwards and whether they agree.

    Removing the source after archiving lists the runs that stay in ``retained_path`` (see
    :func:`live_rows`); runs whose copy could not be verified stay.
    """
    chosen = source.join(batches.select("AUDIT_ID").distinct(), "AUDIT_ID", "left_semi")
    if not overwrite and landing.path_exists(spark, archive_path):
        present = landing.landed_runs(spark, archive_path).select("AUDIT_ID")
        chosen = chosen.join(present, "AUDIT_ID", "left_anti")
    landing.write_batches(chosen.select(*[q(c) for c in source.columns]), archive_path)
    src = source.join(batches.select("AUDIT_ID").distinct(), "AUDIT_ID", "left_semi") \
        .groupBy("AUDIT_ID").agg(F.count(F.lit(1)).alias("SOURCE_ROWS"))
    arc = landing.landed_runs(spark, archive_path).withColumnRenamed("ROWS", "ARCHIVED_ROWS")
    j = src.join(arc, "AUDIT_ID", "left")
    archived = F.coalesce(F.col("ARCHIVED_ROWS"), F.lit(0))
    checks = j.select("AUDIT_ID", "SOURCE_ROWS", archived.alias("ARCHIVED_ROWS"),
                      (F.col("SOURCE_ROWS") == archived).alias("OK"))
    if retained_path is not None:
        done = checks.where("OK").select("AUDIT_ID")
        source.select("AUDIT_ID").distinct().join(done, "AUDIT_ID", "left_anti").write.mode("overwrite").parquet(retained_path)
    return checks


def live_rows(landed: DataFrame, runs_path: str) -> DataFrame:
    """The landed rows of the runs listed at ``runs_path``, those that retention or archiving left."""
    return landed.join(landed.sparkSession.read.parquet(runs_path), "AUDIT_ID", "left_semi").select(*[q(c) for c in landed.columns])


def retain_runs(spark: SparkSession, landed: DataFrame, target: str, keep_newest: int | None = None,
                audit_ids: Sequence[int] | None = None) -> DataFrame:
    """Retention for a landing dataset: list the runs to keep at ``target``, for :func:`live_rows`.

    The scope is either everything but the ``keep_newest`` newest runs or the runs in
    ``audit_ids``.  An unstated or empty scope is an error, never a purge of everything.  No kept
    row is written again; the removed runs' files are left for the owner of the storage to
    expire.  Returns the runs in scope with their row counts.
    """
    if keep_newest is None and audit_ids is None:
        raise ValueError("refusing to purge: no scope given")
    runs = landed.groupBy("AUDIT_ID").agg(F.count(F.lit(1)).alias("ROWS"))
    if keep_newest is not None:
        if keep_newest < 0:
            raise ValueError("refusing to purge: keep_newest must not be negative")
        rank = F.row_number().over(Window.orderBy(F.col("AUDIT_ID").desc()))
        scope = runs.withColumn("_rank", rank).where(F.col("_rank") > keep_newest).drop("_rank")
    else:
        scope = runs.where(F.col("AUDIT_ID").isin(list(audit_ids)))
    if scope.isEmpty():
        raise ValueError("refusing to purge: the scope holds no run")
    runs.join(scope, "AUDIT_ID", "left_anti").select("AUDIT_ID").write.mode("overwrite").parquet(target)
    return scope


def batch_delta(landed: DataFrame, row_id: str, compare: Sequence[str]) -> DataFrame:
    """Full-extract batches against the previous batch: rows new, same, changed and gone.

    Rows are identified by ``row_id`` (NULL-safe) and compared on ``compare`` (NULLs equal);
    each copy of a repeated id counts on its own.

    Every row stands once in its own batch and once, as an earlier one, in the next.  Equal rows
    and then rows with one id are counted together, so no batch is joined with another.
    """
    runs = landed.select("AUDIT_ID").distinct()
    runs = stored(runs.select("AUDIT_ID", F.lead("AUDIT_ID").over(Window.orderBy("AUDIT_ID")).alias("_next")), "runs")
    side = lambda run, now, before: F.struct(F.col(run).alias("run"), F.lit(now).alias("now"), F.lit(before).alias("before"))
    values = {f"_c{k}": q(c) for k, c in enumerate(compare)}
    rows = landed.join(runs, "AUDIT_ID").select(
        q(row_id).alias("_id"), *[c.alias(n) for n, c in values.items()], F.explode(F.array(side("AUDIT_ID", 1, 0), side("_next", 0, 1))).alias("_s"))
    counts = [F.sum(c).alias(c) for c in ("now", "before")]
    equal = rows.select("_id", *values, "_s.*").where("run is not null").groupBy("run", "_id", *values).agg(*counts)
    same = F.sum(F.when(F.col("before") > 0, F.col("now")).otherwise(0)).alias("same")
    of_id = equal.groupBy("run", "_id").agg(same, *counts)
    return of_id.groupBy(F.col("run").alias("AUDIT_ID")).agg(
        F.sum("now").alias("ROWS"), F.sum(F.when(F.col("before") == 0, F.col("now")).otherwise(0)).alias("NEW"), F.sum("same").alias("SAME"),
        F.sum(F.when(F.col("before") > 0, F.col("now") - F.col("same")).otherwise(0)).alias("CHANGED"),
        F.sum(F.when(F.col("now") == 0, F.col("before")).otherwise(0)).alias("GONE"))
