"""All full extracts of an entity as one history: each record once, with the runs that held it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedway.operators.cdc import AUDIT_ID, q

SPAN = ("COPIES", "FIRST_AUDIT_ID", "LAST_AUDIT_ID", "IS_CURRENT")


def record_history(landed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per record and unbroken series of extracts that hold it equally often.

    Copies are counted first, so a record has at most one row per extract after that.
    """
    runs = landed.select(AUDIT_ID).distinct().withColumn("_no", F.row_number().over(Window.orderBy(AUDIT_ID)))  # a row per extract
    newest = runs.agg(F.max(AUDIT_ID)).scalar()
    held = landed.groupBy(*[q(f) for f in fields], AUDIT_ID).agg(F.count("*").alias("COPIES")).join(runs, AUDIT_ID)
    alike = Window.partitionBy(*[q(f) for f in fields], "COPIES").orderBy("_no")
    series = held.withColumn("_series", F.col("_no") - F.row_number().over(alike))
    spans = series.groupBy(*[q(f) for f in fields], "COPIES", "_series").agg(F.min(AUDIT_ID).alias("FIRST_AUDIT_ID"), F.max(AUDIT_ID).alias("LAST_AUDIT_ID"))
    return spans.select(*[q(f) for f in fields], "COPIES", "FIRST_AUDIT_ID", "LAST_AUDIT_ID", (F.col("LAST_AUDIT_ID") == newest).alias("IS_CURRENT"))


def extended_history(history: DataFrame, extract: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The history with one more extract, newer than all in it; only current rows meet the new records."""
    run = extract.agg(F.max(AUDIT_ID)).scalar()
    columns = [q(f) for f in fields]
    new = extract.groupBy(*columns).agg(F.count("*").alias("COPIES")).select(*columns, "COPIES", F.lit(None).cast("bigint").alias("FIRST_AUDIT_ID"), run.alias("LAST_AUDIT_ID"), F.lit(True).alias("_new"))
    open_ = history.where("IS_CURRENT").select(*columns, *SPAN[:3], F.lit(False).alias("_new"))
    met = open_.unionByName(new).groupBy(*columns, "COPIES").agg(
        F.coalesce(F.min("FIRST_AUDIT_ID"), F.max("LAST_AUDIT_ID")).alias("FIRST_AUDIT_ID"), F.max("LAST_AUDIT_ID").alias("LAST_AUDIT_ID"), F.max("_new").alias("IS_CURRENT"))
    return history.where("not IS_CURRENT").select(*columns, *SPAN).unionByName(met)
