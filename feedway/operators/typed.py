"""Typed views over landed text, typed by the entity's metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedway.functions.casts import cast_for_spark_type
from feedway.operators.cdc import q


def typed_view(landed: DataFrame, spark_types: dict[str, str]) -> DataFrame:
    """Each landed column read through the cast of its type; unknown columns stay as landed.

    Bad text becomes NULL and no row is dropped; AUDIT_ID keeps its integer type.
    """
    cols = []
    for c in landed.columns:
        t = spark_types.get(c, "string")
        if c == "AUDIT_ID" or t == "string" or t == "bigint":
            cols.append(q(c))
        else:
            cols.append(cast_for_spark_type(q(c), t).alias(c))
    return landed.select(*cols)


def current_batch(landed: DataFrame) -> DataFrame:
    """The rows of the newest run (highest AUDIT_ID), repeats kept."""
    newest = landed.select(F.max("AUDIT_ID")).scalar()
    return landed.where(F.col("AUDIT_ID") == newest)


def cast_failures(landed: DataFrame, spark_types: dict[str, str]) -> DataFrame:
    """Per typed column: non-NULL texts, texts whose cast is NULL, and distinct failed texts."""
    typed = [c for c in landed.columns if spark_types.get(c, "string") not in ("string", "bigint") and c != "AUDIT_ID"]
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("COLUMN_NAME"), F.lit(spark_types[c]).alias("SPARK_TYPE"),
            q(c).alias("TEXT"), cast_for_spark_type(q(c), spark_types[c]).isNull().alias("FAILED"),
        )
        for c in typed
    ])
    e = landed.select(F.explode(cells).alias("c")).select("c.*").where(F.col("TEXT").isNotNull())
    per_text = e.groupBy("COLUMN_NAME", "SPARK_TYPE", "TEXT", "FAILED").agg(F.count(F.lit(1)).alias("_n"))
    return per_text.groupBy("COLUMN_NAME", "SPARK_TYPE").agg(
        F.sum("_n").alias("TEXT_VALUES"),
        F.sum(F.when(F.col("FAILED"), F.col("_n")).otherwise(0)).alias("FAILED"),
        F.count_if(F.col("FAILED")).alias("FAILED_DISTINCT"),
    )
