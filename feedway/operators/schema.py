"""Field lists of extractions: union of fields in order of first appearance, and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN = ["ENTITY_ID", "AUDIT_ID"]


def record_fields(records: DataFrame) -> DataFrame:
    """One row per (record, field) with the field's position in the record; __metadata left out."""
    e = records.select(
        *RUN, "PAGE_NO", "PAGE_ID", "ROW_NO",
        F.posexplode(F.map_entries("RECORD")).alias("FIELD_POS", "_e"),
    )
    e = e.select(*RUN, "PAGE_NO", "PAGE_ID", "ROW_NO", "FIELD_POS",
                 F.col("_e.key").alias("FIELD"), F.col("_e.value").alias("VALUE"))
    return e.where(F.col("FIELD") != "__metadata")


def conformed_fields(records: DataFrame) -> DataFrame:
    """Per run: each field once, numbered by first appearance, with its filled count.

    The per-field aggregation is partial, so a hot entity's records are reduced in the map
    tasks; only the distinct field list of a run meets in one window.
    """
    f = record_fields(records)
    per_field = f.groupBy(*RUN, "FIELD").agg(
        F.min(F.struct("PAGE_NO", "PAGE_ID", "ROW_NO", "FIELD_POS")).alias("_first"),
        F.count("VALUE").alias("FILLED"),
    )
    w = Window.partitionBy(*RUN).orderBy("_first")
    fold = Window.partitionBy(*RUN, F.lower("FIELD"))
    return per_field.select(
        *RUN, "FIELD", F.row_number().over(w).alias("POSITION"), "FILLED",
        (F.count(F.lit(1)).over(fold) > 1).alias("COLLIDES"),
    )


def drift(fields: DataFrame) -> DataFrame:
    """Fields added or removed between consecutive runs (by AUDIT_ID) of each entity."""
    runs = fields.select(*RUN).distinct()
    w = Window.partitionBy("ENTITY_ID").orderBy("AUDIT_ID")
    pairs = runs.select(*RUN, F.lag("AUDIT_ID").over(w).alias("PREVIOUS_AUDIT_ID")).where(
        F.col("PREVIOUS_AUDIT_ID").isNotNull()
    )
    cur = fields.select(*RUN, "FIELD")
    prev = fields.select("ENTITY_ID", F.col("AUDIT_ID").alias("PREVIOUS_AUDIT_ID"), "FIELD")
    cur_p = cur.join(pairs, RUN)
    added = cur_p.join(prev, ["ENTITY_ID", "PREVIOUS_AUDIT_ID", "FIELD"], "left_anti").withColumn("CHANGE", F.lit("added"))
    prev_c = prev.join(pairs, ["ENTITY_ID", "PREVIOUS_AUDIT_ID"])
    removed = prev_c.join(cur, ["ENTITY_ID", "AUDIT_ID", "FIELD"], "left_anti").withColumn("CHANGE", F.lit("removed"))
    cols = ["ENTITY_ID", "AUDIT_ID", "FIELD", "CHANGE", "PREVIOUS_AUDIT_ID"]
    return added.select(*cols).unionByName(removed.select(*cols))
