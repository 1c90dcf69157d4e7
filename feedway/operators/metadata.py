"""EDMX metadata: declared properties per entity and the typed column list of a landed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedway.functions.casts import spark_type_for_edm_col
from feedway.functions.names import decode_name_col
from feedway.operators import decoders
from feedway.session import ensure_importable

DEFAULT_ENTITY_TYPE = "Data"


def declared_properties(docs: DataFrame) -> DataFrame:
    """Every Property of every entity type in the fetched (status 200, well-formed) documents."""
    ensure_importable(docs.sparkSession)
    d = docs.where(F.col("HTTP_STATUS") == 200).withColumn("_d", decoders.decode_edmx_docs(F.col("BODY")))
    d = d.where(F.col("_d.ok"))
    p = d.select("ENTITY_ID", F.explode("_d.properties").alias("p"))
    return p.select(
        "ENTITY_ID",
        F.col("p.entity_type").alias("ENTITY_TYPE"),
        F.col("p.position").alias("POSITION"),
        F.col("p.raw_name").alias("RAW_NAME"),
        decode_name_col(F.col("p.raw_name")).alias("NAME"),
        F.col("p.edm_type").alias("EDM_TYPE"),
        F.coalesce(F.col("p.nullable") != "false", F.lit(True)).alias("NULLABLE"),
    )


def entity_properties(docs: DataFrame, entity_type: str = DEFAULT_ENTITY_TYPE) -> DataFrame:
    """One row per (ENTITY_ID, NAME) of entity type ``entity_type``; a repeated name keeps its
    last declaration.  POSITION is the declaration order of the kept declarations."""
    p = declared_properties(docs).where(F.col("ENTITY_TYPE") == entity_type)
    last = p.groupBy("ENTITY_ID", "NAME").agg(
        F.max_by(F.struct("POSITION", "RAW_NAME", "EDM_TYPE", "NULLABLE"), "POSITION").alias("_p")
    )
    return last.select("ENTITY_ID", "NAME", "_p.RAW_NAME", "_p.EDM_TYPE", "_p.NULLABLE", F.col("_p.POSITION").alias("POSITION"))


def metadata_failures(docs: DataFrame) -> DataFrame:
    """Entities whose metadata could not be used; their columns stay text."""
    ensure_importable(docs.sparkSession)
    d = docs.withColumn("_d", F.when(F.col("HTTP_STATUS") == 200, decoders.decode_edmx_docs(F.col("BODY"))))
    reason = F.when(F.col("HTTP_STATUS") != 200, F.concat(F.lit("http "), F.col("HTTP_STATUS").cast("string"))) \
        .when(~F.col("_d.ok"), F.col("_d.error"))
    return d.select("ENTITY_ID", "METADATA_URL", reason.alias("REASON")).where(F.col("REASON").isNotNull())


def name_collisions(props: DataFrame) -> DataFrame:
    """Declared names of one entity that are equal once lower-cased (as a case-blind engine sees them)."""
    folded = props.select("ENTITY_ID", "NAME", F.lower("NAME").alias("FOLDED")).distinct()
    g = folded.groupBy("ENTITY_ID", "FOLDED").agg(F.array_sort(F.collect_set("NAME")).alias("NAMES"))
    return g.where(F.size("NAMES") > 1)


def landed_column_types(landed_columns: DataFrame, props: DataFrame, keys: DataFrame) -> DataFrame:
    """Typed column list of landed entities.

    ``landed_columns``: (ENTITY_ID, POSITION, COLUMN_NAME) in table order;
    ``props``: :func:`entity_properties`; ``keys``: (ENTITY_ID, KEYS array<string>).
    A landed column matches a property whose decoded name equals it with spaces read as '_'.
    """
    cols = landed_columns.where(F.lower("COLUMN_NAME") != "__metadata")
    w = Window.partitionBy("ENTITY_ID").orderBy("POSITION")
    cols = cols.withColumn("POSITION", F.row_number().over(w))
    m = props.select("ENTITY_ID", F.replace("NAME", F.lit(" "), F.lit("_")).alias("COLUMN_NAME"), "EDM_TYPE", "NULLABLE", "POSITION")
    m = m.groupBy("ENTITY_ID", "COLUMN_NAME").agg(F.max_by(F.struct("EDM_TYPE", "NULLABLE"), "POSITION").alias("_m"))
    j = cols.join(m, ["ENTITY_ID", "COLUMN_NAME"], "left").join(keys, "ENTITY_ID", "left")
    is_audit = F.col("COLUMN_NAME") == "AUDIT_ID"
    return j.select(
        "ENTITY_ID", F.col("POSITION").cast("int").alias("POSITION"), "COLUMN_NAME",
        F.col("_m.EDM_TYPE").alias("EDM_TYPE"),
        F.when(is_audit, "bigint").otherwise(spark_type_for_edm_col(F.col("_m.EDM_TYPE"))).alias("SPARK_TYPE"),
        F.coalesce(F.col("_m.NULLABLE"), F.lit(True)).alias("NULLABLE"),
        F.coalesce(F.array_contains(F.col("KEYS"), F.col("COLUMN_NAME")), F.lit(False)).alias("IS_KEY"),
    )
