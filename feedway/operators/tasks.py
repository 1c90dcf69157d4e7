"""Entities replicated under their own settings, all in one job.

Each entity's task names its business keys, what orders the changes of a key and what marks a
deletion.  Records of all entities stay maps of text until the end, so one aggregation ranks them
all: the ranking values are read by each column's declared type and compared field by field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedway.functions import casts
from feedway.operators import cdc

TASK_SCHEMA = (
    "struct<entity:struct<source_type:string,pool_id:int,order_id:int,business_keys:array<string>,"
    "dedup:struct<order_by:string,change_mode_column:string,delete_value:string>>,"
    "source:struct<credential:string,response_format:string,urls:struct<init:string>>,"
    "bronze:struct<archive:struct<enabled:boolean,overwrite:boolean,delete_source_blob_after_archive:boolean>>>"
)
#: Types that ranking values are compared by, each in its own field.
RANKED_TYPES = {"decimal(38,0)": casts.cast_integer, "decimal(38,10)": casts.cast_decimal, "double": casts.cast_double,
                "timestamp_ntz": casts.cast_timestamp, "boolean": casts.cast_boolean}


def task_settings(docs: DataFrame) -> DataFrame:
    """One row per entity: source, business keys, ranking, deletion mark and archive settings.

    ``ORDER_BY`` is NULL where the task leaves it out and empty where the run alone decides.
    """
    t = F.from_json("TASK_JSON", TASK_SCHEMA)
    entity, source, archive = t["entity"], t["source"], t["bronze"]["archive"]
    text = entity["dedup"]["order_by"]
    listed = F.when(text.startswith("["), F.from_json(text, "array<string>")).otherwise(F.array(text))
    name = lambda c: F.regexp_replace(casts.trimmed(c), r"(?i)\s+DESC$", "")
    return docs.select(
        "ENTITY_ID", entity["source_type"].alias("SOURCE_TYPE"), source["response_format"].alias("RESPONSE_FORMAT"),
        source["credential"].alias("CREDENTIAL"), source["urls"]["init"].alias("INIT_URL"), entity["pool_id"].alias("POOL_ID"), entity["order_id"].alias("ORDER_ID"),
        F.coalesce(entity["business_keys"], F.array().cast("array<string>")).alias("BUSINESS_KEYS"),
        F.when(text.isNotNull(), F.transform(listed, name)).alias("ORDER_BY"),
        F.coalesce(entity["dedup"]["change_mode_column"], F.lit(cdc.DEFAULT_MODE)).alias("MODE_COLUMN"),
        F.coalesce(entity["dedup"]["delete_value"], F.lit(cdc.DEFAULT_DELETE)).alias("DELETE_VALUE"),
        F.coalesce(archive["enabled"], F.lit(False)).alias("ARCHIVE_ENABLED"),
        F.coalesce(archive["overwrite"], F.lit(True)).alias("ARCHIVE_OVERWRITE"),
        F.coalesce(archive["delete_source_blob_after_archive"], F.lit(False)).alias("DELETE_AFTER_ARCHIVE"))


def declared_types(properties: DataFrame) -> DataFrame:
    """(ENTITY_ID, TYPES): the Spark type of each declared property by its name."""
    return properties.groupBy("ENTITY_ID").agg(F.map_from_entries(F.collect_list(
        F.struct("NAME", casts.spark_type_for_edm_col(F.col("EDM_TYPE"))))).alias("TYPES"))


def record_fields(records: DataFrame) -> DataFrame:
    """(ENTITY_ID, FIELDS): the names of all fields that an entity's records have, in order."""
    names = records.select("ENTITY_ID", F.explode(F.map_keys("RECORD")).alias("FIELD")).distinct()
    return names.groupBy("ENTITY_ID").agg(F.array_sort(F.collect_list("FIELD")).alias("FIELDS"))


def comparable(text: Column, kind: Column) -> Column:
    """A ranking value as a struct that orders like the values of its type, NULL above all."""
    typed = {t: F.when(kind == t, cast(text)) for t, cast in RANKED_TYPES.items()}
    plain = F.when(~kind.isin(list(RANKED_TYPES)), text)
    values = [*typed.values(), plain]
    missing = reduce(Column.__and__, [v.isNull() for v in values])
    return F.struct(missing.alias("missing"), *[v.alias(f"v{i}") for i, v in enumerate(values)])


def clean_record(record: Column, *left_out: str) -> Column:
    """The record's fields that have a value, without the service's envelope."""
    return F.map_filter(record, lambda k, v: v.isNotNull() & ~k.isin(cdc.METADATA_FIELD, *left_out))


def current_records(records: DataFrame, settings: DataFrame, types: DataFrame) -> DataFrame:
    """(ENTITY_ID, AUDIT_ID, RECORD): what each entity's replica holds after all landed runs.

    With business keys that is the latest record of each key, NULL parts alike, unless it marks
    a deletion; without, all records of the newest run.  Ranking: run, then the entity's order
    columns, then the greatest texts in the order of field names.
    """
    settings = settings.join(types, "ENTITY_ID", "left").join(record_fields(records), "ENTITY_ID", "left")
    settings = settings.withColumn("FIELDS", F.coalesce("FIELDS", F.array().cast("array<string>")))
    joined = records.join(settings, "ENTITY_ID")
    keyless = joined.where(F.size("BUSINESS_KEYS") == 0).select("ENTITY_ID", "AUDIT_ID", "RECORD")
    newest = keyless.groupBy("ENTITY_ID").agg(F.max("AUDIT_ID").alias("AUDIT_ID"))
    keyless = keyless.join(newest, ["ENTITY_ID", "AUDIT_ID"], "left_semi")

    of = lambda name: F.try_element_at("RECORD", name)
    kind = lambda name: F.coalesce(F.try_element_at("TYPES", name), F.lit("string"))
    counter = F.lit(cdc.DEFAULT_COUNTER)
    order = F.when(F.col("ORDER_BY").isNull(), F.array(comparable(of(counter), F.lit("decimal(38,10)")))).otherwise(
        F.transform("ORDER_BY", lambda c: comparable(of(c), kind(c))))
    gone = F.coalesce(of(F.col("MODE_COLUMN")) == F.col("DELETE_VALUE"), F.lit(False))
    rank = F.struct("AUDIT_ID", order.alias("order"), F.transform("FIELDS", of).alias("texts"), gone.alias("gone"))
    keyed = joined.where(F.size("BUSINESS_KEYS") > 0).groupBy("ENTITY_ID", F.transform("BUSINESS_KEYS", of).alias("KEY")).agg(F.max(rank).alias("r"))
    keyed = keyed.where(~F.col("r.gone")).join(settings.select("ENTITY_ID", "FIELDS"), "ENTITY_ID")
    record = F.map_filter(F.map_from_arrays("FIELDS", "r.texts"), lambda k, v: v.isNotNull())
    return keyless.unionByName(keyed.select("ENTITY_ID", "r.AUDIT_ID", record.alias("RECORD")))
