"""Jobs over recorded responses (``response_pages``) and fetched metadata (``metadata_docs``)."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from feedway.functions import control as C
from feedway.functions.names import decode_name_col, landed_name
from feedway.operators import decoders
from feedway.operators import metadata as M
from feedway.operators import pages as P
from feedway.operators import schema as S
from feedway.session import scratch_dir
from feedway.sources import replay
from feedway.tables import (
    CHANGE_ROWS, FEED_ENTITIES, LANDED_ANSWERS, METADATA_DOCS, RESPONSE_PAGES, read_table, stored,
)

log = logging.getLogger(__name__)

SALES_ENTITY = 3101
INSPECTION_ENTITY = 2001


def _pages(spark, folder):
    return read_table(spark, folder, RESPONSE_PAGES)


def _control(spark, folder):
    return read_table(spark, folder, FEED_ENTITIES)


def _docs(spark, folder):
    return read_table(spark, folder, METADATA_DOCS)


def _parsed(spark: SparkSession, folder: str, fmt: str, target: str | None) -> DataFrame:
    """Records of one format's pages.

    Pages are decoded once and written to ``target`` (by default a fresh scratch folder);
    those that cannot be used are listed in its table ``quarantine``.
    """
    target = target or scratch_dir(spark, "parsed")
    pages = P.with_formats(_pages(spark, folder), _control(spark, folder)).where(F.col("FORMAT") == fmt)
    P.decoded(pages).drop("BODY").write.parquet(f"{target}/pages")
    pages = spark.read.parquet(f"{target}/pages")
    P.unusable(pages).write.parquet(f"{target}/quarantine")
    return P.decoded_records(pages.where("HTTP_STATUS = 200"))


def parse_atom(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _parsed(spark, folder, "atom_xml_v3", target)


def parse_odata_v2(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _parsed(spark, folder, "odata_v2_json", target)


def parse_odata_v4(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _parsed(spark, folder, "odata_v4_json", target)


def parse_odata_delta(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _parsed(spark, folder, "odata_sap", target)


def quarantined_pages(spark: SparkSession, folder: str) -> DataFrame:
    return P.quarantine(_pages(spark, folder), _control(spark, folder))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    return P.page_links(_pages(spark, folder), _control(spark, folder))


def last_delta_link(spark: SparkSession, folder: str) -> DataFrame:
    """The link to save after each run: the last non-empty delta link in page order."""
    p = P.with_formats(_pages(spark, folder), _control(spark, folder)).where(
        F.col("FORMAT").isin(list(decoders.JSON_FORMATS)) & (F.col("HTTP_STATUS") == 200)
    )
    d = P.decoded(p).where(F.col("_d.ok") & F.col("_d.delta_link").isNotNull())
    best = d.groupBy(*P.RUN).agg(
        F.max_by(F.struct("PAGE_ID", F.col("_d.delta_link").alias("DELTA_LINK")),
                 F.struct("PAGE_NO", "FETCHED_AT", "PAGE_ID")).alias("_l")
    )
    return best.select(*P.RUN, "_l.PAGE_ID", "_l.DELTA_LINK")


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    p = P.with_formats(_pages(spark, folder), _control(spark, folder)).where(
        F.col("FORMAT").isin(list(decoders.KNOWN_FORMATS))
    )
    counts = P.latest_copies(P.page_row_counts(p))
    run = Window.partitionBy(*P.RUN)
    upto = run.orderBy("PAGE_NO").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        *P.PAGE_KEY, "ROWS",
        F.sum("ROWS").over(upto).alias("RUNNING_TOTAL"), F.sum("ROWS").over(run).alias("TOTAL"),
    )


def page_retry_dedup(spark: SparkSession, folder: str) -> DataFrame:
    p = _pages(spark, folder)
    g = p.groupBy(*P.PAGE_KEY).agg(
        F.count(F.lit(1)).alias("COPIES"),
        (F.count_distinct(F.struct(F.sha2("BODY", 256))) == 1).alias("SAME_BODY"),
        F.max_by("PAGE_ID", F.struct("FETCHED_AT", "PAGE_ID")).alias("KEPT_PAGE_ID"),
    )
    return g.where(F.col("COPIES") > 1)


def rest_scan(spark: SparkSession, folder: str) -> DataFrame:
    return replay.single_request(_pages(spark, folder), _control(spark, folder))


def offset_scan(spark: SparkSession, folder: str) -> DataFrame:
    return replay.offset_paging(_pages(spark, folder), _control(spark, folder))


def linked_scan(spark: SparkSession, folder: str) -> DataFrame:
    return replay.link_following(_pages(spark, folder), _control(spark, folder))


def _all_records(spark, folder):
    p = P.with_formats(_pages(spark, folder), _control(spark, folder)).where(
        F.col("FORMAT").isin(list(decoders.KNOWN_FORMATS)) & (F.col("HTTP_STATUS") == 200)
    )
    return P.records(p)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return S.conformed_fields(_all_records(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return S.drift(S.conformed_fields(_all_records(spark, folder)))


def parse_edmx(spark: SparkSession, folder: str) -> DataFrame:
    """Declared properties per entity; entities whose metadata failed are warned about (their columns stay text)."""
    docs = _docs(spark, folder)
    for r in M.metadata_failures(docs).collect():
        log.warning("entity %s: metadata unusable (%s); its columns stay text", r.ENTITY_ID, r.REASON)
    return M.entity_properties(docs).select("ENTITY_ID", "NAME", "RAW_NAME", "EDM_TYPE", "NULLABLE")


def metadata_failures(spark: SparkSession, folder: str) -> DataFrame:
    return M.metadata_failures(_docs(spark, folder))


def decode_names(spark: SparkSession, folder: str) -> DataFrame:
    raw = M.declared_properties(_docs(spark, folder)).select(F.col("RAW_NAME")).distinct()
    return raw.select("RAW_NAME", decode_name_col("RAW_NAME").alias("DECODED"))


def name_collision_check(spark: SparkSession, folder: str) -> DataFrame:
    return M.name_collisions(M.entity_properties(_docs(spark, folder)))


def metadata_coverage(spark: SparkSession, folder: str) -> DataFrame:
    received = conform_schema(spark, folder).select("ENTITY_ID", "FIELD").distinct().withColumn("_in_pages", F.lit(True))
    declared = M.entity_properties(_docs(spark, folder)).select(
        "ENTITY_ID", F.col("NAME").alias("FIELD"), "EDM_TYPE"
    ).withColumn("_in_meta", F.lit(True))
    entities = received.select("ENTITY_ID").distinct()
    j = received.join(declared, ["ENTITY_ID", "FIELD"], "full_outer").join(entities, "ENTITY_ID", "left_semi")
    return j.select(
        "ENTITY_ID", "FIELD",
        F.coalesce("_in_pages", F.lit(False)).alias("IN_PAGES"),
        F.coalesce("_in_meta", F.lit(False)).alias("IN_METADATA"),
        "EDM_TYPE",
    )


def entity_keys(control: DataFrame) -> DataFrame:
    return control.groupBy("ENTITY_ID").agg(F.first(C.key_list("KEY_COLUNS")).alias("KEYS"))


def landed_columns(spark: SparkSession, tables: dict[int, DataFrame]) -> DataFrame:
    """(ENTITY_ID, POSITION, COLUMN_NAME) from the schemas of landed tables."""
    rows = [(e, i + 1, c) for e, df in tables.items() for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, "ENTITY_ID bigint, POSITION int, COLUMN_NAME string")


def entity_schema(spark: SparkSession, folder: str, entities: list[int] | None = None) -> DataFrame:
    """Typed column list of the landed entities (all, or those in ``entities``)."""
    tables = {INSPECTION_ENTITY: read_table(spark, folder, LANDED_ANSWERS), SALES_ENTITY: read_table(spark, folder, CHANGE_ROWS)}
    if entities is not None:
        tables = {e: t for e, t in tables.items() if e in entities}
    docs = _docs(spark, folder).where(F.col("ENTITY_ID").isin(list(tables)))
    control = _control(spark, folder).where(F.col("ENTITY_ID").isin(list(tables)))
    return M.landed_column_types(landed_columns(spark, tables), M.entity_properties(docs), entity_keys(control))


def entity_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Typed column lists of the landed entities; each entity's replica table is created if absent."""
    from feedway.operators.tables import ensure_table, schema_from_columns

    schema = entity_schema(spark, folder)
    root = scratch_dir(spark, "replicas")
    columns: dict[int, list] = {}
    for r in schema.orderBy("ENTITY_ID", "POSITION").collect():
        columns.setdefault(r.ENTITY_ID, []).append((r.COLUMN_NAME, r.SPARK_TYPE, r.NULLABLE))
    for entity, cols in columns.items():
        ensure_table(spark, f"{root}/entity={entity}", schema_from_columns(cols))
    return schema


def landed_fields(names: Iterable[str]) -> dict[str, list[str]]:
    """Landed column name -> names under which records carry it, from declared or received names."""
    fields: dict[str, list[str]] = {}
    for name in names:
        fields.setdefault(landed_name(name), []).append(name)
    return fields


def entity_field_names(spark: SparkSession, docs: DataFrame, entity_id: int) -> dict[str, list[str]]:
    """Declared fields of one entity in declaration order (metadata, a few dozen names).

    Names that differ only in case can't be columns of one table, so such an entity is refused.
    """
    props = M.entity_properties(docs).where(F.col("ENTITY_ID") == entity_id).orderBy("POSITION")
    clashes = M.name_collisions(props).first()
    if clashes:
        raise ValueError(f"declared names collide without case: {clashes.NAMES}")
    return landed_fields(r.NAME for r in props.select("NAME").collect())


def landing_records(pages: DataFrame, control: DataFrame, entity_id: int, fields: dict[str, list[str]]) -> DataFrame:
    """An entity's records as landing rows: the declared fields as text, stamped with AUDIT_ID."""
    p = P.with_formats(pages, control).where((F.col("ENTITY_ID") == entity_id) & (F.col("HTTP_STATUS") == 200))
    recs = P.records(P.latest_usable_copies(p))
    value = lambda f: F.coalesce(*[F.col("RECORD").getItem(n) for n in dict.fromkeys([f, *fields[f]])])
    return recs.select(*[value(f).alias(f) for f in fields if f != "AUDIT_ID"], "AUDIT_ID")


def pages_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The sales entity's pages landed as batches partitioned by run; unusable pages quarantined."""
    from feedway.sources import landing

    control = _control(spark, folder)
    fields = entity_field_names(spark, _docs(spark, folder), SALES_ENTITY)
    root = scratch_dir(spark, "landing")
    pages = P.with_formats(_pages(spark, folder).where(F.col("ENTITY_ID") == SALES_ENTITY), control)
    pages = stored(P.decoded(pages).drop("BODY"), "decoded-pages")
    P.quarantine(pages, control).write.mode("overwrite").parquet(f"{root}/quarantine")
    rows = landing_records(pages, control, SALES_ENTITY, fields)
    seen = Observation("pages_to_landing")
    landing.write_batches(rows.observe(seen, F.count(F.lit(1)).alias("rows")), f"{root}/pages")
    if seen.get["rows"] == 0:
        return rows.limit(0)
    return landing.read_batches(spark, f"{root}/pages", [f for f in fields if f != "AUDIT_ID"])


def stamp_audit(spark: SparkSession, folder: str) -> DataFrame:
    pages = _pages(spark, folder).where(F.col("ENTITY_ID") == SALES_ENTITY)
    recs = P.parsed_records(pages, _control(spark, folder), "odata_sap")
    return P.stamp_run(recs).select("PAGE_ID", "ROW_NO", "AUDIT_ID", "RECORD")


def source_pushdown(spark: SparkSession, folder: str) -> DataFrame:
    """Push each keyed entity's column selection and ordering to the service.

    The first request of every entity carries $select and $orderby on its business keys (a
    stable order is what makes offset paging safe); the recorded records are projected the
    same way, which is what the service returns for the pushed request.
    """
    from feedway.functions.odata import key_options, with_options
    from feedway.operators.control import normalized_settings, request_plans

    control = _control(spark, folder)
    plans = request_plans(control).join(
        normalized_settings(control).select("ENTITY_ID", "SOURCE_INSTANCE", "BUSINESS_KEYS"),
        ["ENTITY_ID", "SOURCE_INSTANCE"],
    ).where(F.col("URL").isNotNull()).dropDuplicates(["ENTITY_ID"])
    pushed = plans.select(
        "ENTITY_ID", "BUSINESS_KEYS",
        with_options(F.col("URL"), key_options(F.col("BUSINESS_KEYS"))).alias("REQUEST_URL"),
    )
    recs = _all_records(spark, folder).join(pushed, "ENTITY_ID")
    keys = F.col("BUSINESS_KEYS")
    projected = F.when(F.size(keys) > 0, F.map_filter("RECORD", lambda k, v: F.array_contains(keys, k))) \
        .otherwise(F.col("RECORD"))
    return recs.select("ENTITY_ID", "AUDIT_ID", "PAGE_ID", "ROW_NO", "REQUEST_URL", projected.alias("RECORD"))
