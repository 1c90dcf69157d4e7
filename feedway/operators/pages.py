"""The page table: recorded (or fetched) HTTP responses, one row per page.

Columns: PAGE_ID, ENTITY_ID, AUDIT_ID (run), PAGE_NO, URL, HTTP_STATUS, FETCHED_AT, BODY.
Each entity's response format and source type come from the control table by ENTITY_ID
(NULL format means Atom, NULL source type a single-request REST source).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedway.operators import decoders
from feedway.session import ensure_importable

RUN = ["ENTITY_ID", "AUDIT_ID"]
PAGE_KEY = ["ENTITY_ID", "AUDIT_ID", "PAGE_NO"]


def entity_formats(control: DataFrame) -> DataFrame:
    """ENTITY_ID -> (FORMAT, SOURCE_TYPE) with the defaults applied; one row per entity."""
    per_entity = control.groupBy("ENTITY_ID").agg(
        F.first("RESPONSE_FORMAT", ignorenulls=False).alias("RESPONSE_FORMAT"),
        F.first("SOURCE_TYPE", ignorenulls=False).alias("SOURCE_TYPE"),
    )
    return per_entity.select(
        "ENTITY_ID",
        F.coalesce("RESPONSE_FORMAT", F.lit(decoders.ATOM_FORMAT)).alias("FORMAT"),
        F.coalesce("SOURCE_TYPE", F.lit("rest_api")).alias("SOURCE_TYPE"),
    )


def with_formats(pages: DataFrame, control: DataFrame) -> DataFrame:
    """Pages of configured entities with their FORMAT and SOURCE_TYPE, unless they have them already."""
    if "FORMAT" in pages.columns:
        return pages
    return pages.join(entity_formats(control), "ENTITY_ID", "inner")


def latest_copies(pages: DataFrame) -> DataFrame:
    """One page per (entity, run, page number): the latest fetch, ties by higher PAGE_ID.

    A grouped ``max_by`` keeps only one copy per key in each map task before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in pages.columns])
    best = pages.groupBy(*PAGE_KEY).agg(F.max_by(row, F.struct("FETCHED_AT", "PAGE_ID")).alias("_p"))
    return best.select(*[F.col("_p").getField(c).alias(c) for c in pages.columns])


def latest_usable_copies(pages: DataFrame) -> DataFrame:
    """One page per (entity, run, page number): the latest fetch whose body parses.

    Only page numbers are grouped; bodies stay where they are.
    """
    usable = decoded(pages).where("_d.ok").select(*PAGE_KEY, "PAGE_ID", "FETCHED_AT")
    best = usable.groupBy(*PAGE_KEY).agg(F.max_by("PAGE_ID", F.struct("FETCHED_AT", "PAGE_ID")).alias("PAGE_ID"))
    return pages.join(best.select("PAGE_ID"), "PAGE_ID", "left_semi").select(*pages.columns)


def decoded(pages: DataFrame) -> DataFrame:
    """Pages with their decoded payload in column ``_d`` (ok, error, records, links); decoded once only."""
    if "_d" in pages.columns:
        return pages
    ensure_importable(pages.sparkSession)
    return pages.withColumn("_d", decoders.decode_pages(F.col("BODY"), F.col("FORMAT"), F.col("URL")))


def records(pages: DataFrame) -> DataFrame:
    """One row per record of the pages, ROW_NO counting from 1 within the page."""
    return decoded_records(decoded(pages))


def decoded_records(pages: DataFrame) -> DataFrame:
    """The records of pages that are decoded already."""
    return pages.select(
        "PAGE_ID", "ENTITY_ID", "AUDIT_ID", "PAGE_NO",
        F.posexplode(F.col("_d.records")).alias("_pos", "RECORD"),
    ).select("PAGE_ID", "ENTITY_ID", "AUDIT_ID", "PAGE_NO", (F.col("_pos") + 1).alias("ROW_NO"), "RECORD")


def parsed_records(pages: DataFrame, control: DataFrame, fmt: str) -> DataFrame:
    """Records of the 200-status pages of entities whose format is ``fmt``."""
    p = with_formats(pages, control).where((F.col("FORMAT") == fmt) & (F.col("HTTP_STATUS") == 200))
    return records(p)


def quarantine(pages: DataFrame, control: DataFrame, formats=decoders.KNOWN_FORMATS) -> DataFrame:
    """Pages that cannot be used, with PAGE_ID and the reason (status or parse error)."""
    p = with_formats(pages, control).where(F.col("FORMAT").isin(list(formats)))
    return unusable(decoded(p))


def unusable(pages: DataFrame) -> DataFrame:
    """Of decoded pages those that cannot be used, with the reason."""
    reason = F.when(F.col("HTTP_STATUS") != 200, F.concat(F.lit("http "), F.col("HTTP_STATUS").cast("string"))) \
        .when(~F.col("_d.ok"), F.col("_d.error"))
    return pages.select("PAGE_ID", "ENTITY_ID", "AUDIT_ID", "PAGE_NO", reason.alias("REASON")).where(F.col("REASON").isNotNull())


def page_links(pages: DataFrame, control: DataFrame) -> DataFrame:
    """Per valid JSON page: record count, absolute next link and delta link."""
    p = with_formats(pages, control).where(
        F.col("FORMAT").isin(list(decoders.JSON_FORMATS)) & (F.col("HTTP_STATUS") == 200)
    )
    d = decoded(p).where(F.col("_d.ok"))
    return d.select(
        "PAGE_ID", "ENTITY_ID", "AUDIT_ID", "PAGE_NO",
        F.size("_d.records").cast("bigint").alias("ROWS"),
        F.col("_d.next_link").alias("NEXT_LINK"), F.col("_d.delta_link").alias("DELTA_LINK"),
    )


def page_row_counts(pages: DataFrame) -> DataFrame:
    """Records per page under its format; 0 for a failed or unparsable page."""
    d = decoded(pages)
    rows = F.when((F.col("HTTP_STATUS") == 200) & F.col("_d.ok"), F.size("_d.records")).otherwise(0)
    return d.withColumn("ROWS", rows.cast("bigint")).drop("_d", "BODY")


def stamp_run(records: DataFrame, add_entity_id: bool = False, add_extracted_at: bool = False) -> DataFrame:
    """Records tagged with their run: any source field named AUDIT_ID gives way to the run id.

    Optionally the entity id and the extraction time (the page's FETCHED_AT) are added as
    ENTITY_ID and EXTRACTED_AT_UTC fields of the record.
    """
    added = {}
    if add_entity_id:
        added["ENTITY_ID"] = F.col("ENTITY_ID").cast("string")
    if add_extracted_at:
        added["EXTRACTED_AT_UTC"] = F.col("FETCHED_AT").cast("string")
    names = ["AUDIT_ID", *added]
    rec = F.map_filter("RECORD", lambda k, v: ~k.isin(names))
    if added:
        rec = F.map_concat(rec, F.create_map(*[x for k, v in added.items() for x in (F.lit(k), v)]))
    return records.withColumn("RECORD", rec)
