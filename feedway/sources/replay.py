"""Extraction strategies replayed from recorded responses.

A source is read in one of three ways: a single request per run, offset paging with
``$top`` / ``$skip``, or following next links.  Replaying them over the page table shows
which recorded pages each strategy would have used and why it stopped.

Page bodies are decoded once in Spark (record count and links per page).  Offset paging is
then plain aggregations and joins on (run, step); following next links is a pointer walk,
done by pointer doubling over the page metadata (no bodies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedway.operators import pages as P
from feedway.session import checkpoint_root

# Query option values in a page URL (plain or percent-encoded '$').
TOP_PATTERN = r"[?&](?:\$|%24)top=([0-9]+)"
SKIP_PATTERN = r"[?&](?:\$|%24)skip=([0-9]+)"

OFFSET_SCHEMA = "ENTITY_ID bigint, AUDIT_ID bigint, STEP int, PAGE_ID bigint, SKIP bigint, ROWS bigint, GAP boolean, STOP_REASON string"
LINKED_SCHEMA = "ENTITY_ID bigint, AUDIT_ID bigint, STEP int, PAGE_ID bigint, URL string, ROWS bigint, DELTA_LINK string, STOP_REASON string"


def _source_pages(pages: DataFrame, control: DataFrame, source_type: str) -> DataFrame:
    return P.with_formats(pages, control).where(F.col("SOURCE_TYPE") == source_type)


def single_request(pages: DataFrame, control: DataFrame) -> DataFrame:
    """The one response of each run of a single-request source: page 1, latest copy."""
    p = _source_pages(pages, control, "rest_api").where(F.col("PAGE_NO") == 1)
    first = P.latest_copies(P.page_row_counts(p))  # only counts are shuffled, not bodies
    return first.select("ENTITY_ID", "AUDIT_ID", "PAGE_ID", "URL", (F.col("HTTP_STATUS") == 200).alias("OK"), "ROWS")


def offset_paging(pages: DataFrame, control: DataFrame) -> DataFrame:
    """Offset-paged runs: pages read at skip 0, top, 2*top ... until an empty, missing or failed page.

    GAP marks a short page followed by a non-empty one: the service capped the page size and
    rows were skipped, so the entity must fail.

    The walk needs no per-run loop: the page size comes from the run's skip-0 page, step k is
    the latest recorded page at skip k*top, and the walk stops at the smallest step that is
    failed, empty or missing (a step after a present one with no page of its own).  All of it
    is aggregations and joins on the run and step, so a run with many pages spreads over tasks.
    """
    run = ["ENTITY_ID", "AUDIT_ID"]
    p = P.page_row_counts(_source_pages(pages, control, "odata_v3"))
    meta = p.select(
        *run, "PAGE_ID", "HTTP_STATUS", "FETCHED_AT", "ROWS",
        F.regexp_extract("URL", TOP_PATTERN, 1).try_cast("bigint").alias("TOP"),
        F.regexp_extract("URL", SKIP_PATTERN, 1).try_cast("bigint").alias("SKIP"),
    ).where(F.col("SKIP").isNotNull())
    page = F.struct("PAGE_ID", "HTTP_STATUS", "ROWS", "TOP")
    best = meta.groupBy(*run, "SKIP").agg(F.max_by(page, F.struct("FETCHED_AT", "PAGE_ID")).alias("_p"))
    # one small row per recorded page; written once (lineage cut) because every step below
    # reads it, so the page bodies are decoded a single time
    checkpoint_root(pages.sparkSession)
    best = best.select(*run, "SKIP", "_p.*").checkpoint(eager=True)
    tops = best.where((F.col("SKIP") == 0) & (F.col("TOP") > 0)).select(*run, F.col("TOP").alias("_top"))
    steps = (
        best.drop("TOP")
        .join(tops, run)
        .where(F.col("SKIP") % F.col("_top") == 0)
        .withColumn("_k", (F.col("SKIP") / F.col("_top")).cast("bigint"))
    )
    failed = F.coalesce(F.col("HTTP_STATUS") != 200, F.lit(True))
    empty = F.coalesce(F.col("ROWS") == 0, F.lit(False))
    stopped = steps.where(failed | empty).select(
        *run, "_k", F.when(failed, F.lit("error")).otherwise(F.lit("empty")).alias("_reason")
    )
    present = steps.select(*run, "_k")
    missing = (
        present.select(*run, (F.col("_k") + 1).alias("_k"))
        .join(present, [*run, "_k"], "left_anti")
        .withColumn("_reason", F.lit("missing"))
    )
    stop = (
        stopped.unionByName(missing)
        .groupBy(*run)
        .agg(F.min(F.struct("_k", "_reason")).alias("_s"))
        .select(*run, F.col("_s._k").alias("_stop"), F.col("_s._reason").alias("STOP_REASON"))
    )
    chain = steps.join(stop, run).where(F.col("_k") < F.col("_stop"))
    return chain.select(
        *run,
        (F.col("_k") + 1).cast("int").alias("STEP"),
        "PAGE_ID",
        "SKIP",
        "ROWS",
        ((F.col("ROWS") < F.col("_top")) & (F.col("_k") < F.col("_stop") - 1)).alias("GAP"),
        "STOP_REASON",
    )


def link_following(pages: DataFrame, control: DataFrame, usable_first: bool = False) -> DataFrame:
    """Link-following runs: from page 1, follow each page's next link to the recorded page.

    A next link is answered by the latest recorded page with that URL; with ``usable_first`` by
    the latest one that can be read, if there is any.  The walk stops on a
    failed or empty page, a page without a next link ('end'), a link with no recorded page
    ('missing'), or a link back to a page already read ('end').

    The walk is pointer doubling, not a loop per run: round k joins the pages reached so far
    with a table of 2^k-step jumps, keeping each page's first visit, so a chain of n pages
    takes about log2(n) rounds of joins keyed by page, and no run is gathered in one task.
    """
    run = ["ENTITY_ID", "AUDIT_ID"]
    spark = pages.sparkSession
    checkpoint_root(spark)
    d = P.decoded(_source_pages(pages, control, "sap"))
    ok = (F.col("HTTP_STATUS") == 200) & F.col("_d.ok")
    meta = d.select(
        *run, "PAGE_ID", "PAGE_NO", "URL", "FETCHED_AT",
        F.coalesce(ok, F.lit(False)).alias("OK"),
        F.when(ok, F.size("_d.records")).otherwise(0).cast("bigint").alias("ROWS"),
        F.col("_d.next_link").alias("NEXT_LINK"), F.col("_d.delta_link").alias("DELTA_LINK"),
    )
    info = F.struct("PAGE_ID", "URL", "OK", "ROWS", "NEXT_LINK", "DELTA_LINK")
    newest = F.struct(F.col("OK") & F.lit(usable_first), "FETCHED_AT", "PAGE_ID")
    meta = meta.select(*run, "PAGE_NO", "URL", newest.alias("_at"), info.alias("_i")).checkpoint(eager=True)
    by_url = meta.where(F.col("URL").isNotNull()).groupBy(*run, "URL").agg(F.max_by("_i", "_at").alias("_i"))
    start = meta.where(F.col("PAGE_NO") == 1).groupBy(*run).agg(F.max_by("_i", "_at").alias("_i"))
    nodes = by_url.select(*run, "_i.*").unionByName(start.select(*run, "_i.*")).dropDuplicates([*run, "PAGE_ID"])
    targets = by_url.select(*run, F.col("URL").alias("NEXT_LINK"), F.col("_i.PAGE_ID").alias("_to"))
    goes_on = F.col("OK") & (F.col("ROWS") != 0) & F.col("NEXT_LINK").isNotNull()
    nodes = (
        nodes.join(targets, [*run, "NEXT_LINK"], "left")
        .select(
            "*",
            F.when(~F.col("OK"), "error")
            .when(F.col("ROWS") == 0, "empty")
            .when(F.col("NEXT_LINK").isNull(), "end")
            .when(F.col("_to").isNull(), "missing")
            .otherwise("end")
            .alias("_stop"),
        )
        .checkpoint(eager=True)
    )
    jump = nodes.where(goes_on & F.col("_to").isNotNull()).select(*run, "PAGE_ID", "_to")
    reached = start.select(*run, F.col("_i.PAGE_ID").alias("PAGE_ID"), F.lit(0).cast("bigint").alias("_d"))
    reached = reached.checkpoint(eager=True)
    size, span = reached.count(), 1
    while size:
        moved = reached.join(jump, [*run, "PAGE_ID"]).select(
            *run, F.col("_to").alias("PAGE_ID"), (F.col("_d") + span).alias("_d")
        )
        grown = (
            reached.unionByName(moved).groupBy(*run, "PAGE_ID").agg(F.min("_d").alias("_d"))
            .checkpoint(eager=True)
        )
        grown_size = grown.count()
        if grown_size == size:
            break
        first_half = jump.withColumnRenamed("_to", "_mid")
        second_half = jump.withColumnRenamed("PAGE_ID", "_mid")
        jump = first_half.join(second_half, [*run, "_mid"]).drop("_mid").checkpoint(eager=True)
        reached, size, span = grown, grown_size, span * 2
    chain = reached.join(nodes, [*run, "PAGE_ID"])
    last = chain.groupBy(*run).agg(F.max_by("_stop", "_d").alias("STOP_REASON"))
    return chain.join(last, run).select(
        *run, (F.col("_d") + 1).cast("int").alias("STEP"), "PAGE_ID", "URL", "ROWS", "DELTA_LINK", "STOP_REASON"
    )
