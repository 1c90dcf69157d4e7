"""All entities of a source instance: from fetched pages to landing, replicas and saved links.

A run of an entity is read by the reader that its source type names, and lands only if that
reader reached the end.  Pages are decoded once, whatever is asked of them afterwards.  They can be
recorded ones or come from the live service (:func:`service_pages`); nothing after that differs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedway.functions.casts import cast_for_spark_type, spark_type_for_edm
from feedway.functions.names import landed_name
from feedway.operators import cdc, decoders
from feedway.operators import metadata as M
from feedway.operators import pages as P
from feedway.operators import tables as TB
from feedway.operators import tasks as TK
from feedway.operators.ordered import sequence_within_keys
from feedway.plans.payloads import SALES_ENTITY, entity_field_names
from feedway.session import scratch_dir
from feedway.sources import http, landing, replay
from feedway.sources.replica_store import ReplicaStore
from feedway.tables import CHANGE_ROWS, FEED_ENTITIES, METADATA_DOCS, RESPONSE_PAGES, RUN_PAGES, TASK_DOCS, read_table, stored

log = logging.getLogger(__name__)

OUTCOMES = "ENTITY_ID bigint, AUDIT_ID bigint, RUNNING_STATUS int, ERROR_MESSAGE string, DELTA_URL string"
RUN = ["ENTITY_ID", "AUDIT_ID"]


# ---- pages ----------------------------------------------------------------------------------

def decoded_pages(pages: DataFrame, settings: DataFrame) -> DataFrame:
    """Pages of known entities with their settings' format and source type, decoded and written once."""
    return stored(P.decoded(P.with_formats(pages, settings)).drop("BODY"), "decoded-pages")


def service_pages(spark: SparkSession, settings: DataFrame, links: dict[int, str], audit_id: int, **connection) -> DataFrame:
    """One run's pages of each link-following entity, fetched from its service.

    An entity goes on from its saved delta link, else it starts at its first URL.  The connection
    options (user, password, CA bundle, headers, timeout) go with each request.
    """
    entities = settings.where("SOURCE_TYPE = 'sap'").select("ENTITY_ID", "RESPONSE_FORMAT", "INIT_URL").collect()  # a row per entity
    requests = [{"entity_id": e.ENTITY_ID, "audit_id": audit_id, "url": links.get(e.ENTITY_ID) or e.INIT_URL, "strategy": "linked",
                 "format": e.RESPONSE_FORMAT} for e in entities]
    pages = http.fetch_pages(spark, requests, **connection)
    return stored(pages.withColumn("PAGE_ID", F.monotonically_increasing_id()), "fetched-pages")


def linked_runs(spark: SparkSession, folder: str, pages: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The tasks' settings, the decoded pages of an instance's runs, and the pages that following links visits."""
    settings = TK.task_settings(read_table(spark, folder, TASK_DOCS))
    pages = decoded_pages(pages if pages is not None else read_table(spark, folder, RUN_PAGES), settings)
    return settings, pages, stored(replay.link_following(pages, settings, usable_first=True), "visited-pages")


def complete_runs(visited: DataFrame) -> DataFrame:
    return visited.where(F.col("STOP_REASON").isin("end", "empty"))


def records_on(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """(ENTITY_ID, AUDIT_ID, RECORD) of the chosen pages' records, as they were parsed."""
    return P.decoded_records(pages.join(chosen.select("PAGE_ID"), "PAGE_ID", "left_semi")).select(*RUN, "RECORD")


def returned_links(visited: DataFrame) -> DataFrame:
    """The last delta link that each complete run returned."""
    links = complete_runs(visited).where(F.trim("DELTA_LINK") != "")
    return links.groupBy(*RUN).agg(F.max_by("DELTA_LINK", "STEP").alias("RETURNED_LINK"))


# ---- extraction of every entity -------------------------------------------------------------

def extract_to_landing(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land every successful extraction, each read as its entity's source type says.

    A failed extraction, or one without records, leaves nothing in the landing area.
    """
    pages = decoded_pages(read_table(spark, folder, RESPONSE_PAGES), read_table(spark, folder, FEED_ENTITIES))
    pages = pages.where(F.col("FORMAT").isin(list(decoders.KNOWN_FORMATS)))
    offset = replay.offset_paging(pages, pages)
    skipped = offset.where("GAP").select(*RUN).distinct()
    chosen = (replay.single_request(pages, pages).where("OK").select("PAGE_ID")
              .unionAll(offset.where("STOP_REASON = 'empty'").join(skipped, RUN, "left_anti").select("PAGE_ID"))
              .unionAll(complete_runs(replay.link_following(pages, pages)).select("PAGE_ID")))
    records = records_on(pages, stored(chosen, "extracted-pages"))
    return landed_records(records.withColumn("RECORD", TK.clean_record(F.col("RECORD"), "AUDIT_ID")), target or scratch_dir(spark, "landing"))


def landed_records(records: DataFrame, path: str) -> DataFrame:
    """Write records by entity and run, replacing the runs among them, and read the landing area back."""
    spark = records.sparkSession
    records.hint("rebalance", *RUN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*RUN).parquet(path)
    return spark.read.schema(records.schema).parquet(path).select(*records.columns)


# ---- replicas of an instance ----------------------------------------------------------------

def replicate_instance(spark: SparkSession, folder: str, target: str | None = None, pages: DataFrame | None = None) -> DataFrame:
    """Bring the replicas of all of an instance's entities up to date and return what they hold.

    Under ``target`` (by default a scratch folder) are the landing area, a typed replica per
    entity, the archive and the outcomes.  An entity's delta link is in its outcome only if
    landing, replica and archive succeeded; a failure is recorded and the others go on.
    """
    target = target or scratch_dir(spark, "instance")
    settings, pages, visited = linked_runs(spark, folder, pages)
    records = records_on(pages, complete_runs(visited))
    landed = landed_records(records.withColumn("RECORD", TK.clean_record(F.col("RECORD"))), f"{target}/landing")
    properties = stored(M.entity_properties(read_table(spark, folder, METADATA_DOCS)), "declared-properties")
    held = stored(TK.current_records(landed, settings, TK.declared_types(properties)), "current-records")
    names = {r.ENTITY_ID: r.FIELDS for r in TK.record_fields(landed).collect()}  # a few dozen names per entity
    types: dict[int, dict[str, str]] = {}
    for p in properties.collect():
        types.setdefault(p.ENTITY_ID, {})[p.NAME] = spark_type_for_edm(p.EDM_TYPE)
    runs = landed.groupBy("ENTITY_ID").agg(F.max("AUDIT_ID").alias("NEWEST"))
    last = returned_links(visited).groupBy("ENTITY_ID").agg(F.max_by("RETURNED_LINK", "AUDIT_ID").alias("LINK"))
    outcomes = []
    for e in settings.join(runs, "ENTITY_ID", "left").join(last, "ENTITY_ID", "left").orderBy("POOL_ID", "ORDER_ID", "ENTITY_ID").collect():
        try:
            if e.SOURCE_TYPE != "sap" or e.RESPONSE_FORMAT not in decoders.KNOWN_FORMATS:
                raise ValueError(f"no reader for source type {e.SOURCE_TYPE} and format {e.RESPONSE_FORMAT}")
            if e.NEWEST is not None:
                mine = held.where(F.col("ENTITY_ID") == e.ENTITY_ID)
                _replica(mine, names[e.ENTITY_ID], types.get(e.ENTITY_ID, {}), f"{target}/replicas/{e.ENTITY_ID}", e.NEWEST)
                _archive(landed.where(F.col("ENTITY_ID") == e.ENTITY_ID), f"{target}/archive/{e.ENTITY_ID}", f"{target}/live-runs/{e.ENTITY_ID}", e)
            outcomes.append((e.ENTITY_ID, e.NEWEST, 0, None, e.LINK))
        except Exception as error:  # one entity's failure must not stop the others
            log.warning("entity %s failed: %s", e.ENTITY_ID, error)
            outcomes.append((e.ENTITY_ID, e.NEWEST, 2, f"{type(error).__name__}: {error}"[:4000], None))
    done = spark.createDataFrame(outcomes, OUTCOMES)
    done.write.mode("overwrite").parquet(f"{target}/outcomes")
    return held.join(done.where("RUNNING_STATUS = 0").select("ENTITY_ID"), "ENTITY_ID", "left_semi").select(*RUN, "RECORD")


def _replica(records: DataFrame, fields: list[str], types: dict[str, str], path: str, newest: int) -> None:
    """One entity's records as a table with a typed column for each field."""
    columns = [landed_name(f) for f in fields if f != cdc.AUDIT_ID]
    if len({c.lower() for c in columns}) < len(columns):
        raise ValueError(f"field names collide without case: {columns}")
    typed = [cast_for_spark_type(F.try_element_at("RECORD", F.lit(f)), types.get(f, "string")).alias(landed_name(f)) for f in fields if f != cdc.AUDIT_ID]
    ReplicaStore(records.sparkSession, path).publish(records.select(*typed, cdc.AUDIT_ID), newest)


def _archive(landed: DataFrame, path: str, live_runs: str, settings) -> None:
    """Copy an entity's landed runs as its settings say, and check the copy."""
    if settings.ARCHIVE_ENABLED:
        checks = TB.archive(landed.sparkSession, landed, path, landed.select("AUDIT_ID"), settings.ARCHIVE_OVERWRITE,
                            live_runs if settings.DELETE_AFTER_ARCHIVE else None)
        if not checks.where("not OK").isEmpty():
            raise RuntimeError("the archived copy doesn't match the landed runs")


# ---- checks -----------------------------------------------------------------------------------

def delta_chain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Where each run began: from the link saved last, the first URL, an older link or an unknown one."""
    settings, pages, visited = linked_runs(spark, folder)
    runs = pages.groupBy(*RUN).agg(F.lit(1).alias("_")).join(run_starts(visited), RUN, "left").join(returned_links(visited), RUN, "left")
    runs = runs.withColumn("_link", F.when(F.col("RETURNED_LINK").isNotNull(), F.struct("AUDIT_ID", "RETURNED_LINK")))
    runs = stored(sequence_within_keys(runs, ["ENTITY_ID"], "AUDIT_ID", running_max={"_saved": "_link"}), "run-links")
    first = runs.where("RETURNED_LINK is not null").groupBy("ENTITY_ID", F.col("RETURNED_LINK").alias("START_URL")).agg(F.min("AUDIT_ID").alias("_first"))
    runs = runs.join(settings.select("ENTITY_ID", "INIT_URL"), "ENTITY_ID").join(first, ["ENTITY_ID", "START_URL"], "left")
    start = (F.when(F.col("START_URL").isNull(), None).when(F.col("START_URL") == F.col("_saved.RETURNED_LINK"), "saved")
             .when(F.col("START_URL") == F.col("INIT_URL"), "initial").when(F.col("_first") < F.col("AUDIT_ID"), "older").otherwise("unknown"))
    return runs.select(*RUN, F.coalesce("SUCCEEDED", F.lit(False)).alias("SUCCEEDED"), start.alias("START"), "RETURNED_LINK")


def run_starts(visited: DataFrame) -> DataFrame:
    """The URL that each run began with and whether it was read to its end."""
    return visited.where("STEP = 1").select(*RUN, F.col("URL").alias("START_URL"), F.col("STOP_REASON").isin("end", "empty").alias("SUCCEEDED"))


def reconcile_landing(spark: SparkSession, folder: str, entity_id: int = SALES_ENTITY) -> DataFrame:
    """Run by run, whether landing holds exactly the records that the service delivered.

    Equal records are counted on both sides, so repeats have to agree as well.
    """
    recorded = read_table(spark, folder, RUN_PAGES).where(F.col("ENTITY_ID") == entity_id)
    _, pages, visited = linked_runs(spark, folder, recorded)
    names = entity_field_names(spark, read_table(spark, folder, METADATA_DOCS), entity_id)
    fields = [f for f in names if f not in (cdc.AUDIT_ID, cdc.METADATA_FIELD)]
    value = lambda f: F.coalesce(*[F.try_element_at("RECORD", F.lit(n)) for n in dict.fromkeys([f, *names[f]])])
    received = records_on(pages, complete_runs(visited)).select("AUDIT_ID", *[value(f).alias(f) for f in fields], F.lit(1).alias("_r"), F.lit(0).alias("_l"))
    rows = read_table(spark, folder, CHANGE_ROWS)
    landed = rows.select("AUDIT_ID", *[cdc.q(f) for f in fields], F.lit(0).alias("_r"), F.lit(1).alias("_l"))
    same = received.unionByName(landed).groupBy("AUDIT_ID", *[cdc.q(f) for f in fields]).agg(F.sum("_r").alias("_r"), F.sum("_l").alias("_l"))
    counts = same.groupBy("AUDIT_ID").agg(F.sum("_r").alias("RECEIVED"), F.sum("_l").alias("LANDED"), F.sum(F.greatest(F.col("_r") - F.col("_l"), F.lit(0))).alias("MISSING"),
                                          F.sum(F.greatest(F.col("_l") - F.col("_r"), F.lit(0))).alias("EXTRA"))
    complete = complete_runs(visited).select("AUDIT_ID", F.lit(True).alias("_complete")).distinct()
    runs = pages.select("AUDIT_ID").unionAll(rows.select("AUDIT_ID")).distinct()
    out = runs.join(counts, "AUDIT_ID", "left").join(complete, "AUDIT_ID", "left")
    known = lambda c: F.when(F.col("_complete"), F.coalesce(F.col(c), F.lit(0))).alias(c)
    return out.select("AUDIT_ID", known("RECEIVED"), F.coalesce("LANDED", F.lit(0)).alias("LANDED"), known("MISSING"), known("EXTRA"))
