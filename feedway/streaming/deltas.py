"""Changes streamed from a service, every poll going on from a delta link that an earlier one returned."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedway.operators import pages as P
from feedway.operators import tasks as TK
from feedway.plans.instance import RUN, complete_runs, records_on, returned_links, run_starts
from feedway.sources import landing, replay
from feedway.streaming.common import drain, for_each_batch, table_stream
from feedway.tables import RUN_PAGES, TASK_DOCS, read_table, stored

DELIVERED = "ENTITY_ID bigint, AUDIT_ID bigint, START_URL string"


def answered_polls(runs: DataFrame) -> DataFrame:
    """The runs that began at a link the stream could ask for: the first URL or one returned before.

    ``runs`` has a small row for each complete run, with START_URL, RETURNED_LINK and INIT_URL.
    Which links are known depends on all polls before, so an entity's polls are gone through in
    order, as the stream made them.
    """
    def follow(polls: pd.DataFrame) -> pd.DataFrame:
        polls = polls.sort_values("AUDIT_ID")
        known, answered = {polls["INIT_URL"].iloc[0]} - {None}, []
        for poll in polls.itertuples():
            answered.append(poll.START_URL in known)
            if answered[-1] and poll.RETURNED_LINK is not None:
                known.add(poll.RETURNED_LINK)
        return polls[answered][["ENTITY_ID", "AUDIT_ID", "START_URL"]]

    return runs.groupBy("ENTITY_ID").applyInPandas(follow, DELIVERED)


def delta_stream(spark: SparkSession, answers: DataFrame, settings: DataFrame, workdir: str) -> DataFrame:
    """Land the records of every answered poll once, with the URL that it began at.

    Answers are kept page by page, so it doesn't matter how they arrive.  A poll is delivered when
    its pages are complete; one that broke off is left to be asked again from the same link.
    After landing, each entity's link is saved in the table ``links`` for the next poll.
    """
    store, sink = f"{workdir}/pages", f"{workdir}/changes"

    def keep(batch: DataFrame, batch_id: int) -> None:
        P.decoded(P.with_formats(batch, settings)).drop("BODY").write.mode("overwrite").parquet(f"{store}/batch={batch_id}")

    drain(for_each_batch(answers, keep), f"{workdir}/checkpoint")
    empty = spark.createDataFrame([], f"{DELIVERED}, RECORD map<string,string>")
    if not landing.path_exists(spark, store):
        return empty
    pages = spark.read.parquet(store).drop("batch")
    visited = stored(replay.link_following(pages, settings, usable_first=True), "visited-pages")
    runs = run_starts(complete_runs(visited)).join(returned_links(visited), RUN, "left").join(settings.select("ENTITY_ID", "INIT_URL"), "ENTITY_ID")
    delivered = stored(answered_polls(runs), "answered-polls")
    landed = spark.read.schema(empty.schema).parquet(sink).select(*RUN).distinct() if landing.path_exists(spark, sink) else delivered.where("false").select(*RUN)
    fresh = delivered.join(landed, RUN, "left_anti")
    records = records_on(pages, complete_runs(visited).join(fresh, RUN, "left_semi")).join(fresh, RUN)
    records.select(*RUN, "START_URL", TK.clean_record(F.col("RECORD")).alias("RECORD")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(*RUN).parquet(sink)
    links = returned_links(visited).join(delivered, RUN, "left_semi").groupBy("ENTITY_ID").agg(F.max_by("RETURNED_LINK", "AUDIT_ID").alias("DELTA_URL"))
    links.write.mode("overwrite").parquet(f"{workdir}/links")
    return spark.read.schema(empty.schema).parquet(sink).select(*empty.columns)


def live_delta_stream(spark: SparkSession, folder: str, workdir: str) -> DataFrame:
    """The changes of an instance's entities, streamed from recorded answers."""
    settings = stored(TK.task_settings(read_table(spark, folder, TASK_DOCS)), "task-settings")
    return delta_stream(spark, table_stream(spark, folder, RUN_PAGES), settings, workdir)
