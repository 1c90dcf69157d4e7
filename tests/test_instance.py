"""All entities of an instance, from recorded answers to replicas, links and checks (rows made up here)."""

import datetime as dt
import json

import pytest

from feedway.operators import tasks
from feedway.plans import instance
from feedway.session import scratch_dir
from feedway.streaming import deltas
from tests.test_http_source import source_of

PAGES = "PAGE_ID bigint, ENTITY_ID bigint, AUDIT_ID bigint, PAGE_NO int, URL string, HTTP_STATUS int, FETCHED_AT timestamp, BODY string"
RECORDS = "ENTITY_ID bigint, AUDIT_ID bigint, RECORD map<string,string>"
PROPERTIES = "ENTITY_ID bigint, NAME string, EDM_TYPE string"
BASE = "https://example.test/s/"


def task(entity, keys=(), source_type="sap", archive=None, **dedup):
    text = {"entity": {"entity_id": entity, "source_type": source_type, "pool_id": 1, "order_id": entity, "business_keys": list(keys)},
            "source": {"credential": "c", "response_format": "odata_sap", "urls": {"init": f"{BASE}{entity}"}}, "bronze": {"archive": archive or {}}}
    if dedup:
        text["entity"]["dedup"] = dedup
    return entity, json.dumps(text)


def body(records, following=None, delta=None):
    links = {"__next": following} if following else {"__delta": delta} if delta else {}
    return json.dumps({"d": {"results": records, **links}})


def held(spark, records, docs, properties=()):
    settings = tasks.task_settings(spark.createDataFrame(docs, "ENTITY_ID bigint, TASK_JSON string"))
    types = tasks.declared_types(spark.createDataFrame(list(properties), PROPERTIES))
    rows = tasks.current_records(spark.createDataFrame(records, RECORDS), settings, types).collect()
    return sorted((r.ENTITY_ID, r.AUDIT_ID, sorted(r.RECORD.items())) for r in rows)


def test_each_entity_is_ranked_by_its_own_settings(spark):
    docs = [task(1, ["K"]), task(2, ["K"], order_by="N DESC"), task(3, ["K"], order_by=["T", "N"], change_mode_column="S", delete_value="X"),
            task(4, ["K"], order_by=[]), task(5)]
    properties = [(2, "N", "Edm.Int32"), (3, "T", "Edm.DateTime")]
    records = [
        (1, 7, {"K": "a", "ODQ_ENTITYCNTR": "9"}), (1, 7, {"K": "a", "ODQ_ENTITYCNTR": "10"}), (1, 6, {"K": "a", "ODQ_ENTITYCNTR": "99"}),
        (1, 7, {"K": "b", "ODQ_CHANGEMODE": "D"}), (1, 7, {"K": "c", "ODQ_CHANGEMODE": "d"}), (1, 7, {"V": "1"}), (1, 7, {"V": "2"}),
        (2, 7, {"K": "a", "N": "9"}), (2, 7, {"K": "a", "N": "10"}), (2, 7, {"K": "b", "N": "9"}), (2, 7, {"K": "b", "N": "n/a"}),
        (3, 7, {"K": "a", "T": "2026-01-02", "N": "10"}), (3, 7, {"K": "a", "T": "/Date(0)/", "N": "99"}), (3, 7, {"K": "a", "T": "2026-01-02T00:00", "N": "9"}),
        (3, 7, {"K": "b", "T": "2026-01-02", "N": "1", "S": "X"}),
        (4, 7, {"K": "a", "B": "1"}), (4, 7, {"K": "a", "A": "0"}), (4, 6, {"K": "a", "A": "9"}),
        (5, 6, {"V": "old"}), (5, 7, {"V": "x"}), (5, 7, {"V": "x"}),
    ]
    kept = [records[k] for k in (1, 4, 6, 8, 10, 13, 16, 19, 20)]
    assert held(spark, records, docs, properties) == sorted((e, run, sorted(r.items())) for e, run, r in kept)


def runs(spark):
    """Runs of entity 1: whole, broken off, whole again from the same link, from an old link, and from an unknown one."""
    t0, n, rows = dt.datetime(2026, 1, 1), 0, []
    link = lambda k: f"{BASE}1?t={k}"
    asked = [(10, [(f"{BASE}1", body([{"K": "a", "V": "1"}], f"{BASE}1?p=2")), (f"{BASE}1?p=2", body([{"K": "b", "V": "1"}], delta=link(1)))]),
             (11, [(link(1), body([{"K": "a", "V": "2"}], f"{BASE}1?p=2")), (f"{BASE}1?p=2", '{"d": {"resul')]),
             (12, [(link(1), body([{"K": "a", "V": "3"}], delta=link(2)))]),
             (13, [(link(1), body([{"K": "a", "V": "3"}], delta=link(3)))]),
             (14, [(f"{BASE}1?t=lost", body([{"K": "c", "V": "4"}], delta=link(4)))]),
             (15, [(link(3), body([], delta=link(5)))])]
    for run, pages in asked:
        for no, (url, text) in enumerate(pages, 1):
            for copy in (text, text[:9])[:1 + (run == 12)]:  # run 12 was fetched again, cut off
                n += 1
                rows.append((n, 1, run, no, url, 200, t0 + dt.timedelta(seconds=n), copy))
    return spark.createDataFrame(rows, PAGES)


@pytest.fixture(scope="module")
def folder(spark):
    path = scratch_dir(spark, "test-instance")
    docs = [task(1, ["K"], archive={"enabled": True, "overwrite": True, "delete_source_blob_after_archive": True}), task(2, source_type="soap")]
    runs(spark).coalesce(1).write.parquet(f"{path}/run_pages.parquet")
    spark.createDataFrame(docs, "ENTITY_ID bigint, TASK_JSON string").write.parquet(f"{path}/task_docs.parquet")
    spark.createDataFrame([], "ENTITY_ID bigint, METADATA_URL string, HTTP_STATUS int, FETCHED_AT timestamp, BODY string").write.parquet(f"{path}/metadata_docs.parquet")
    return path


def test_where_runs_began(spark, folder):
    rows = sorted((r.AUDIT_ID, r.SUCCEEDED, r.START, (r.RETURNED_LINK or "")[-3:]) for r in instance.delta_chain_check(spark, folder).collect())
    assert rows == [(10, True, "initial", "t=1"), (11, False, "saved", ""), (12, True, "saved", "t=2"), (13, True, "older", "t=3"),
                    (14, True, "unknown", "t=4"), (15, True, "older", "t=5")]


def test_replicas_outcomes_and_archive_of_an_instance(spark, folder):
    target = scratch_dir(spark, "test-replicas")
    rows = instance.replicate_instance(spark, folder, target).collect()
    assert sorted((r.AUDIT_ID, r.RECORD["K"], r.RECORD["V"]) for r in rows) == [(10, "b", "1"), (13, "a", "3"), (14, "c", "4")]
    outcomes = {r.ENTITY_ID: r for r in spark.read.parquet(f"{target}/outcomes").collect()}
    assert (outcomes[1].RUNNING_STATUS, outcomes[1].DELTA_URL) == (0, f"{BASE}1?t=5")
    assert (outcomes[2].RUNNING_STATUS, outcomes[2].DELTA_URL) == (2, None) and "soap" in outcomes[2].ERROR_MESSAGE
    assert spark.read.parquet(f"{target}/archive/1").count() == 5 and spark.read.parquet(f"{target}/live-runs/1").count() == 0


def test_a_live_run_goes_on_from_the_saved_link(spark, folder):
    answers = {f"{BASE}1?t=5": (200, body([{"K": "a", "V": "live"}], f"{BASE}1?p=9")), f"{BASE}1?p=9": (200, body([{"K": "d"}], delta=f"{BASE}1?t=6"))}
    settings = tasks.task_settings(spark.read.parquet(f"{folder}/task_docs.parquet"))
    pages = instance.service_pages(spark, settings, {1: f"{BASE}1?t=5"}, 16, source=source_of(answers), headers='{"X-Client": "test"}')
    target = scratch_dir(spark, "test-live")
    rows = instance.replicate_instance(spark, folder, target, pages).collect()
    assert sorted(sorted(r.RECORD.items()) for r in rows) == [[("K", "a"), ("V", "live")], [("K", "d")]]
    assert spark.read.parquet(f"{target}/outcomes").where("ENTITY_ID = 1").first().DELTA_URL == f"{BASE}1?t=6"


def test_a_stream_of_answers_delivers_each_poll_once_however_pages_arrive(spark, folder):
    settings = tasks.task_settings(spark.read.parquet(f"{folder}/task_docs.parquet"))
    work, pages = scratch_dir(spark, "test-deltas"), runs(spark)
    for part in ("PAGE_ID in (2, 5)", "PAGE_ID in (1, 3, 4)", "PAGE_ID > 5"):
        pages.where(part).coalesce(1).write.mode("append").parquet(f"{work}/answers")
        stream = spark.readStream.schema(PAGES).parquet(f"{work}/answers")
        found = deltas.delta_stream(spark, stream, settings, f"{work}/state")
    rows = sorted((r.AUDIT_ID, r.START_URL[len(BASE):], r.RECORD["K"], r.RECORD["V"]) for r in found.collect())
    assert rows == [(10, "1", "a", "1"), (10, "1", "b", "1"), (12, "1?t=1", "a", "3"), (13, "1?t=1", "a", "3")]
    assert [r.DELTA_URL for r in spark.read.parquet(f"{work}/state/links").collect()] == [f"{BASE}1?t=5"]


def test_landing_agrees_with_what_was_received(spark, sf001):
    rows = instance.reconcile_landing(spark, sf001).collect()
    known = [r for r in rows if r.RECEIVED is not None]
    assert known and all(r.RECEIVED - r.MISSING == r.LANDED - r.EXTRA for r in known)
    assert all(r.MISSING is None and r.EXTRA is None for r in rows if r.RECEIVED is None)
