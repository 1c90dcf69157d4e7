"""Page jobs and request plans on small tables built here (made-up pages and control rows)."""

import datetime as dt

from pyspark.sql import functions as F

from feedway.operators import control as CT
from feedway.operators import pages as P
from feedway.operators import schema as S

PAGES = "PAGE_ID bigint, ENTITY_ID bigint, AUDIT_ID bigint, PAGE_NO int, URL string, HTTP_STATUS int, FETCHED_AT timestamp, BODY string"
T0 = dt.datetime(2026, 1, 1)
ATOM = ('<feed xmlns="http://www.w3.org/2005/Atom" xmlns:m="http://schemas.microsoft.com/ado/2007/08/dataservices/metadata" '
        'xmlns:d="http://schemas.microsoft.com/ado/2007/08/dataservices"><entry><content><m:properties>'
        '<d:Row_x0020_Num>1</d:Row_x0020_Num></m:properties></content></entry></feed>')


def control(spark):
    return spark.createDataFrame(
        [(1, "odata_v2_json", "sap"), (2, None, None), (3, "odata_v4_json", "sap")],
        "ENTITY_ID bigint, RESPONSE_FORMAT string, SOURCE_TYPE string")


def test_schema_drift_union_in_first_appearance_order(spark):
    pages = spark.createDataFrame([
        (1, 1, 10, 1, "u1", 200, T0, '{"d":{"results":[{"a":"1","b":null}]}}'),
        (2, 1, 10, 2, "u2", 200, T0, '{"d":{"results":[{"b":"x","c":"y","A":"z"}]}}'),
    ], PAGES)
    recs = P.records(P.with_formats(pages, control(spark)))
    got = sorted((r.FIELD, r.POSITION, r.FILLED, r.COLLIDES) for r in S.conformed_fields(recs).collect())
    assert got == [("A", 4, 1, True), ("a", 1, 1, True), ("b", 2, 1, False), ("c", 3, 1, False)]


def test_parsers_and_quarantine(spark):
    pages = spark.createDataFrame([
        (1, 1, 10, 1, "https://x/s/E", 200, T0, '{"d":{"results":[{"Id":"1"},{"Id":"2"}],"__next":"https://x/s/E?p=2"}}'),
        (2, 1, 10, 2, "https://x/s/E?p=2", 200, T0, '{"d":{"results":[{"Id":"3"'),
        (3, 2, 11, 1, "https://x/a", 200, T0, ATOM),
        (4, 2, 11, 2, "https://x/a", 503, T0, "<html>busy</html>"),
        (5, 3, 12, 1, "https://x/s/v4/E", 200, T0, '{"value":[{"n":1.50}],"@odata.nextLink":"E?p=2"}'),
    ], PAGES)
    c = control(spark)
    v2 = P.parsed_records(pages, c, "odata_v2_json").orderBy("ROW_NO").collect()
    assert [(r.PAGE_ID, r.ROW_NO, r.RECORD) for r in v2] == [(1, 1, {"Id": "1"}), (1, 2, {"Id": "2"})]
    atom = P.parsed_records(pages, c, "atom_xml_v3").collect()
    assert [(r.PAGE_ID, r.RECORD) for r in atom] == [(3, {"Row Num": "1"})]
    v4 = P.parsed_records(pages, c, "odata_v4_json").collect()
    assert [r.RECORD for r in v4] == [{"n": "1.50"}]
    q = sorted((r.PAGE_ID, r.REASON.split(":")[0]) for r in P.quarantine(pages, c).collect())
    assert q == [(2, "invalid json"), (4, "http 503")]
    links = {r.PAGE_ID: r.NEXT_LINK for r in P.page_links(pages, c).collect()}
    assert links == {1: "https://x/s/E?p=2", 5: "https://x/s/v4/E?p=2"}


def test_latest_copy_of_a_retried_page(spark):
    pages = spark.createDataFrame([
        (1, 1, 10, 1, "u", 200, T0, "a"), (2, 1, 10, 1, "u", 200, T0 + dt.timedelta(seconds=1), "b"),
        (3, 1, 10, 2, "u", 200, T0, "c"), (4, 1, 10, 2, "u", 200, T0, "d"),
    ], PAGES)
    assert sorted(r.PAGE_ID for r in P.latest_copies(pages).collect()) == [2, 4]


def test_request_plan_merges_parameters(spark):
    rows = [
        (1, "I", None, "https://x/s/E?$format=json&$top=6", '{"start_date":"2026-03-01","filter":"$filter=d ge \'{start_date}\'&$top=500&blank="}'),
        (2, "I", " ", "https://x/s/F", "{broken"),
        (3, "I", "https://x/s/G?!deltatoken='D1'", "https://x/s/G", None),
        (4, "I", None, "  ", None),
    ]
    c = spark.createDataFrame(rows, "ENTITY_ID bigint, SOURCE_INSTANCE string, SOURCE_DELTA_URL string, SOURCE_URL_INIT string, SELECTION_JSON string")
    got = {r.ENTITY_ID: r for r in CT.request_plans(c).collect()}
    assert got[1].PARAMS == {"$format": "json", "$top": "500", "$filter": "d ge '2026-03-01'", "blank": ""}
    assert got[1].ERROR is None and got[1].URL.startswith("https://x/s/E?")
    assert got[2].ERROR == "bad selection" and got[2].PARAMS == {}
    assert got[3].BASE == "https://x/s/G?!deltatoken='D1'" and got[3].PARAMS == {"!deltatoken": "'D1'"}
    assert got[4].BASE is None and got[4].URL is None and got[4].ERROR == "no url"


def test_sync_converges_after_a_crash_between_write_and_commit(spark, sf001):
    from feedway.session import scratch_dir
    from feedway.sources.replica_store import ReplicaStore
    from feedway.streaming import jobs
    from feedway.tables import read_table
    workdir = scratch_dir(spark, "test-crash")
    store = ReplicaStore(spark, f"{workdir}/replica")
    store.write(read_table(spark, sf001, "replica_rows").where(F.lit(False)))
    got = jobs.incremental_sync(spark, sf001, workdir)
    want = jobs.incremental_sync(spark, sf001, scratch_dir(spark, "test-no-crash"))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_stamp_run_replaces_audit_field_and_adds_flags(spark):
    recs = spark.createDataFrame(
        [(7, 10, dt.datetime(2026, 1, 2, 3, 4, 5), {"AUDIT_ID": "x", "a": "1"})],
        "ENTITY_ID bigint, AUDIT_ID bigint, FETCHED_AT timestamp_ntz, RECORD map<string,string>")
    assert P.stamp_run(recs).first().RECORD == {"a": "1"}
    got = P.stamp_run(recs, add_entity_id=True, add_extracted_at=True).first().RECORD
    assert got == {"a": "1", "ENTITY_ID": "7", "EXTRACTED_AT_UTC": "2026-01-02 03:04:05"}


def test_fetch_sends_pushdown_options(spark, tmp_path):
    from feedway.sources import http

    class Recorder:
        def __init__(self):
            self.urls = []

        def get(self, url):
            self.urls.append(url)
            return 200, '{"d":{"results":[]}}'

    t = Recorder()
    list(http.fetch({"entity_id": 1, "audit_id": 1, "url": "https://x/s/E", "strategy": "linked", "format": "odata_sap"}, t,
                    [("$select", "A,B"), ("$orderby", "A")]))
    assert t.urls == ["https://x/s/E?$select=A,B&$orderby=A"]


def test_cast_string_of_nested_values_is_json(spark):
    from feedway.functions.casts import cast_string
    df = spark.createDataFrame([({"a": 1},)], "m map<string,int>")
    assert df.select(cast_string(F.col("m"), df.schema["m"].dataType).alias("t")).first().t == '{"a":1}'
