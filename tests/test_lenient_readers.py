"""Odd but valid settings, dates, log lines and pages, as literal inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedway.functions.casts import cast_timestamp
from feedway.functions.control import key_list, one_object, task_key_list
from feedway.operators.control import normalized_settings, request_plans
from feedway.operators.decoders import decode_pages
from feedway.plans.payloads import landed_fields, landing_records
from feedway.sources import http


def test_times_with_short_forms_and_zones(spark):
    cases = {
        "2024-01-02T03:04Z": dt.datetime(2024, 1, 2, 3, 4), "2024-01-02Z": dt.datetime(2024, 1, 2),
        "2024-01-02T03:04:05+19:00": dt.datetime(2024, 1, 2, 3, 4, 5), "/Date(0)/": dt.datetime(1970, 1, 1),
        "/Date(99999999999999999999)/": None, "2024-13-02": None, "02.01.2024": None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", cast_timestamp("t").alias("ts")).collect()
    assert {r.t: r.ts for r in rows} == cases


def test_exactly_one_json_object(spark):
    cases = {'{"a":1}': True, ' {"a":{}} ': True, '{"a":1}{"b":2}': False, '{"a":1} x': False, "[1]": False, "1": False, "": False, '{"a":1},{"b":2}': False}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", one_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == cases


def test_key_lists_are_json_only_in_tasks(spark):
    rows = spark.createDataFrame([('["A","B"]',), (" A ; B;",), ("A,B",), (None,)], "t string").select(
        key_list("t").alias("k"), task_key_list("t").alias("task")).collect()
    assert [r.k for r in rows] == [['["A"', '"B"]'], ["A", "B"], ["A", "B"], []]
    assert [r.task for r in rows] == [["A", "B"], ["A", "B"], ["A", "B"], []]


def test_a_task_with_text_after_it_is_rejected(spark):
    task = '{"entity":{"entity_id":1,"source_instance":"I","entity_name":"E","business_keys":["A"]},"source":{"credential":"c"}}'
    columns = ["SOURCE_ENTITY", "SOURCE_TYPE", "RESPONSE_FORMAT", "POOL_ID", "ORDER_ID", "DELTA_INDICATOR", "ARCHIVE_ENABLED", "ARCHIVE_OVERWRITE",
               "ARCHIVE_DELETE_SOURCE_AFTER", "KEY_COLUNS", "SELECTION_JSON", "SOURCE_CONNECTION_DETAILS"]
    control = spark.createDataFrame([(1, "I", task), (2, "I", task + " x")], "ENTITY_ID bigint, SOURCE_INSTANCE string, TASK_JSON string")
    rows = normalized_settings(control.withColumns({c: F.lit(None).cast("string") for c in columns})).collect()
    assert [(r.BUSINESS_KEYS, r.REJECT_REASON) for r in rows] == [(["A"], None), (None, "task_json")]


def test_no_page_ends_a_job(spark):
    bodies = {"[" * 100_000: "nested too deeply", '{"d":{"results":[{"A":NaN}]}}': "NaN", '{"d":{"results":[{"A":"x\\ud800y","B":{"c":"\\udc00"}}]}}': None}
    pages = spark.createDataFrame([(b,) for b in bodies], "b string").select("b", decode_pages("b", F.lit("odata_v2_json"), F.lit("u")).alias("d"))
    for r in pages.collect():
        assert r.d.ok == (bodies[r.b] is None) and (r.d.ok or bodies[r.b] in r.d.error)
        assert not r.d.ok or r.d.records == [{"A": "x\ufffdy", "B": '{"c":"\ufffd"}'}]


def test_request_plan_keeps_a_filter_with_a_percent_sign(spark):
    control = spark.createDataFrame([(1, "I", None, "https://x/E?$top=5", """{"filter":"$filter=rate eq '100%'"}""")],
                                    "ENTITY_ID bigint, SOURCE_INSTANCE string, SOURCE_DELTA_URL string, SOURCE_URL_INIT string, SELECTION_JSON string")
    assert request_plans(control).first().PARAMS == {"$top": "5", "$filter": "rate eq '100%'"}


def test_landing_fills_columns_with_spaces_and_keeps_the_copy_that_parses(spark):
    control = spark.createDataFrame([(7, "odata_v2_json", "rest_api")], "ENTITY_ID bigint, RESPONSE_FORMAT string, SOURCE_TYPE string")
    good, cut = '{"d":{"results":[{"Site Code":"S1","B":2}]}}', '{"d":{"results":[{"Site'
    pages = spark.createDataFrame([(1, 7, 5, 1, "u", 200, dt.datetime(2026, 1, 1), good), (2, 7, 5, 1, "u", 200, dt.datetime(2026, 1, 2), cut)],
                                  "PAGE_ID bigint, ENTITY_ID bigint, AUDIT_ID bigint, PAGE_NO int, URL string, HTTP_STATUS int, FETCHED_AT timestamp, BODY string")
    rows = landing_records(pages, control, 7, landed_fields(["Site Code", "B"])).collect()
    assert [r.asDict() for r in rows] == [{"Site_Code": "S1", "B": "2", "AUDIT_ID": 5}]


def test_offset_fetch_fails_when_a_page_repeats():
    class Stuck:
        def get(self, url):
            return 200, '{"d":{"results":[{"A":1}]}}'

    request = {"entity_id": 1, "audit_id": 1, "url": "https://x/E", "strategy": "offset", "format": "odata_v2_json", "top": 1}
    with pytest.raises(RuntimeError, match="repeats"):
        list(http.fetch(request, Stuck()))
