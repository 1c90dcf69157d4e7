import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedway.functions import control as C
from feedway.functions.names import decode_name, decode_name_col, sanitize_name_col


@pytest.mark.parametrize("raw,want", [
    ("Location_x0020_Code", "Location Code"), ("_x010D_", "č"), ("_x005F_x0020_", "_x0020_"),
    ("Plain", "Plain"), ("a_x00e9__x0041_", "aéA"), ("_xD800_", "_xD800_"), ("_x12_", "_x12_"),
])
def test_decode_name_python_and_column_agree(spark, raw, want):
    assert decode_name(raw) == want
    got = spark.createDataFrame([(raw,)], "n string").select(decode_name_col("n").alias("d")).first().d
    assert got == want


@pytest.mark.parametrize("raw,want", [
    ("PI_-_LTI_HOURS", "PI_LTI_HOURS"), ("Location_x0020_Code", "Location_Code"),
    ("Location Code", "LocationCode"), ("QA_-_NEAR_MISS", "QA_NEAR_MISS"), ("_lead__", "_lead_"),
])
def test_sanitize(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "n string").select(sanitize_name_col("n").alias("s")).first().s
    assert got == want


def test_key_list(spark):
    rows = [("a, b,",), ("a,b;c",), (None,), ("  ",), (" WorkOrderId ,",)]
    df = spark.createDataFrame(rows, "k string").select(C.key_list("k").alias("keys"))
    got = [r.keys for r in df.collect()]
    assert got == [["a", "b"], ["a,b", "c"], [], [], ["WorkOrderId"]]
    joined = spark.createDataFrame(rows, "k string").select(C.joined_keys(C.key_list("k")).alias("j"))
    assert [r.j for r in joined.collect()] == ["a,b", "a,b,c", None, None, "WorkOrderId"]


def test_lenient_settings(spark):
    rows = [(" 3 ", " Y "), ("2.0", "on"), ("x", ""), ("", None), (None, "TRUE"), ("-4", "0")]
    df = spark.createDataFrame(rows, "i string, b string").select(
        C.int_setting("i", 1).alias("i"), C.bool_setting("b", False).alias("b"), C.text_setting("i").alias("t")
    )
    got = [(r.i, r.b, r.t) for r in df.collect()]
    assert got == [(3, True, "3"), (1, False, "2.0"), (1, False, "x"), (1, False, None), (1, True, None), (-4, False, "-4")]


def test_selection_json_round_trip(spark):
    rows = [('{"start_date": "2026-02-01", "filter": "$filter=a eq 1"}',), ("{}",), ('{"filter": "x"}',),
            ('{"start_date": "2026-02-01", "filter": ',), ('["a"]',), (None,)]
    df = spark.createDataFrame(rows, "s string")
    sel = C.selection_parsed("s")
    out = df.select(C.selection_member(sel, "start_date").alias("sd"), C.selection_member(sel, "filter").alias("f"))
    out = out.select("sd", "f", C.selection_json(F.col("sd"), F.col("f")).alias("c"))
    got = [(r.sd, r.f, r.c) for r in out.collect()]
    assert got[0] == ("2026-02-01", "$filter=a eq 1", '{"start_date":"2026-02-01","filter":"$filter=a eq 1"}')
    assert got[1] == (None, None, None)
    assert got[2] == (None, "x", '{"filter":"x"}')
    assert got[3] == (None, None, None) and got[4] == (None, None, None)
    again = spark.createDataFrame([(got[0][2],)], "s string").select(
        C.selection_member(C.selection_parsed("s"), "filter").alias("f")).first().f
    assert again == got[0][1]


def test_render_path(spark):
    rows = [("A_{audit_id}_{guid}.parquet", " /X/Y/ "), ("/B_{audit_id}.parquet", ""), ("  ", "D"), (None, "D")]
    df = spark.createDataFrame(rows, "t string, d string")
    name = C.render_name(F.col("t"), F.lit(7), F.lit("g"))
    directory = C.normalize_directory("d")
    out = df.select(name.alias("n"), directory.alias("d"), C.join_path(directory, name).alias("p")).collect()
    assert [(r.n, r.d, r.p) for r in out] == [
        ("A_7_g.parquet", "X/Y", "X/Y/A_7_g.parquet"), ("/B_7.parquet", "", "/B_7.parquet"),
        (None, "D", None), (None, "D", None),
    ]


def test_claim_orders_and_marks(spark):
    from feedway.operators.control import claim
    rows = [
        (1, "I", 1, 0, "2", "1", None, None), (2, "I", 1, 0, None, " 3 ", None, None),
        (3, "I", 1, 2, "1", "1", None, None), (4, "i", 1, 0, "1", "1", None, None), (5, "I", 5, 0, "1", "1", None, None),
    ]
    control = spark.createDataFrame(rows, "ENTITY_ID bigint, SOURCE_INSTANCE string, STATUS_ID int, RUNNING_STATUS int, "
                                          "POOL_ID string, ORDER_ID string, LAST_RUN_ID string, UPDATED_AT timestamp_ntz")
    at = dt.datetime(2026, 6, 1)
    marked, claimed = claim(control, "I", "run-1", at)
    assert [(r.ENTITY_ID, r.RUN_ORDER) for r in claimed.orderBy("RUN_ORDER").collect()] == [(2, 1), (1, 2)]
    m = {r.ENTITY_ID: (r.RUNNING_STATUS, r.LAST_RUN_ID) for r in marked.collect()}
    assert m == {1: (1, "run-1"), 2: (1, "run-1"), 3: (2, None), 4: (0, None), 5: (0, None)}
