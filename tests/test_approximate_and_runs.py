"""Approximate reports against exact brute force, and the end-to-end scheduled run."""

import os

import pytest
from pyspark.sql import functions as F

from feedway.plans import changes, payloads, pipeline, tables
from feedway.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_cardinality_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    c = read_table(spark, folder, "change_rows")
    exact = {r.AUDIT_ID: r.n for r in c.groupBy("AUDIT_ID").agg(F.count_distinct(F.struct("SALES_DOC", "ITEM_NO")).alias("n")).collect()}
    exact[None] = c.select(F.count_distinct(F.struct("SALES_DOC", "ITEM_NO"))).first()[0]
    for r in changes.approx_key_cardinality(spark, folder).collect():
        assert abs(r.KEYS_APPROX - exact[r.AUDIT_ID]) <= 0.05 * exact[r.AUDIT_ID]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_profile_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = {r.POSITION: r for r in tables.profile_columns(spark, folder).collect()}
    for r in tables.approx_profile_columns(spark, folder).collect():
        e = exact[r.POSITION]
        assert (r.NULL_COUNT, r.ROW_COUNT) == (e.NULL_COUNT, e.ROW_COUNT)
        assert abs(r.DISTINCT_APPROX - e.DISTINCT_COUNT) <= 0.05 * e.DISTINCT_COUNT


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quartiles_rank_error(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    df = read_table(spark, folder, "replica_rows")
    for r in tables.approx_numeric_quantiles(spark, folder).collect():
        values = sorted(float(x[0]) for x in df.select(r.COLUMN_NAME).where(F.col(r.COLUMN_NAME).isNotNull()).collect())
        n = len(values)
        assert r.N == n and r.MIN == values[0] and r.MAX == values[-1]
        for p, q in [(0.25, r.Q25), (0.5, r.Q50), (0.75, r.Q75)]:
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_hot_keys_bounds(spark, sf001):
    c = read_table(spark, sf001, "change_rows")
    total = c.count()
    exact = {(r.SALES_DOC, r.ITEM_NO): r["count"] for r in c.groupBy("SALES_DOC", "ITEM_NO").count().collect()}
    got = {(r.SALES_DOC, r.ITEM_NO): r.CHANGES_APPROX for r in changes.approx_hot_keys(spark, sf001).collect()}
    assert all(k in got for k, n in exact.items() if n >= 0.01 * total)
    assert all(exact[k] >= 0.009 * total and abs(v - exact[k]) <= 0.001 * total for k, v in got.items())


def test_source_pushdown_selects_keys(spark, sf001):
    rows = payloads.source_pushdown(spark, sf001).where(F.col("ENTITY_ID") == 3101).limit(20).collect()
    assert rows and all("$select=SALES_DOC%2CITEM_NO" in r.REQUEST_URL for r in rows)
    assert all(set(r.RECORD) <= {"SALES_DOC", "ITEM_NO"} for r in rows)


def test_replication_run_records_each_entity(spark, sf001):
    out = {r.ENTITY_ID: r for r in pipeline.replication_run(spark, sf001).collect()}
    assert out[3107].RUNNING_STATUS == 2 and "unknown source type" in out[3107].ERROR_MESSAGE
    assert out[3101].RUNNING_STATUS == 0 and out[3101].ROWS_LANDED > 0 and out[3101].DELTA_URL
    assert {r.JOB_STATUS for r in out.values()} == {2}
    assert sorted(r.RUN_ORDER for r in out.values()) == list(range(1, len(out) + 1))
