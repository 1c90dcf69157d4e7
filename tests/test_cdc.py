"""Merge semantics on small change feeds built here (all values are made up for the tests)."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedway.operators import cdc

REPLICA = "K string, V string, AUDIT_ID bigint, ODQ_ENTITYCNTR decimal(38,10), ODQ_CHANGEMODE string"
FEED = "K string, V string, AUDIT_ID bigint, ODQ_ENTITYCNTR string, ODQ_CHANGEMODE string"


def replica_of(spark, data):
    return spark.createDataFrame([(k, v, a, None if c is None else Decimal(c), m) for k, v, a, c, m in data], REPLICA)


def rows(df):
    return sorted(
        ((r.K, r.V, r.AUDIT_ID, None if r.ODQ_ENTITYCNTR is None else int(r.ODQ_ENTITYCNTR), r.ODQ_CHANGEMODE)
         for r in df.collect()),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


@pytest.fixture(scope="module")
def edge(spark):
    replica = replica_of(spark, [
        ("1", "keep", 1, 1, "C"), ("2", "old", 1, 1, "C"), ("3", "old", 1, 1, "C"), ("6", "old", 1, 1, "C"),
        ("7", "newer", 9, 1, "U"), ("8", "old", 1, 1, "C"), (None, "n0", 1, 1, "C"),
    ])
    feed = spark.createDataFrame([
        ("2", "mid", 2, "1", "U"), ("2", "new", 2, "2", "U"), ("3", "x", 2, "1", "D"), ("4", "ins", 2, "1", None),
        ("5", "x", 2, "1", "D"), ("6", "x", 2, "9", "D"), ("6", "back", 3, "1", "C"), ("7", "stale", 2, "1", "U"),
        ("8", "five", 2, "5", "U"), ("8", "nullc", 2, None, "U"), (None, "n1", 2, "1", "C"), (None, "n2", 2, "2", "C"),
    ], FEED)
    return replica, feed


def test_edge_cases(edge):
    replica, feed = edge
    got = rows(cdc.cdc_merge(replica, feed, ["K"]))
    assert got == [
        ("1", "keep", 1, 1, "C"), ("2", "new", 2, 2, "U"), ("4", "ins", 2, 1, None), ("6", "back", 3, 1, "C"),
        ("7", "stale", 2, 1, "U"), ("8", "nullc", 2, None, "U"), (None, "n0", 1, 1, "C"), (None, "n2", 2, 2, "C"),
    ]


def test_stale_guard_keeps_newer_rows(edge):
    replica, feed = edge
    got = dict((r[0], r) for r in rows(cdc.cdc_merge(replica, feed, ["K"], guard_stale=True)) if r[0])
    assert got["7"] == ("7", "newer", 9, 1, "U")
    assert got["2"] == ("2", "new", 2, 2, "U")


def test_run_ten_outranks_run_nine(spark):
    replica = spark.createDataFrame([], REPLICA)
    feed = spark.createDataFrame([("1", "ten", 10, "1", "U"), ("1", "nine", 9, "5", "U")], FEED)
    assert rows(cdc.cdc_merge(replica, feed, ["K"])) == [("1", "ten", 10, 1, "U")]


def test_tie_break_is_deterministic(spark):
    feed = spark.createDataFrame([("1", "a", 2, "1", "U"), ("1", "b", 2, "1", "U"), ("1", None, 2, "1", "U")], FEED)
    latest = cdc.latest_per_key(feed, ["K"])
    r = latest.first()
    assert (r.V, r.CHANGES) == ("b", 3)


def test_composite_key_custom_delete_and_duplicated_replica_rows(spark):
    replica = spark.createDataFrame(
        [("a", "1", "x", 1), ("a", "1", "x", 1), ("a", "2", "y", 1), ("b", "1", "z", 1)],
        "A string, B string, V string, AUDIT_ID bigint")
    feed = spark.createDataFrame(
        [("a", "1", "new", 2, "U"), ("a", "2", "gone", 2, "X"), ("b", "2", "add", 2, "U")],
        "A string, B string, V string, AUDIT_ID bigint, MODE string")
    out = cdc.cdc_merge(replica, feed, ["A", "B"], order_by=[], mode_column="MODE", delete_value="X")
    got = sorted((r.A, r.B, r.V, r.AUDIT_ID) for r in out.collect())
    assert got == [("a", "1", "new", 2), ("a", "1", "new", 2), ("b", "1", "z", 1), ("b", "2", "add", 2)]


def test_feed_without_mode_column_upserts(spark):
    replica = spark.createDataFrame([("1", "old", 1)], "K string, V string, AUDIT_ID bigint")
    feed = spark.createDataFrame([("1", "new", 2), ("2", "add", 2)], "K string, V string, AUDIT_ID bigint")
    out = cdc.cdc_merge(replica, feed, ["K"], mode_column="ODQ_CHANGEMODE")
    assert sorted((r.K, r.V) for r in out.collect()) == [("1", "new"), ("2", "add")]


def test_feed_without_audit_id_is_an_error(spark):
    feed = spark.createDataFrame([("1", "v")], "K string, V string")
    with pytest.raises(ValueError):
        cdc.latest_per_key(feed, ["K"])


def _random_feed(spark, seed, runs=4, keys=30, per_run=40):
    rnd = random.Random(seed)
    data = []
    for run in range(2, 2 + runs):
        for i in range(per_run):
            k = str(rnd.randrange(keys))
            mode = rnd.choice(["C", "U", "D", None, "d"])
            cnt = rnd.choice([str(i), None, "x", f" {i} "])
            data.append((k, f"v{run}-{i}", run, cnt, mode))
    return spark.createDataFrame(data, FEED)


def test_merge_is_idempotent_and_batchwise_equals_all_at_once(spark):
    replica = replica_of(spark, [(str(k), "init", 1, k, "C") for k in range(0, 30, 2)])
    feed = _random_feed(spark, 7)
    once = cdc.cdc_merge(replica, feed, ["K"])
    twice = cdc.cdc_merge(once, feed, ["K"])
    assert rows(once) == rows(twice)
    step = replica
    for run in sorted(r.AUDIT_ID for r in feed.select("AUDIT_ID").distinct().collect()):
        step = cdc.cdc_merge(step, feed.where(F.col("AUDIT_ID") == run), ["K"])
    assert rows(step) == rows(once)


def test_key_classes(spark):
    before = replica_of(spark, [("1", "a", 1, 1, "C"), ("2", "b", 1, 1, "C"), ("3", "c", 1, 1, "C")])
    after = replica_of(spark, [("1", "a", 1, 1, "C"), ("2", "B", 2, 1, "U"), ("4", "d", 2, 1, "C")])
    got = dict((r.K, r.CHANGE) for r in cdc.key_classes(before, after, ["K"]).collect())
    assert got == {"1": "unchanged", "2": "updated", "3": "deleted", "4": "inserted"}
