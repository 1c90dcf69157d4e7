"""Properties of the merge on generated feeds (made up for the test): order and partitioning never matter."""

from decimal import Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from feedway.operators import cdc

FEED = "K string, V string, AUDIT_ID bigint, ODQ_ENTITYCNTR string, ODQ_CHANGEMODE string"
REPLICA = "K string, V string, AUDIT_ID bigint, ODQ_ENTITYCNTR decimal(38,10), ODQ_CHANGEMODE string"

change = st.tuples(
    st.sampled_from(["1", "2", "3", "01", None]),
    st.sampled_from(["a", "b", "", None]),
    st.integers(min_value=1, max_value=4),
    st.sampled_from(["1", "2", "10", " 3 ", "x", None]),
    st.sampled_from(["C", "U", "D", "d", " D", None]),
)


def canon(df):
    return sorted((tuple((x is None, str(x)) for x in r) for r in df.collect()))


@settings(max_examples=8, deadline=None)
@given(st.lists(change, min_size=1, max_size=25))
def test_result_independent_of_order_and_partitioning(spark, rows):
    feed = spark.createDataFrame(rows, FEED)
    shuffled = spark.createDataFrame(list(reversed(rows)), FEED).repartition(3)
    replica = spark.createDataFrame([("1", "r", 1, Decimal(1), "C"), ("3", "r", 1, Decimal(1), "C"), (None, "n", 1, None, "C")], REPLICA)
    assert canon(cdc.latest_per_key(feed, ["K"])) == canon(cdc.latest_per_key(shuffled, ["K"]))
    assert canon(cdc.cdc_merge(replica, feed, ["K"])) == canon(cdc.cdc_merge(replica.repartition(2), shuffled, ["K"]))
    merged_keys = {r.K for r in cdc.cdc_merge(replica, feed, ["K"]).collect() if r.K is not None}
    latest = {r.K: r for r in cdc.latest_per_key(feed, ["K"]).collect()}
    for k, r in latest.items():
        if k is not None:
            assert (k in merged_keys) == (r.ODQ_CHANGEMODE != "D")


part = st.sampled_from(["a", "b", None])
replica_row = st.tuples(part, part, st.sampled_from(["r1", "r2", None]), st.sampled_from([1, 2, 3, None]))
change_row = st.tuples(part, part, st.sampled_from(["c1", "c2", None]), st.sampled_from([1, 2, 3, None]), st.booleans())


def merged_by_hand(replica, latest, guard):
    """The merge read row by row: each replica row, then each change that is inserted."""
    complete = lambda r: r[0] is not None and r[1] is not None
    change_of = {r[:2]: r for r in latest if complete(r)}
    newest = {}
    for r in replica:
        if complete(r) and r[3] is not None:
            newest[r[:2]] = max(newest.get(r[:2], r[3]), r[3])
    applies = {}
    for k, c in change_of.items():
        top = newest.get(k)
        applies[k] = not guard or top is None or (c[3] is not None and c[3] >= top)
    out = []
    for r in replica:
        k = r[:2]
        if not complete(r) or k not in change_of or not applies[k]:
            out.append(r)
        elif not change_of[k][4]:
            out.append(change_of[k][:4])
    held = {r[:2] for r in replica if complete(r)}
    for c in latest:
        if c[4]:
            continue
        if not complete(c) or (c[:2] not in held and applies[c[:2]]):
            out.append(c[:4])
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None)
@given(st.lists(replica_row, max_size=12), st.lists(change_row, max_size=10), st.booleans())
def test_merge_matches_a_row_by_row_merge(spark, replica, changes, guard):
    seen, latest = set(), []
    for c in changes:
        if c[0] is not None and c[1] is not None:
            if c[:2] in seen:
                continue
            seen.add(c[:2])
        latest.append(c)
    r = spark.createDataFrame(replica, "A string, B string, V string, AUDIT_ID bigint").repartition(3)
    w = spark.createDataFrame(latest, "A string, B string, V string, AUDIT_ID bigint, _delete boolean")
    merged = cdc.merge_latest(r, w, ["A", "B"], guard_stale=guard)
    got = sorted((tuple(x) for x in merged.collect()), key=repr)
    assert got == merged_by_hand(replica, latest, guard)
    diffed = sorted(tuple(x) for x in cdc.key_classes(r, merged, ["A", "B"]).collect())
    classes = sorted(tuple(x) for x in cdc.merge_key_classes(r, w, ["A", "B"], guard_stale=guard).collect())
    assert classes == diffed
