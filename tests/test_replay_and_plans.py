"""Replayed extraction strategies on small page tables (made up for the tests) and plan shapes."""

import datetime as dt

from feedway.operators import cdc
from feedway.plans import changes
from feedway.sources import replay
from feedway.tables import read_table

PAGES = "PAGE_ID bigint, ENTITY_ID bigint, AUDIT_ID bigint, PAGE_NO int, URL string, HTTP_STATUS int, FETCHED_AT timestamp, BODY string"
CONTROL = "ENTITY_ID bigint, RESPONSE_FORMAT string, SOURCE_TYPE string"
T0 = dt.datetime(2026, 1, 1)


def v2(n, nxt=None, delta=None):
    rows = ",".join(f'{{"Id":"{i}"}}' for i in range(n))
    extra = (f',"__next":"{nxt}"' if nxt else "") + (f',"__delta":"{delta}"' if delta else "")
    return f'{{"d":{{"results":[{rows}]{extra}}}}}'


def test_offset_paging_stops_and_flags_gaps(spark):
    u = "https://example.test/s/E?$top=3&$skip="
    pages = spark.createDataFrame([
        (1, 1, 10, 1, u + "0", 200, T0, v2(3)), (2, 1, 10, 2, u + "3", 200, T0, v2(2)),
        (3, 1, 10, 3, u + "6", 200, T0, v2(3)), (4, 1, 10, 4, u + "9", 200, T0, v2(0)),
        (5, 1, 11, 1, u + "0", 200, T0, v2(3)), (6, 1, 11, 2, u + "6", 200, T0, v2(3)),
        (7, 1, 12, 1, u + "0", 500, T0, "<html/>"),
    ], PAGES)
    control = spark.createDataFrame([(1, "odata_v2_json", "odata_v3")], CONTROL)
    got = sorted((r.AUDIT_ID, r.STEP, r.PAGE_ID, r.SKIP, r.ROWS, r.GAP, r.STOP_REASON)
                 for r in replay.offset_paging(pages, control).collect())
    assert got == [(10, 1, 1, 0, 3, False, "empty"), (10, 2, 2, 3, 2, True, "empty"), (10, 3, 3, 6, 3, False, "empty"),
                   (11, 1, 5, 0, 3, False, "missing")]


def test_link_following(spark):
    base = "https://example.test/s/E"
    pages = spark.createDataFrame([
        (1, 1, 10, 1, base, 200, T0, v2(2, base + "?p=2")),
        (2, 1, 10, 2, base + "?p=2", 200, T0, v2(1, base + "?p=3")),
        (3, 1, 10, 3, base + "?p=3", 200, T0, v2(0, delta=base + "?t=1")),
        (4, 1, 11, 1, base, 200, T0, v2(1, base + "?p=9")),
        (5, 1, 12, 1, base, 200, T0, v2(2)),
        (6, 1, 12, 1, base, 200, T0 + dt.timedelta(seconds=5), v2(1)),
    ], PAGES)
    control = spark.createDataFrame([(1, "odata_sap", "sap")], CONTROL)
    got = sorted((r.AUDIT_ID, r.STEP, r.PAGE_ID, r.ROWS, r.DELTA_LINK, r.STOP_REASON)
                 for r in replay.link_following(pages, control).collect())
    assert got == [(10, 1, 1, 2, None, "empty"), (10, 2, 2, 1, None, "empty"), (10, 3, 3, 0, base + "?t=1", "empty"),
                   (11, 1, 4, 1, None, "missing"), (12, 1, 6, 1, None, "end")]


def test_offset_paging_latest_copy_off_grid_pages_and_failures(spark):
    u = "https://example.test/s/E?%24top=2&%24skip="
    later = T0 + dt.timedelta(seconds=1)
    pages = spark.createDataFrame([
        # run 20: skip 2 fetched twice (the later copy is empty), skip 3 is off the grid
        (1, 1, 20, 1, u + "0", 200, T0, v2(2)), (2, 1, 20, 2, u + "2", 200, T0, v2(2)),
        (3, 1, 20, 2, u + "2", 200, later, v2(0)), (4, 1, 20, 3, u + "3", 200, T0, v2(2)),
        # run 21: the second page failed, later pages are not read
        (5, 1, 21, 1, u + "0", 200, T0, v2(2)), (6, 1, 21, 2, u + "2", 503, T0, v2(2)),
        (7, 1, 21, 3, u + "4", 200, T0, v2(2)),
        # run 22: no page at skip 0, so nothing is read
        (8, 1, 22, 1, u + "2", 200, T0, v2(2)),
    ], PAGES)
    control = spark.createDataFrame([(1, "odata_v2_json", "odata_v3")], CONTROL)
    got = sorted((r.AUDIT_ID, r.STEP, r.PAGE_ID, r.SKIP, r.ROWS, r.GAP, r.STOP_REASON)
                 for r in replay.offset_paging(pages, control).collect())
    assert got == [(20, 1, 1, 0, 2, False, "empty"), (21, 1, 5, 0, 2, False, "error")]


def _walk(rows):
    """Follow next links one page at a time: the plain reading of the strategy."""
    latest = {}
    for r in sorted(rows, key=lambda r: (r["at"], r["id"])):
        latest[r["url"]] = r
    firsts = sorted((r for r in rows if r["no"] == 1), key=lambda r: (r["at"], r["id"]))
    page, out, seen = firsts[-1], [], set()
    while True:
        seen.add(page["id"])
        out.append(page["id"])
        if page["n"] == 0:
            return out, "empty"
        if page["next"] is None:
            return out, "end"
        nxt = latest.get(page["next"])
        if nxt is None:
            return out, "missing"
        if nxt["id"] in seen:
            return out, "end"
        page = nxt


def test_link_following_long_chains_match_a_plain_walk(spark):
    base = "https://example.test/s/E?p="
    runs = {
        # 13 pages, the last one empty
        30: [(i, base + str(i), i + 1 if i < 13 else None, 0 if i == 13 else 1) for i in range(1, 14)],
        # 9 pages, the last links back to page 4
        31: [(i, base + str(i), i + 1 if i < 9 else 4, 1) for i in range(1, 10)],
        # 6 pages, the last links to a page that was never recorded
        32: [(i, base + str(i), i + 1, 1) for i in range(1, 7)],
    }
    rows, pid = [], 0
    for run, pages in runs.items():
        for no, url, nxt, n in pages:
            pid += 1
            rows.append(dict(id=pid, run=run, no=no, url=url, next=None if nxt is None else base + str(nxt), n=n, at=T0))
    # page 5 of run 30 was fetched again later and that copy ends the chain
    pid += 1
    rows.append(dict(id=pid, run=30, no=5, url=base + "5", next=None, n=1, at=T0 + dt.timedelta(seconds=9)))
    data = [(r["id"], 1, r["run"], r["no"], r["url"], 200, r["at"], v2(r["n"], r["next"])) for r in rows]
    got = {}
    for r in replay.link_following(spark.createDataFrame(data, PAGES),
                                   spark.createDataFrame([(1, "odata_v2_json", "sap")], CONTROL)).collect():
        got.setdefault(r.AUDIT_ID, []).append((r.STEP, r.PAGE_ID, r.STOP_REASON))
    for run in runs:
        ids, reason = _walk([r for r in rows if r["run"] == run])
        assert sorted(got[run]) == [(i + 1, p, reason) for i, p in enumerate(ids)]
    assert [p for _, p, _ in sorted(got[30])][-1] == pid


def test_a_small_feed_is_broadcast_and_the_replica_stays_in_place(spark, sf001):
    replica, feed = read_table(spark, sf001, "replica_rows"), read_table(spark, sf001, "change_rows")
    merged = cdc.cdc_merge(replica, feed.where("AUDIT_ID % 7 = 0"), ["SALES_DOC", "ITEM_NO"])
    merged.write.format("noop").mode("overwrite").save()
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "Window" not in plan
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 3
    # only keys that changes have are dealt out, to tell inserts from updates
    assert all("MATERIAL" not in line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_scan_prunes_columns(spark, sf001):
    plan = changes.cast_boolean_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "DESCRIPTION" not in plan.split("ReadSchema")[-1].split("\n")[0]
