"""Jobs that write: the replica a merge or reload switches to, and the quarantine tables of the parsers."""

import pytest

from feedway.plans import changes, payloads, runs, tables
from feedway.sources.replica_store import ReplicaStore


def rows(df):
    return sorted(map(str, df.collect()))


def test_merge_switches_the_replica_and_can_be_repeated(spark, sf001, tmp_path):
    merged = rows(changes.cdc_merge(spark, sf001, str(tmp_path / "sales")))
    store = ReplicaStore(spark, str(tmp_path / "sales"))
    assert rows(store.current()) == merged
    assert store.last_commit().VERSION == 1
    changes.cdc_merge(spark, sf001, str(tmp_path / "sales"))
    assert store.last_commit().VERSION == 2


def test_reload_replaces_the_replica_but_not_by_nothing(spark, sf001, tmp_path, monkeypatch):
    target = str(tmp_path / "inspections")
    before = rows(tables.full_reload(spark, sf001, target))
    assert before
    scan = tables.landing_scan
    monkeypatch.setattr(tables, "landing_scan", lambda *a: scan(*a).where("false"))
    assert rows(tables.full_reload(spark, sf001, target)) == before
    assert ReplicaStore(spark, target).last_commit().VERSION == 1


@pytest.mark.parametrize("parse, fmt", [
    (payloads.parse_atom, "atom_xml_v3"), (payloads.parse_odata_v2, "odata_v2_json"),
    (payloads.parse_odata_v4, "odata_v4_json"), (payloads.parse_odata_delta, "odata_sap")])
def test_parsers_list_unusable_pages(spark, sf001, tmp_path, parse, fmt):
    parse(spark, sf001, str(tmp_path / "parsed"))
    control = payloads._control(spark, sf001)
    expected = payloads.P.quarantine(payloads._pages(spark, sf001), control, [fmt])
    assert rows(spark.read.parquet(str(tmp_path / "parsed/quarantine"))) == rows(expected)


def test_every_log_line_is_a_record_or_in_quarantine(spark, sf001, tmp_path):
    records = runs.parse_run_log(spark, sf001, str(tmp_path / "log")).select("LOG_FILE", "LINE_NO")
    bad = spark.read.parquet(str(tmp_path / "log/quarantine")).select("LOG_FILE", "LINE_NO")
    lines = runs.read_table(spark, sf001, runs.LOG_LINES).select("LOG_FILE", "LINE_NO")
    assert bad.count() > 0
    assert rows(records.unionAll(bad)) == rows(lines)
