"""Typed records with pushed filters, and changes streamed by delta link, from answers made up here."""

import json
from decimal import Decimal
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import datasource as D
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedway.sources import changes, records

ROWS = [{"DOC": f"{k % 3}", "AMOUNT": f"{k}.50", "N": k, "NOTE": "it's" if k == 4 else None} for k in range(8)]
TYPES = "DOC string, AMOUNT decimal(10,2), N int, NOTE string"


def record_source(log):
    """A service that applies ``N gt 3`` but no other condition, and notes each URL in a file."""
    rows = ROWS

    class Service(records.RecordSource):
        @classmethod
        def name(cls):
            return "made_up_records"

        @staticmethod
        def transport(options):
            class Transport:
                def get(self, url):
                    with open(log, "a") as out:
                        out.write(url + "\n")
                    chosen = [r for r in rows if "N%20gt%203" not in url or r["N"] > 3]
                    return 200, json.dumps({"d": {"results": chosen}})

            return Transport()

    return Service


def test_a_condition_is_part_of_the_request_and_rows_stay_the_same(spark, tmp_path):
    log = tmp_path / "urls"
    request = [{"entity_id": 1, "audit_id": 1, "url": "https://example.test/s/E", "format": "odata_v2_json"}]
    table = records.service_records(spark, request, TYPES, record_source(str(log)))
    everything = [(r["DOC"], Decimal(r["AMOUNT"]), r["N"], r["NOTE"]) for r in ROWS]
    assert sorted(map(tuple, table.collect()), key=str) == sorted(everything, key=str)
    cases = {
        "N > 3 and DOC = '1'": ("N gt 3 and DOC eq '1'", lambda r: r[2] > 3 and r[0] == "1"),
        "AMOUNT <= 2.5": ("AMOUNT le 2.50M", lambda r: r[1] <= Decimal("2.5")),
        "NOTE = 'it\\'s'": ("NOTE eq 'it''s'", lambda r: r[3] == "it's"),
        "DOC in ('0', '2')": ("(DOC eq '0' or DOC eq '2')", lambda r: r[0] in "02"),
        "DOC > '1'": (None, lambda r: r[0] > "1"),
        "NOTE is null": (None, lambda r: r[3] is None),
    }
    for where, (sent, holds) in cases.items():
        log.write_text("")
        got = table.where(where).collect()
        assert sorted(map(tuple, got), key=str) == sorted(filter(holds, everything), key=str), where
        options = parse_qs(urlsplit(log.read_text().split()[-1]).query)
        assert set((options.get("$filter") or [""])[0].split(" and ")) == set((sent or "").split(" and ")), where
        assert options["$select"] == ["DOC,AMOUNT,N,NOTE"]


def test_values_that_do_not_fit_their_column_are_null():
    read = lambda kind, text: records.reader_of(T._parse_datatype_string(kind))(text)
    assert [read("int", x) for x in ("7", "-2147483648", "2147483648", "1_0", "x", None)] == [7, -2147483648, None, None, None, None]
    assert [read("decimal(4,2)", x) for x in ("1.5", "99.99", "100", "1.005", "NaN", "")] == [Decimal("1.50"), Decimal("99.99"), None, None, None, None]
    assert [read("boolean", x) for x in ("true", "false", "1")] == [True, False, None]
    assert read("string", "1_0") == "1_0"
    with pytest.raises(ValueError):
        read("date", "2024-01-01")


def test_conditions_that_services_judge_differently_stay_with_spark():
    schema = T._parse_datatype_string("A string, X double, N int, OK boolean")
    said = lambda f, version=2: records.condition(f, schema, version)
    assert said(D.EqualTo(("OK",), True)) == "OK eq true"
    assert said(D.In(("N",), list(range(records.MAX_LISTED + 1)))) is None
    assert said(D.EqualTo(("X",), 0.1)) is None
    assert said(D.StringStartsWith(("A",), "x")) is None
    assert said(D.Not(D.EqualTo(("N",), 1))) is None


def change_source(state):
    """Two entities whose links count up; entity 2 fails as long as the file ``broken`` exists."""
    class Service(changes.ChangeSource):
        @classmethod
        def name(cls):
            return "made_up_changes"

        @staticmethod
        def transport(options):
            class Transport:
                def get(self, url):
                    base, _, link = url.partition("?from=")
                    if base.endswith("E2") and Path(state, "broken").exists():
                        return 503, None
                    if link.endswith("-more"):
                        start = int(link.removesuffix("-more"))
                        return 200, json.dumps({"d": {"results": [{"ID": f"{start}b"}], "__delta": f"{base}?from={start + 1}"}})
                    start = int(link or 0)
                    return 200, json.dumps({"d": {"results": [{"ID": f"{start}a"}], "__next": f"{base}?from={start}-more"}})

            return Transport()

    return Service


def test_a_stream_goes_on_from_the_saved_links_after_a_restart_and_a_failure(spark, tmp_path):
    bases = {k: f"https://example.test/s/E{k}" for k in (1, 2)}
    requests = [{"entity_id": k, "url": url, "format": "odata_sap"} for k, url in bases.items()]

    def poll():
        stream = changes.service_changes(spark, requests, f"{tmp_path}/links", change_source(str(tmp_path)))
        query = stream.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start(f"{tmp_path}/out", format="parquet")
        query.awaitTermination()

    def landed():
        out = spark.read.parquet(f"{tmp_path}/out").select("ENTITY_ID", "POLL", "START_URL", F.col("RECORD")["ID"])
        return sorted(map(tuple, out.collect()))

    expected = lambda polls: sorted((k, n + 1, url + (f"?from={n}" if n else ""), f"{n}{part}") for n in range(polls) for k, url in bases.items() for part in "ab")
    poll()
    assert landed() == expected(1)
    (tmp_path / "broken").touch()
    with pytest.raises(Exception, match="503"):
        poll()
    assert landed() == expected(1)
    (tmp_path / "broken").rename(tmp_path / "mended")
    poll()
    assert landed() == expected(2)
    poll()
    assert landed() == expected(3)
