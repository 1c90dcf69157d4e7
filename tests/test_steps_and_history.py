"""A caller's step on landed batches, and the history of full extracts (rows made up here)."""

import pytest
from pyspark.sql import functions as F

from feedway.operators import history


EXTRACTS = {1: ["a", "a", "b", None], 2: ["a", "a", None], 3: ["a", "b"], 5: ["a", "b", "c"]}


@pytest.fixture(scope="module")
def extracts(spark):
    return spark.createDataFrame([(v, "x", run) for run, values in EXTRACTS.items() for v in values], "A string, B string, AUDIT_ID bigint")


def spans(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_history_gives_back_every_extract(spark, extracts):
    found = spans(history.record_history(extracts, ["A", "B"]))
    assert found == sorted([("a", "x", 2, 1, 2, False), ("a", "x", 1, 3, 5, True), ("b", "x", 1, 1, 1, False), ("b", "x", 1, 3, 5, True),
                            (None, "x", 1, 1, 2, False), ("c", "x", 1, 5, 5, True)], key=repr)
    for run, values in EXTRACTS.items():
        assert sorted(values, key=repr) == sorted((s[0] for s in found for _ in range(s[2]) if s[3] <= run <= s[4]), key=repr)


def test_extending_the_history_equals_building_it_anew(spark, extracts):
    grown = history.record_history(extracts.where("AUDIT_ID = 1"), ["A", "B"])
    for run in (2, 3, 5):
        grown = history.extended_history(grown, extracts.where(F.col("AUDIT_ID") == run), ["A", "B"])
    assert spans(grown) == spans(history.record_history(extracts, ["A", "B"]))
