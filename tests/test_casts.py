import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedway.functions import casts


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("v")).first().v


@pytest.mark.parametrize("text,want", [
    (" 7 ", Decimal(7)), ("2.5", Decimal(3)), ("-2.5", Decimal(-3)), ("1e3", Decimal(1000)), ("", None),
    ("x", None), ("12-", None), ("1d", None), (None, None), ("9" * 39, None),
])
def test_cast_integer(spark, text, want):
    assert one(spark, casts.cast_integer, text) == want


@pytest.mark.parametrize("text,want", [
    ("12345678901234567890.123456789", Decimal("12345678901234567890.1234567890")),
    ("0.00000000005", Decimal("0.0000000001")), ("12-", None), ("n/a", None), ("", None),
    ("1" * 29, None), (" 3.5 ", Decimal("3.5")),
])
def test_cast_decimal(spark, text, want):
    assert one(spark, casts.cast_decimal, text) == want


def test_cast_double(spark):
    assert one(spark, casts.cast_double, "INF") == float("inf")
    assert one(spark, casts.cast_double, "-Infinity") == float("-inf")
    nan = one(spark, casts.cast_double, "NaN")
    assert nan != nan
    assert one(spark, casts.cast_double, " 1.5e2 ") == 150.0
    for bad in ["n/a", "12-", "", "1d", "0x10", None]:
        assert one(spark, casts.cast_double, bad) is None


@pytest.mark.parametrize("text,want", [
    ("yes", True), (" Y ", True), ("T", True), ("1", True), ("0", False), ("no", False), ("F", False),
    ("X", None), ("on", None), ("off", None), ("", None), (None, None),
])
def test_cast_boolean(spark, text, want):
    assert one(spark, casts.cast_boolean, text) == want


@pytest.mark.parametrize("text,want", [
    ("2024-01-02T03:04:05+02:00", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("2024-01-02", dt.datetime(2024, 1, 2)),
    ("2024-01-02 03:04", dt.datetime(2024, 1, 2, 3, 4)),
    ("2024-01-02T03:04:05.1234567Z", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    ("/Date(1700000000000)/", dt.datetime(2023, 11, 14, 22, 13, 20)),
    ("/Date(1700000000000+0100)/", dt.datetime(2023, 11, 14, 22, 13, 20)),
    ("/Date(-1000)/", dt.datetime(1969, 12, 31, 23, 59, 59)),
    ("2026-02-30", None), ("00000000", None), ("", None), ("garbage", None), (None, None),
    ("2024-13-01T00:00:00", None),
])
def test_cast_timestamp(spark, text, want):
    assert one(spark, casts.cast_timestamp, text) == want


def test_cast_string_keeps_text(spark):
    assert one(spark, casts.cast_string, "  Träger 伝動 ") == "  Träger 伝動 "


def test_edm_type_mapping():
    assert casts.spark_type_for_edm("Edm.Int32") == "decimal(38,0)"
    assert casts.spark_type_for_edm("Edm.Decimal") == "decimal(38,10)"
    assert casts.spark_type_for_edm("Edm.Single") == "double"
    assert casts.spark_type_for_edm("Edm.Guid") == "string"
    assert casts.spark_type_for_edm(None) == "string"
