"""The records of a service as a typed table, with filters that the service applies.

``service_records(spark, requests, "DOC string, AMOUNT decimal(15,2)")`` fetches the declared
columns only ($select).  A ``where`` on them becomes part of the request ($filter) as far as the
service judges it as Spark does.  Spark applies every condition once more, so rows are the
same with and without pushdown, even if the service compares text more loosely.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as D
from pyspark.sql import types as T

from feedway.functions.odata import query_options
from feedway.session import ensure_importable
from feedway.sources.http import PageSource, _Request, usable_records

#: A longer list of values would make the URL too long for many services; Spark applies it alone.
MAX_LISTED = 20
COMPARISONS = {D.EqualTo: "eq", D.GreaterThan: "gt", D.GreaterThanOrEqual: "ge", D.LessThan: "lt", D.LessThanOrEqual: "le"}


def _whole(bits: int) -> Callable[[str], int | None]:
    return lambda text: value if -(1 << bits - 1) <= (value := int(text)) < 1 << bits - 1 else None


def _decimal(kind: T.DecimalType) -> Callable[[str], Decimal | None]:
    def read(text: str) -> Decimal | None:
        value = Decimal(text)
        fits = value.is_finite() and value == round(value, kind.scale) and abs(value) < 10 ** (kind.precision - kind.scale)
        return round(value, kind.scale) if fits else None

    return read


def reader_of(kind: T.DataType) -> Callable[[str | None], object]:
    """Turns a field's text into a value of the type; NULL where it isn't one or would lose digits."""
    if isinstance(kind, T.DecimalType):
        read = _decimal(kind)
    else:
        simple = {T.StringType: str, T.IntegerType: _whole(32), T.LongType: _whole(64), T.DoubleType: float,
                  T.BooleanType: {"true": True, "false": False}.get}
        if type(kind) not in simple:
            raise ValueError(f"declare the column as string and cast it: {kind.simpleString()}")
        read = simple[type(kind)]

    def value(text: str | None) -> object:
        try:
            return None if text is None or (read is not str and "_" in text) else read(text)
        except (ValueError, InvalidOperation):
            return None

    return value


def _literal(value: object, version: int) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, Decimal) and value.is_finite():
        return f"{value:f}" + ("M" if version < 4 else "")
    return None


def condition(given: D.Filter, schema: T.StructType, version: int) -> str | None:
    """The filter in the service's words, or None where only Spark can apply it.

    Text is compared for equality only, since services order it by other rules.  Floating-point
    numbers are left to Spark, as both sides may round them differently.
    """
    if not isinstance(given, (*COMPARISONS, D.In)) or len(given.attribute) != 1:
        return None
    name = given.attribute[0]
    kind = schema[name].dataType
    if isinstance(kind, T.DoubleType) or (isinstance(kind, (T.StringType, T.BooleanType)) and not isinstance(given, (D.EqualTo, D.In))):
        return None
    if isinstance(given, D.In):
        values = [_literal(v, version) for v in given.value if v is not None]
        if not values or None in values or len(values) > MAX_LISTED:
            return None
        return "(" + " or ".join(f"{name} eq {v}" for v in values) + ")"
    value = _literal(given.value, version)
    return None if value is None else f"{name} {COMPARISONS[type(given)]} {value}"


class _RecordReader(D.DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType, transport):
        self.options, self.schema, self.transport = options, schema, transport
        self.requests = json.loads(options["requests"])
        self.filter = options.get("filter")

    def pushFilters(self, filters: list[D.Filter]) -> Iterator[D.Filter]:
        version = 4 if any("v4" in (r.get("format") or "") for r in self.requests) else 2
        parts = [c for c in (condition(f, self.schema, version) for f in filters) if c]
        if self.filter and parts:
            parts.insert(0, f"({self.filter})")
        self.filter = " and ".join(parts) or self.filter
        return iter(filters)

    def partitions(self) -> list[_Request]:
        return [_Request(r) for r in self.requests]

    def read(self, partition: _Request) -> Iterator[tuple]:
        columns = [(f.name, reader_of(f.dataType)) for f in self.schema.fields]
        options = query_options(select=[name for name, _ in columns], filter_=self.filter)
        for records, _ in usable_records(partition.request, self.transport(self.options), options):
            for record in records:
                yield tuple(value(record.get(name)) for name, value in columns)


class RecordSource(PageSource):
    """The ``feedway_records`` data source (see the module documentation)."""

    @classmethod
    def name(cls) -> str:
        return "feedway_records"

    def schema(self) -> str:
        raise ValueError("state the columns to fetch with .schema(...)")

    def reader(self, schema: T.StructType) -> _RecordReader:
        return _RecordReader(self.options, schema, self.transport)


def service_records(spark: SparkSession, requests: list[dict], schema: str, source: type[RecordSource] = RecordSource, **options) -> DataFrame:
    """The declared columns of the records that ``requests`` lead to; all requests speak one protocol version.

    ``filter`` and the connection options are those of the page source.  A page that can't be
    fetched or read fails the job, as a part of the records would be missing.
    """
    versions = {"v4" in (r.get("format") or "") for r in requests}
    if len(versions) > 1:
        raise ValueError("requests of different protocol versions need a table each")
    ensure_importable(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(source)
    return spark.read.format(source.name()).schema(schema).options(requests=json.dumps(requests), **{k: str(v) for k, v in options.items()}).load()
