"""Lenient casts of landed text, chosen per column by its EDM type.

Landed values are text exactly as the service sent them.  A typed view reads each one through
the cast for its declared type; text that does not convert becomes NULL and the row is kept.
All casts are ``try_cast``-based JVM expressions, so they stay inside whole-stage codegen and
never fail a job on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional point, optional exponent;
# surrounding white space is allowed (Spark's casts trim it).
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Infinity and not-a-number spellings accepted for floating point (case-insensitive).
SPECIAL_DOUBLE_PATTERN = r"^(?i)\s*([+-]?(inf|infinity)|nan)\s*$"
# Boolean spellings, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]
# ISO date with optional time, fraction and zone: yyyy-mm-dd[(T| )hh:mm[:ss[.f+]]][Z|+hh:mm].
ISO_TIMESTAMP_PATTERN = (
    r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?)"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\s*$"
)
# OData v2 JSON dates: /Date(milliseconds)/ with an optional, ignored +hhmm / -hhmm offset.
ODATA_DATE_PATTERN = r"^\s*/Date\((-?[0-9]+)([+-][0-9]{4})?\)/\s*$"

INTEGER_TYPE = T.DecimalType(38, 0)
DECIMAL_TYPE = T.DecimalType(38, 10)
_EPOCH = "1970-01-01 00:00:00"
# Milliseconds that a timestamp, a 64-bit count of microseconds, can hold.
MAX_MILLIS = (1 << 63) // 1000 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def cast_string(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """A landed field as text; nested values (struct, map, array) become compact JSON text."""
    c = _col(c)
    if isinstance(data_type, (T.StructType, T.MapType, T.ArrayType)):
        return F.to_json(c)
    return c.cast("string")


def cast_integer(c: Column | str) -> Column:
    """Integer as decimal(38,0); decimals and exponents round half away from zero.

    One guard regex keeps the accepted spellings exact (no hex, no type suffixes, ASCII
    digits only); the conversion itself is Spark's cast, which trims white space.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(INTEGER_TYPE))


def cast_decimal(c: Column | str) -> Column:
    """decimal(38,10), rounded half away from zero; more than 28 integer digits is NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(DECIMAL_TYPE))


def cast_double(c: Column | str) -> Column:
    """Nearest double; INF / Infinity with optional sign and NaN are accepted."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN) | c.rlike(SPECIAL_DOUBLE_PATTERN), c.try_cast("double"))


def cast_boolean(c: Column | str) -> Column:
    """true / false from the usual spellings, any case; anything else is NULL."""
    t = F.lower(trimmed(c))
    return F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))


def cast_timestamp(c: Column | str) -> Column:
    """timestamp_ntz from ISO text (zone dropped, wall clock kept) or /Date(ms)/ (UTC).

    The guard accepts only full dates with optional time and takes the zone off; Spark's cast
    then truncates fractions to microseconds.  Dates beyond what a timestamp holds are NULL.
    """
    c = _col(c)
    millis = F.regexp_extract(c, ODATA_DATE_PATTERN, 1).try_cast("bigint")
    millis = F.when(millis.between(-MAX_MILLIS, MAX_MILLIS), millis)
    odata = F.timestamp_add("MILLISECOND", millis, F.lit(_EPOCH).cast(T.TimestampNTZType()))
    wall_clock = F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 1)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), wall_clock.try_cast(T.TimestampNTZType())).when(
        c.rlike(ODATA_DATE_PATTERN), odata
    )


# EDM types and the Spark type a landed column of that type is read as.
EDM_SPARK_TYPES = {
    "Edm.Int32": "decimal(38,0)",
    "Edm.Int64": "decimal(38,0)",
    "Edm.Decimal": "decimal(38,10)",
    "Edm.Double": "double",
    "Edm.Single": "double",
    "Edm.Boolean": "boolean",
    "Edm.DateTime": "timestamp_ntz",
}

_CASTS_BY_SPARK_TYPE = {
    "decimal(38,0)": cast_integer,
    "decimal(38,10)": cast_decimal,
    "double": cast_double,
    "boolean": cast_boolean,
    "timestamp_ntz": cast_timestamp,
    "string": cast_string,
}


def spark_type_for_edm(edm_type: str | None) -> str:
    """Spark type name for an EDM type; unknown or missing types are text."""
    return EDM_SPARK_TYPES.get(edm_type or "", "string")


def spark_type_for_edm_col(edm_type: Column) -> Column:
    """The same mapping as a column expression, for metadata held in a DataFrame."""
    mapping = F.create_map(*[x for k, v in EDM_SPARK_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(mapping[edm_type], F.lit("string"))


def cast_for_spark_type(c: Column | str, spark_type: str) -> Column:
    """The lenient cast that produces ``spark_type`` from landed text."""
    return _CASTS_BY_SPARK_TYPE[spark_type](c)
