"""Source field names: decoding of escaped characters and safe object names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escaped character in an OData / XML name: '_x' + four hex digits + '_'.
ESCAPE_PATTERN = r"_x([0-9A-Fa-f]{4})_"
_ESCAPE_RE = re.compile(ESCAPE_PATTERN)


def decode_name(name: str) -> str:
    """Replace each _xHHHH_ by its character in one left-to-right pass (surrogates kept)."""

    def repl(m: re.Match) -> str:
        code = int(m.group(1), 16)
        return m.group(0) if 0xD800 <= code <= 0xDFFF else chr(code)

    return _ESCAPE_RE.sub(repl, name)


def decode_name_col(c: Column | str) -> Column:
    """Column form of :func:`decode_name`, built from split / regexp_extract_all / zip_with."""
    c = F.col(c) if isinstance(c, str) else c
    pieces = F.split(c, ESCAPE_PATTERN, -1)
    codes = F.regexp_extract_all(c, F.lit(ESCAPE_PATTERN), 1)

    def char_of(h: Column) -> Column:
        code = F.conv(h, 16, 10).cast("int")
        return F.when(
            (code >= 0xD800) & (code <= 0xDFFF), F.concat(F.lit("_x"), h, F.lit("_"))
        ).otherwise(F.decode(F.unhex(h), "UTF-16BE"))

    chars = F.concat(F.transform(codes, char_of), F.array(F.lit("")))
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.array_join(F.zip_with(pieces, chars, lambda p, ch: F.concat(p, ch)), "")
    )


def sanitize_name_col(c: Column | str) -> Column:
    """Safe object name: '_x0020_' and '-' become '_', other symbols go, '_' runs collapse."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.replace(c, F.lit("_x0020_"), F.lit("_"))
    s = F.replace(s, F.lit("-"), F.lit("_"))
    s = F.regexp_replace(s, r"[^A-Za-z0-9_]", "")
    return F.regexp_replace(s, r"_+", "_")


def landed_name(name: str) -> str:
    """Column name of a decoded field in a landed table: each space written as '_'."""
    return name.replace(" ", "_")
