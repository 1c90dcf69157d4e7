"""OData system query options: a column selection, a filter and an ordering sent to the service."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_options(
    select: Sequence[str] | None = None,
    filter_: str | None = None,
    orderby: Sequence[str] | None = None,
    top: int | None = None,
    skip: int | None = None,
) -> list[tuple[str, str]]:
    """The ($name, value) pairs for a request, in a fixed order; empty parts are left out."""
    opts = []
    if select:
        opts.append(("$select", ",".join(select)))
    if filter_:
        opts.append(("$filter", filter_))
    if orderby:
        opts.append(("$orderby", ",".join(orderby)))
    if top is not None:
        opts.append(("$top", str(int(top))))
    if skip is not None:
        opts.append(("$skip", str(int(skip))))
    return opts


def encode_options(opts: list[tuple[str, str]]) -> str:
    return "&".join(f"{k}={quote(v, safe=',$')}" for k, v in opts)


def with_options(url: Column, options: Column) -> Column:
    """``url`` with an encoded option string appended after '?' or '&'."""
    sep = F.when(F.instr(url, "?") > 0, F.lit("&")).otherwise(F.lit("?"))
    return F.when((options.isNull()) | (options == ""), url).otherwise(F.concat(url, sep, options))


def key_options(keys: Column) -> Column:
    """$select and $orderby on the business keys (a stable order for offset paging)."""
    joined = F.array_join(keys, ",")
    encoded = F.url_encode(joined)
    return F.when(F.size(keys) > 0, F.concat(F.lit("$select="), encoded, F.lit("&$orderby="), encoded))
