"""Fetching pages from a REST / OData service as a Spark data source.

``spark.read.format("feedway_pages")`` takes a JSON list of requests (one per entity run:
entity id, run id, start URL, strategy and response format) and fetches each on an executor,
one input partition per request:

* ``single``  one GET; paging options and links are ignored;
* ``offset``  ``$top`` / ``$skip`` pages until the first empty one;
* ``linked``  follow next links until none is left or a page is empty.

It returns the page table (ENTITY_ID, AUDIT_ID, PAGE_NO, URL, HTTP_STATUS, FETCHED_AT, BODY),
so fetching stays separate from parsing and a serial link chain is still parsed in parallel.
Options ``select``, ``filter`` and ``orderby`` are sent to the service as $select, $filter
and $orderby instead of being applied after the fetch.  Options ``user``, ``password``,
``timeout``, ``headers`` (a JSON object) and ``ca_bundle`` describe the connection.  Another source
than HTTP is a subclass of :class:`PageSource` with its own :meth:`PageSource.transport`.
"""

from __future__ import annotations

import base64
import datetime as dt
import itertools
import json
import ssl
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from feedway.functions.odata import encode_options, query_options
from feedway.operators.decoders import decode_page
from feedway.session import ensure_importable

PAGE_TABLE_SCHEMA = (
    "ENTITY_ID bigint, AUDIT_ID bigint, PAGE_NO int, URL string, HTTP_STATUS int, FETCHED_AT timestamp, BODY string"
)
DEFAULT_PAGE_SIZE = 2000
DEFAULT_TIMEOUT_S = 300


class HttpTransport:
    """GET with basic authentication, decompressed body, no retries (a failure fails the run).

    ``headers`` are sent with each request; ``ca_bundle`` is a file of the authorities to trust.
    """

    def __init__(self, user: str | None, password: str | None, timeout: float, headers: dict[str, str] | None = None, ca_bundle: str | None = None):
        self.context = ssl.create_default_context(cafile=ca_bundle)
        self.headers = {"Accept": "application/json, application/atom+xml", "Accept-Encoding": "identity"} | (headers or {})
        if user is not None:
            token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
            self.headers["Authorization"] = f"Basic {token}"
        self.timeout = timeout

    def get(self, url: str) -> tuple[int, str | None]:
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout, context=self.context) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace")


def _with_paging(url: str, top: int, skip: int) -> str:
    sep = "&" if "?" in url else "?"
    return url + sep + encode_options(query_options(top=top, skip=skip))


def _with_options(url: str, options: list[tuple[str, str]]) -> str:
    if not options:
        return url
    return url + ("&" if "?" in url else "?") + encode_options(options)


def walk(request: dict, transport, pushdown: list[tuple[str, str]] | None = None) -> Iterator[tuple[tuple, tuple]]:
    """All pages of one request under its strategy, one at a time: the page-table row and the decoded page.

    A link chain ends at a link seen before; an offset fetch fails when the service sends a
    page again instead of going on, since the rest would be lost.

    ``pushdown`` options ($select, $filter, $orderby) go on the first request of a single or
    linked fetch (next links already carry them) and on every page of an offset fetch.
    """
    strategy = request.get("strategy", "single")
    fmt = request.get("format") or "atom_xml_v3"
    url = _with_options(request["url"], pushdown or [])

    def get(page_no: int, u: str) -> tuple[tuple, tuple]:
        status, body = transport.get(u)
        row = (request["entity_id"], request["audit_id"], page_no, u, status,
               dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body)
        return row, decode_page(body, fmt, url) if status == 200 else (False, f"http {status}", None, None, None)

    if strategy == "single":
        yield get(1, url)
    elif strategy == "offset":
        top = int(request.get("top") or DEFAULT_PAGE_SIZE)
        before = None
        for page_no in itertools.count(1):
            page, found = get(page_no, _with_paging(url, top, (page_no - 1) * top))
            yield page, found
            ok, _, records, _, _ = found
            if not ok or not records:
                break
            if records == before:
                raise RuntimeError(f"{page[3]} repeats the page before it")
            before = records
    elif strategy == "linked":
        seen = set()
        for page_no in itertools.count(1):
            seen.add(url)
            page, found = get(page_no, url)
            yield page, found
            ok, _, records, nxt, _ = found
            if not ok or not records or not nxt or nxt in seen:
                break
            url = nxt
    else:
        raise ValueError(f"unknown strategy: {strategy}")


def fetch(request: dict, transport, pushdown: list[tuple[str, str]] | None = None) -> Iterator[tuple]:
    """The page-table rows of :func:`walk`."""
    return (page for page, _ in walk(request, transport, pushdown))


def usable_records(request: dict, transport, pushdown: list[tuple[str, str]] | None = None) -> Iterator[tuple[list[dict[str, str]], str | None]]:
    """Records and delta link of each page of :func:`walk`; a page that can't be used fails the task."""
    for page, (ok, error, records, _, delta_link) in walk(request, transport, pushdown):
        if not ok:
            raise RuntimeError(f"{page[3]}: {error}")
        yield records or [], delta_link


class _Request(InputPartition):
    def __init__(self, request: dict):
        self.request = request


class _PageReader(DataSourceReader):
    def __init__(self, options: dict, transport):
        self.options, self.transport = options, transport
        self.requests = json.loads(options.get("requests", "[]"))

    def partitions(self):
        return [_Request(r) for r in self.requests]

    def _pushdown(self) -> list[tuple[str, str]]:
        select = self.options.get("select")
        orderby = self.options.get("orderby")
        return query_options(
            select=select.split(",") if select else None,
            filter_=self.options.get("filter"),
            orderby=orderby.split(",") if orderby else None,
        )

    def read(self, partition: _Request):
        yield from fetch(partition.request, self.transport(self.options), self._pushdown())


class PageSource(DataSource):
    """The ``feedway_pages`` data source (see the module documentation)."""

    @classmethod
    def name(cls) -> str:
        return "feedway_pages"

    def schema(self) -> str:
        return PAGE_TABLE_SCHEMA

    @staticmethod
    def transport(options: dict):
        """What answers GET requests, made from the source's options on the executor."""
        return HttpTransport(options.get("user"), options.get("password"), float(options.get("timeout", DEFAULT_TIMEOUT_S)),
                             json.loads(options.get("headers", "{}")), options.get("ca_bundle"))

    def reader(self, schema):
        return _PageReader(self.options, self.transport)


def fetch_pages(spark, requests: list[dict], source: type[PageSource] = PageSource, **options):
    """The page table of ``requests`` (see the module documentation)."""
    ensure_importable(spark)
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).option("requests", json.dumps(requests))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
