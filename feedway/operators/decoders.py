"""Per-page payload decoders, run on the executors as Python UDFs.

Spark's own JSON reader rewrites numbers (15.110650 becomes 15.11065, 29-digit values become
doubles) and its variant type sorts object members, while a landed record must keep every
digit and the body's member order.  Its XML reader matches prefixes, not namespaces.  These
small decoders therefore parse one page body each with the standard library (json with raw
number text, ElementTree with namespaces); exploding, joining and aggregating the records
stays in Spark.
"""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET
from urllib.parse import urljoin

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedway.functions.names import decode_name

ATOM_NS = "http://www.w3.org/2005/Atom"
METADATA_NS = "http://schemas.microsoft.com/ado/2007/08/dataservices/metadata"

JSON_FORMATS = ("odata_v2_json", "odata_v4_json", "odata_sap")
ATOM_FORMAT = "atom_xml_v3"
KNOWN_FORMATS = (ATOM_FORMAT,) + JSON_FORMATS

_TEXT = T.StringType()
PAGE_SCHEMA = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", _TEXT),
    T.StructField("records", T.ArrayType(T.ArrayType(T.StructType([T.StructField("name", _TEXT), T.StructField("value", _TEXT)])))),
    T.StructField("next_link", _TEXT),
    T.StructField("delta_link", _TEXT),
])
EDMX_SCHEMA = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", _TEXT),
    T.StructField("properties", T.ArrayType(T.StructType([
        T.StructField("entity_type", _TEXT),
        T.StructField("position", T.IntegerType()),
        T.StructField("raw_name", _TEXT),
        T.StructField("edm_type", _TEXT),
        T.StructField("nullable", _TEXT),
    ]))),
])


class _Raw(str):
    """Number text exactly as written in the body."""


def _compact(value) -> str:
    """Compact JSON text of a nested value: no extra white space, members in body order."""
    if isinstance(value, _Raw):
        return str(value)
    if isinstance(value, list) and not isinstance(value, _Pairs):
        return "[" + ",".join(_compact(v) for v in value) + "]"
    if isinstance(value, _Pairs):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(v) for k, v in value) + "}"
    return json.dumps(value, ensure_ascii=False)


class _Pairs(list):
    """A JSON object as its (name, value) pairs in body order."""

    def get(self, name, default=None):
        found = default
        for k, v in self:
            if k == name:
                found = v
        return found


LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _valid(text: str) -> str:
    """Text as it can be stored: half a surrogate pair, which JSON can escape, becomes U+FFFD."""
    return LONE_SURROGATE.sub("\ufffd", text)


def _no_number(name: str):
    raise ValueError(f"{name} is not a JSON value")


def _text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return _valid(value)
    return _valid(_compact(value))


def _record(obj) -> dict:
    if not isinstance(obj, _Pairs):
        return {}
    out = {}
    for k, v in obj:
        out[_valid(k)] = _text(v)
    return out


def _link(value):
    return _valid(value) if isinstance(value, str) and not isinstance(value, _Raw) and value != "" else None


def decode_json_page(body, fmt, url):
    """One JSON page: (ok, error, records, next link, delta link)."""
    if body is None:
        return False, "no body", None, None, None
    try:
        doc = json.loads(body, object_pairs_hook=_Pairs, parse_float=_Raw, parse_int=_Raw,
                         parse_constant=_no_number)
    except ValueError as exc:
        return False, f"invalid json: {exc}", None, None, None
    if not isinstance(doc, _Pairs):
        return True, None, [], None, None
    if fmt == "odata_v4_json":
        rows = doc.get("value")
        nxt = _link(doc.get("@odata.nextLink"))
        nxt = urljoin(url, nxt) if nxt is not None and url is not None else nxt
        delta = _link(doc.get("@odata.deltaLink"))
        delta = urljoin(url, delta) if delta is not None and url is not None else delta
    else:
        d = doc.get("d")
        d = d if isinstance(d, _Pairs) else _Pairs()
        rows = d.get("results")
        nxt = _link(d.get("__next"))
        delta = _link(d.get("__delta"))
    records = [_record(r) for r in rows] if isinstance(rows, list) and not isinstance(rows, _Pairs) else []
    return True, None, records, nxt, delta


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def decode_atom_page(body):
    """One Atom feed: a record per entry with content/properties, names decoded, values as text."""
    if body is None:
        return False, "no body", None, None, None
    try:
        root = ET.fromstring(body)
    except ET.ParseError as exc:
        return False, f"invalid xml: {exc}", None, None, None
    entry_tag = f"{{{ATOM_NS}}}entry"
    entries = [root] if root.tag == entry_tag else root.findall(entry_tag)
    records = []
    null_attr = f"{{{METADATA_NS}}}null"
    for entry in entries:
        content = entry.find(f"{{{ATOM_NS}}}content")
        if content is None:
            continue
        props = content.find(f"{{{METADATA_NS}}}properties")
        if props is None:
            continue
        rec = {}
        for el in props:
            name = decode_name(_local(el.tag))
            if el.get(null_attr) == "true" or (not el.text and len(el) == 0):
                rec[name] = None
            else:
                rec[name] = "".join(el.itertext())
        records.append(rec)
    return True, None, records, None, None


def decode_page(body, fmt, url):
    """One page under its format.  A page that can't be read gives an error text, never a failed job."""
    if fmt == ATOM_FORMAT:
        return decode_atom_page(body)
    if fmt in JSON_FORMATS:
        try:
            return decode_json_page(body, fmt, url)
        except RecursionError:
            return False, "invalid json: nested too deeply", None, None, None
    return False, f"unknown format: {fmt}", None, None, None


def decode_edmx(body):
    """Declared properties of every entity type, in document order."""
    if body is None:
        return False, "no body", None
    try:
        root = ET.fromstring(body)
    except ET.ParseError as exc:
        return False, f"invalid xml: {exc}", None
    props = []
    for et in root.iter():
        if _local(et.tag) != "EntityType":
            continue
        for p in et:
            if _local(p.tag) == "Property" and p.get("Name") is not None:
                props.append((et.get("Name"), len(props) + 1, p.get("Name"), p.get("Type"), p.get("Nullable")))
    return True, None, props


# Plain functions, not pandas ones: Spark sends them a hundred bodies at a time.  An Arrow batch has up
# to 10,000, and parsed records take many times the memory of their text.
@F.udf(returnType=PAGE_SCHEMA, useArrow=False)
def _decode_pairs(body, fmt, url):
    """As :func:`decode_page`, each record as its (name, value) pairs: a map would lose their order on its way."""
    ok, error, records, next_link, delta_link = decode_page(body, fmt, url)
    return ok, error, records and [list(r.items()) for r in records], next_link, delta_link


@F.udf(returnType=EDMX_SCHEMA, useArrow=False)
def decode_edmx_docs(body):
    return decode_edmx(body)


# Each use of a decoded field would otherwise decode the body again.
_decode_pairs = _decode_pairs.asNondeterministic()
decode_edmx_docs = decode_edmx_docs.asNondeterministic()


def decode_pages(body, fmt, url):
    """Column with the decoded page, each record as a map in the body's order; the body is decoded once."""
    as_maps = lambda d: d.withField("records", F.transform(d["records"], F.map_from_entries))
    return F.transform(F.array(_decode_pairs(body, fmt, url)), as_maps)[0]
