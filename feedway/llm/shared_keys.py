"""Find which keys of a document, such as hashes of passages, also occur in other documents.

Keys travel packed, many in a row of their bucket.  Keys that
recur within a few megabytes of text are settled there: only their first document goes on to
meet the others.  A key that a large share of all documents holds thus costs each bucket one entry
per such stretch of text, not one per document.  What a bucket finds is packed again, for many
documents together, so the rows sent don't multiply with documents and buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedway.llm.text import lists, mixed, slices
from feedway.session import ensure_importable

#: About as many keys as one bucket should hold.
BUCKET_KEYS = 1_000_000
#: Text whose keys are settled and sent together; they take many times its size in memory.
SETTLED_BYTES = 2 << 20
PACKED = "bucket int, known boolean, size int, entries binary"
#: What an entry holds after its document: place and key, or for a settled one its place, partner and the place there.
OPEN, SETTLED = (np.int32, np.int32), (np.int32, np.int64, np.int32)
#: What is known of each shared place.
FOUND = {"places": np.int32, "partners": np.int64, "partner_places": np.int32}
SQL_TYPES = {np.int32: "int", np.int64: "bigint"}


def buckets_for(n_keys: float) -> int:
    return 16 + int(n_keys / BUCKET_KEYS)


def squeezed(*columns: np.ndarray) -> bytes:
    """Numbers of one or more columns, compressed by the place value of their bytes: high bytes hardly differ."""
    planes = [np.ascontiguousarray(c.view(np.uint8).reshape(len(c), -1).T).tobytes() for c in columns]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def spread(data: bytes, size: int, *kinds: type) -> list[np.ndarray]:
    """The columns that :func:`squeezed` took, each with ``size`` numbers of its kind."""
    widths = [np.dtype(k).itemsize for k in kinds]
    raw = np.frombuffer(pa.decompress(data, size * sum(widths), codec="zstd", asbytes=True), np.uint8)
    parts = np.split(raw, np.cumsum(widths)[:-1] * size)
    return [np.ascontiguousarray(x.reshape(w, size).T).view(k).ravel() for x, w, k in zip(parts, widths, kinds)]


def _rows(bucket: np.ndarray, known: bool, doc: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket; within a bucket, entries keep their order, that of their documents."""
    order = np.argsort(bucket, kind="stable")
    bucket, doc, columns = bucket[order], doc[order], [c[order] for c in columns]
    first = np.flatnonzero(np.concatenate([[True], np.diff(bucket) != 0])) if len(bucket) else np.zeros(0, np.int64)
    bounds = np.append(first, len(bucket))
    data = [squeezed(np.diff(doc[a:b], prepend=0), *(c[a:b] for c in columns)) for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[first].astype(np.int32)), pa.array(np.full(len(first), known)), pa.array(np.diff(bounds).astype(np.int32)), pa.array(data, pa.binary())],
        [x.split()[0] for x in PACKED.split(", ")])


def _runs(doc: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries by key, then document; for each the first of its key; and whether its key has several documents."""
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    n = np.arange(len(key))
    starts = np.concatenate([[True], np.diff(key) != 0]) if len(key) else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(starts, n, 0))
    last = np.append(np.flatnonzero(starts)[1:], len(key)) - 1
    several = np.repeat(doc[last] != doc[first[last]], np.diff(np.append(np.flatnonzero(starts), len(key)))) if len(key) else starts
    return order, first, several


def _pack(doc: np.ndarray, place: np.ndarray, key: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    order, first, several = _runs(doc, key)
    doc, place, key = doc[order], place[order], key[order]
    bucket = ((key >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    short = (key & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
    leads = doc == doc[first]
    by_doc = np.argsort(doc, kind="stable")
    for known, chosen in ((False, ~several), (True, several & leads)):
        k = by_doc[chosen[by_doc]]
        yield _rows(bucket[k], known, doc[k], place[k], short[k])
    k = by_doc[(several & ~leads)[by_doc]]
    yield _rows(buckets + doc[k] % buckets, True, doc[k], place[k], doc[first[k]], place[first[k]])


def _unpacked(table: pa.Table, *kinds: type) -> list[np.ndarray]:
    """The documents and other columns of all entries in some packed rows."""
    entries = [spread(data, n, np.int64, *kinds) for data, n in zip(table.column("entries").to_pylist(), table.column("size").to_pylist())]
    return [np.concatenate(c) for c in zip(*((np.cumsum(e[0]), *e[1:]) for e in entries))]


def shared_keys(docs: DataFrame, text: str, doc_id: str, keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]],
                buckets: int, wanted: Sequence[str] = tuple(FOUND)) -> DataFrame:
    """(doc, n_shared, *wanted): the places in each document whose key occurs in another one, one row per document that has any.

    ``keys`` gives row, place and 64-bit key of everything to compare in a batch of texts.  A
    partner is a document with a smaller id and the same key, or the document itself where it
    has the smallest.  Rows without an id take no part.  Keys are compared by 32 bits within
    their bucket, so a few places may be reported that aren't shared; none is missed.
    """
    ensure_importable(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1), SETTLED_BYTES):
                ids = batch.column(0)[start:stop].to_numpy(zero_copy_only=False)
                row, place, key = keys(batch.column(1)[start:stop])
                yield from _pack(ids[row], place.astype(np.int32), key, buckets)

    def meet(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() >= buckets:
            doc, place, partner, partner_place = _unpacked(table, *SETTLED)
        else:
            doc, place, key = _unpacked(table, *OPEN)
            known = np.repeat(table.column("known").to_numpy(), table.column("size").to_numpy())
            order, first, several = _runs(doc, key)
            doc, place, known = doc[order], place[order], known[order]
            starts = np.unique(first)
            seen = np.repeat(np.logical_or.reduceat(known, starts), np.diff(np.append(starts, len(doc)))) if len(doc) else several
            partner, partner_place = doc[first], place[first]
            chosen = several | seen
            doc, place, partner, partner_place = doc[chosen], place[chosen], partner[chosen], partner_place[chosen]
        order = np.lexsort((place, doc))
        found = dict(zip(FOUND, (place, partner, partner_place)))
        part = (mixed(doc.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        return pa.Table.from_batches([_rows(part[order], True, doc[order], *(found[c][order] for c in wanted))])

    def gather(table: pa.Table) -> pa.Table:
        doc, *found = _unpacked(table, *(FOUND[c] for c in wanted))
        order = np.argsort(doc, kind="stable")
        doc = doc[order]
        starts = np.flatnonzero(np.concatenate([[True], np.diff(doc) != 0]))
        bounds = np.append(starts, len(doc))
        return pa.table({"doc": doc[starts], "n_shared": np.diff(bounds)} | {c: lists(x[order], bounds) for c, x in zip(wanted, found)})

    packed = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(pack, PACKED)
    shared = ", ".join(["doc bigint, n_shared bigint", *(f"{c} array<{SQL_TYPES[FOUND[c]]}>" for c in wanted)])
    return packed.groupBy("bucket").applyInArrow(meet, PACKED).groupBy("bucket").applyInArrow(gather, shared)
