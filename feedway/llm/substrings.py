"""Exact substring deduplication: remove what an earlier document already says, byte by byte.

A byte goes if a string of 50 bytes covers it that also starts in a document with a smaller id.
Each such string belongs to the smallest hash among its 20-byte parts; strings in a row with the
same one form a stretch.  Equal strings have equal smallest hashes, so only stretches whose hash
another document has as well are compared.  They meet by that hash, and a hash-compared suffix
sort puts equal strings together.

Where a passage that many documents have meets their other text, one hash would gather a different
stretch from each of them.  Strings of such a crowded hash meet by the hash of the whole string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedway.llm.shared_keys import buckets_for, shared_keys
from feedway.llm.suffixes import Hashes, equal_suffixes
from feedway.llm.text import lists, mixed, slices, text_bytes, written
from feedway.session import ensure_importable

LENGTH = 50
PART = 20
CHUNK = 1 << 19
BYTES_PER_STRETCH = 16
#: Hashes are counted by slots; one with fewer different stretches than this is never crowded.
SLOTS = 1 << 16
CROWDED = 4000
PACKED = "bucket int, settled boolean, docs array<bigint>, starts array<int>, counts array<int>, keys array<bigint>, data binary"
SPANS = "doc bigint, starts array<int>, ends array<int>"


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def _chunks(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of chunks of whole texts; a longer text is cut at multiples of the chunk size, in any batch alike."""
    low = 0
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - low > CHUNK and start > low:
            yield low, start
            low = start
        while end - low > CHUNK:
            yield low, low + CHUNK
            low += CHUNK
        if end - start > CHUNK:
            yield low, end
            low = end
    if low < bounds[-1]:
        yield low, int(bounds[-1])


def _slot(key: np.ndarray) -> np.ndarray:
    return (mixed(key) % np.uint64(SLOTS)).astype(np.int64)


def stretches(data: np.ndarray, bounds: np.ndarray, crowded: np.ndarray | None = None) -> Iterator[tuple[Hashes, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row, start, number of strings and key of each stretch, chunk by chunk with the chunk's hashes and offset.

    Chunks have fixed places in each text and a stretch ends with its chunk, so memory doesn't
    follow the length of a text, and a text has the same stretches whatever stands beside it.
    """
    for low, high in _chunks(bounds):
        hashes = Hashes(data[low:high + LENGTH - 1])
        least = mixed(hashes.windows(PART))
        reach, width = 1, LENGTH - PART + 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:len(least) - step], least[step:]) if len(least) > step else least[:0]
            reach += step
        at = np.arange(low, low + len(least))
        row = np.searchsorted(bounds, at, side="right") - 1
        inside = at + LENGTH <= bounds[row + 1]
        at, row, key = at[inside], row[inside], least[inside]
        if crowded is not None and (many := np.flatnonzero(crowded[_slot(key)])).size:
            key[many] = mixed(hashes.of(at[many] - low, LENGTH))
        if len(at):
            first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(row) != 0) | (key[1:] != key[:-1])]))
            yield hashes, low, row[first], at[first] - bounds[row[first]], np.diff(np.append(first, len(at))), key[first]


def crowded_slots(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """For each slot whether its hashes have many more different stretches than is usual in ``size`` bytes of text.

    A task reports only slots that stand out in its share.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                data, bounds = raw_bytes(batch.column(0)[a:b])
                for hashes, low, row, start, n, key in stretches(data, bounds):
                    _, one = np.unique(hashes.of(bounds[row] + start - low, n + LENGTH - 1), return_index=True)
                    total += np.bincount(_slot(key[one]), minlength=SLOTS)
        slot = np.flatnonzero(total > 2 * total.mean() + 8)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])

    counted = docs.select(text).mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    crowded = np.zeros(SLOTS, bool)
    crowded[[r.slot for r in counted.where(F.col("n") > max(CROWDED, 8 * size / BYTES_PER_STRETCH / SLOTS)).collect()]] = True
    return crowded


def _keys(texts: pa.Array, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = [(row, start, mixed(key)) for _, _, row, start, _, key in stretches(*raw_bytes(texts), crowded)]
    return tuple(np.concatenate([np.zeros(0, t), *part]) for t, part in zip((np.int64, np.int64, np.uint64), list(zip(*found)) or [()] * 3))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _firsts(doc: np.ndarray, *content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch the first of those with the same content, by document; and one stretch of each content."""
    order = np.lexsort((doc, *content))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in content:
        new[1:] |= c[order][1:] != c[order][:-1]
    lead = np.empty(len(order), np.int64)
    lead[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
    return lead, order[new]


def _packed(bucket, settled, doc, start, count, key, source, data) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    bucket, doc, start, count, key, source = (x[order] for x in (bucket, doc, start, count, key, source))
    first = np.flatnonzero(np.concatenate([[True], np.diff(bucket) != 0])) if len(bucket) else np.zeros(0, np.int64)
    bounds = np.append(first, len(bucket))
    size = np.zeros(len(count), np.int64) if settled else count + LENGTH - 1
    body = data[_ranges(source, size)] if len(size) else data[:0]
    ends = np.concatenate([[0], np.cumsum(size)])[bounds].astype(np.int32)
    binary = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(body.tobytes())])
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[first].astype(np.int32)), pa.array(np.full(len(first), settled)), lists(doc, bounds), lists(start.astype(np.int32), bounds),
         lists(count.astype(np.int32), bounds), lists(key.view(np.int64), bounds), binary], [x.split()[0] for x in PACKED.split(", ")])


def _send(batches: Iterator[pa.RecordBatch], buckets: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Deal out the shared stretches with their bytes; what an earlier document of the batch has alike is settled."""
    for batch in batches:
        data, bounds = raw_bytes(batch.column(1))
        places = batch.column(2)
        chosen = np.repeat(np.arange(len(places)), pc.fill_null(pc.list_value_length(places), 0).to_numpy(zero_copy_only=False)) << 32
        chosen = np.sort(chosen | places.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for hashes, low, row, start, count, key in stretches(data, bounds, crowded):
            here = row << 32 | start
            near = chosen[np.searchsorted(chosen, here[0]):np.searchsorted(chosen, here[-1], side="right")]
            k = np.flatnonzero(np.isin(here, near))
            if not len(k):
                continue
            doc, start, count, key, source = ids[row[k]], start[k], count[k], key[k], bounds[row[k]] + start[k] - low
            lead, _ = _firsts(doc, hashes.of(source, count + LENGTH - 1), count, key)
            later = doc > doc[lead]
            parts = (doc, start, count, key, source)
            yield _packed((mixed(key[~later]) % np.uint64(buckets)).astype(np.int64), False, *(x[~later] for x in parts), hashes.data)
            # Settled stretches in a row go as one.
            follows = later[1:] & later[:-1] & (row[k][1:] == row[k][:-1]) & (start[1:] == start[:-1] + count[:-1])
            first = np.flatnonzero(later & ~np.append(False, follows))
            settled = np.add.reduceat(np.where(later, count, 0), first) if len(first) else first
            yield _packed(buckets + doc[first] % buckets, True, doc[first], start[first], settled, key[first], source[first], hashes.data)


def _meet(table: pa.Table) -> pa.Table:
    """The repeated spans of each document, from all stretches of some hashes."""
    flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy()
    doc, start, count = flat("docs"), flat("starts").astype(np.int64), flat("counts").astype(np.int64)
    if table.num_rows and table.column("settled")[0].as_py():
        return _by_doc(doc, start, start + count + LENGTH - 1)
    key = flat("keys")
    hashes = Hashes(np.frombuffer(b"".join(table.column("data").to_pylist()), np.uint8))
    source = np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1)
    lead, one = _firsts(doc, hashes.of(source, count + LENGTH - 1), count, key)
    later = doc > doc[lead]
    # Of equal stretches one is enough; where all of a hash are equal there is nothing to sort.
    one = one[np.argsort(key[one], kind="stable")]
    alone = np.ones(len(one), bool)
    alike = key[one][1:] == key[one][:-1]
    alone[1:] &= ~alike
    alone[:-1] &= ~alike
    one = one[~alone]
    position = _ranges(source[one], count[one])
    owner = np.full(len(hashes.data) + 1, -1, np.int64)
    owner[position] = np.repeat(one, count[one])
    order, kind = equal_suffixes(hashes, position, LENGTH)
    who = owner[order]
    if len(order):
        earliest = np.full(kind[-1] + 1, np.iinfo(np.int64).max)
        np.minimum.at(earliest, kind, doc[who])
        repeated = earliest[kind] < doc[who]
        order, who = order[repeated], who[repeated]
    # Each stretch equal to this one in the same document loses the same strings.
    again = np.flatnonzero(~later & (lead != np.arange(len(doc))))
    offset = order - source[who]
    twins = np.argsort(lead[again], kind="stable")
    again = again[twins]
    low, high = np.searchsorted(lead[again], who), np.searchsorted(lead[again], who, side="right")
    copies = again[_ranges(low, high - low)] if len(who) else again[:0]
    at = np.concatenate([start[who] + offset, start[copies] + np.repeat(offset, high - low)])
    of = np.concatenate([doc[who], doc[copies]])
    return _by_doc(np.concatenate([doc[later], of]), np.concatenate([start[later], at]),
                   np.concatenate([start[later] + count[later] + LENGTH - 1, at + LENGTH]))


def _by_doc(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
    """Merge overlapping spans of each document; one row per document."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        group = np.cumsum(np.concatenate([[0], np.diff(doc) != 0])) << 32
        reach = np.maximum.accumulate(group + end)
        new = np.concatenate([[True], group[1:] + start[1:] > reach[:-1]])
        first = np.flatnonzero(new)
        end = (reach - group)[np.append(first[1:], len(doc)) - 1]
        doc, start = doc[first], start[first]
    edge = np.flatnonzero(np.concatenate([[True], np.diff(doc) != 0])) if len(doc) else np.zeros(0, np.int64)
    bounds = np.append(edge, len(doc))
    return pa.table({"doc": doc[edge], "starts": lists(start.astype(np.int32), bounds), "ends": lists(end.astype(np.int32), bounds)})


def _cut(text: Column, starts: Column, ends: Column) -> Column:
    def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = []
        for text, low, high in zip(texts, starts, ends):
            raw, kept, at, spans = (text.as_py() or "").encode(), [], 0, 0
            for a, b in sorted(zip(low.as_py() or (), high.as_py() or ())):
                if a > at or not spans:
                    kept.append(raw[at:a])
                    spans += 1
                at = max(at, b)
            kept = b"".join([*kept, raw[at:]])
            rows.append((len(raw), len(raw) - len(kept), spans, kept))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                          ["n_bytes", "n_removed", "n_spans", "kept"])

    return F.arrow_udf(cut, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>").asNondeterministic()(text, starts, ends)


def deduplicated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, n_bytes, n_removed, n_spans, kept) for each row; ``kept`` holds the bytes that stay.

    NULL and empty texts give zeros.  Rows without an id are kept whole; of rows that share an
    id, none counts as earlier than another.
    """
    ensure_importable(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    size = text_bytes(docs, "text")
    buckets, crowded = buckets_for(size / BYTES_PER_STRETCH), crowded_slots(docs, "text", size)
    shared = written(shared_keys(docs, "text", "doc", partial(_keys, crowded=crowded), buckets, ["places"]).select("doc", "places"), "shared-stretches")
    # Stretches come with their bytes, so fewer of them fit in a bucket than keys do.
    sent = docs.join(shared, "doc").select("doc", "text", "places").mapInArrow(lambda batches: _send(batches, 8 * buckets, crowded), PACKED)
    spans = sent.groupBy("bucket").applyInArrow(_meet, SPANS).groupBy("doc").agg(
        F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))
    return docs.join(written(spans, "repeated-spans"), "doc", "left").select("doc", _cut(F.col("text"), F.col("starts"), F.col("ends")).alias("r")).select("doc", "r.*")
