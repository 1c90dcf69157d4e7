"""Fuzzy passages that documents share, by collinear chaining of seeds.

Each place in a text has a seed, the hash of five out of six words.  The one left out may
differ, so passages share seeds even if every fourth word was replaced.  A seed links a document
to one earlier document that has it.  The parts of a passage may each stand in another, still
earlier document, so runs of 10, 20 and 45 words are looked up too, from one place in any six at
least: the longer ones lead to a document that has the parts together.  Between two
documents, seeds in the same order are chained: a Fenwick tree over the places in the earlier
one finds the best chain to go on from, less a cost for the words skipped.  The words under and
around each chain are then aligned to measure how alike the passages are and where they end.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedway.llm.shared_keys import buckets_for, shared_keys
from feedway.llm.text import MIX, hashed, lists, mixed, owners, shingles, slices, text_bytes, words, written
from feedway.session import ensure_importable

SEED = 5
WINDOW = 6
#: Words looked up together, the first kind from each place on.  Any 50 equal words hold a run of the longest kind.
RUNS = (SEED, 10, 20, 45)
#: A run of ten words may be the middle of a passage.
MARGIN = 20
#: Two seeds chain if less than 25 words apart.
GAP_COST = 0.1
MIN_WORDS = 50
SIMILARITY = 0.75
PIECE = 1000
BLOCK = 64
CHARS_PER_SEED = 3

CHAIN = "doc bigint, start int, end int, source bigint, source_start int, source_end int"
CUT = "doc bigint, first int, last int, words array<int>"


def _seeds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and key of each run; a place is the number of the first word times the kinds of runs, plus the kind."""
    rows, places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start, stop in slices(texts):
        codes, bounds, vocabulary = words(texts[start:stop])
        if len(codes) < SEED + WINDOW:
            continue
        own, row = hashed(vocabulary)[codes], owners(bounds)
        key = shingles(own, SEED)
        least = np.lib.stride_tricks.sliding_window_view(key, WINDOW)
        at = np.unique(np.arange(len(least)) + least.argmin(1))
        every = np.flatnonzero(row[:-SEED] == row[SEED:])
        rows.append(row[every] + start)
        places.append((every - bounds[row[every]]) * len(RUNS))
        keys.append(mixed(shingles(own, 2)[every] * MIX + shingles(own, 3)[every + 3]))
        for kind, size in list(enumerate(RUNS))[1:]:
            at = at[at + size <= bounds[row[at] + 1]]
            run = np.zeros(len(at), np.uint64)
            for k in range(0, size, SEED):
                run = run * MIX + key[at + k]
            rows.append(row[at] + start)
            places.append((at - bounds[row[at]]) * len(RUNS) + kind)
            keys.append(mixed(run + np.uint64(kind)))
    return np.concatenate(rows), np.concatenate(places), np.concatenate(keys)


def chains(x: list[int], y: list[int]) -> Iterator[list[int]]:
    """The best chains of seeds at (x, y), which come ordered by x, as lists of their numbers; each seed is in one at most."""
    rank = {v: k + 1 for k, v in enumerate(sorted(set(y)))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(rank) + 1)
    score, before, waiting = [0.0] * len(x), [-1] * len(x), []
    for k in range(len(x)):
        while waiting and x[waiting[0]] < x[k]:  # seeds at the same place can't follow each other
            j = waiting.pop(0)
            entry, at = (score[j] + GAP_COST * (x[j] + y[j]), j), rank[y[j]]
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
        best, at = (float("-inf"), -1), rank[y[k]] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gained = best[0] - GAP_COST * (x[k] + y[k])
        score[k], before[k] = (SEED + gained, best[1]) if gained > 0 else (float(SEED), -1)
        waiting.append(k)
    used = [False] * len(x)
    for k in sorted(range(len(x)), key=score.__getitem__, reverse=True):
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(k)
            k = before[k]
        if chain:
            yield chain[::-1]


def _points(place: np.ndarray, partner: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shared runs as seeds, by partner and place; a run of several seeds' length gives one for each.

    Where both texts go on alike, the first, the last and every fifth seed are enough.  Where a
    text repeats a few words on and on, a run overlaps itself; one in each 45 words is enough.
    """
    order = np.lexsort((place, other, partner))
    place, partner, other = place[order], partner[order], other[order]
    at, size = place // len(RUNS), np.array(RUNS)[place % len(RUNS)]
    again = np.zeros(len(at), bool)
    again[1:] = (np.diff(partner) == 0) & (np.diff(other) == 0) & (np.diff(at) <= size[1:])
    part = (at - at[np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))]) // RUNS[-1]
    again[1:] &= np.diff(part) == 0
    place, partner, other = place[~again], partner[~again], other[~again]
    n = np.array(RUNS)[place % len(RUNS)] // SEED
    step = SEED * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    place, partner, other = np.repeat(place // len(RUNS), n) + step, np.repeat(partner, n), np.repeat(other // len(RUNS), n) + step
    order = np.lexsort((other, place, partner))
    place, partner, other = place[order], partner[order], other[order]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 0) | (np.diff(partner) != 0) | (np.diff(other) != 0)
    place, partner, other = place[new], partner[new], other[new]
    on = (np.diff(place) == 1) & (np.diff(partner) == 0) & (np.diff(other) == 1)
    needed = np.ones(len(place), bool)
    needed[1:-1] = ~(on[:-1] & on[1:]) | (place[1:-1] % SEED == 0)
    return place[needed], partner[needed], other[needed]


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, places, partners, partner_places in zip(*(c for c in batch.columns)):
            place, partner, other = (np.asarray(c.values) for c in (places, partners, partner_places))
            earlier = partner != doc.as_py()
            place, partner, other = _points(place[earlier], partner[earlier], other[earlier])
            edges = np.flatnonzero(np.diff(partner)) + 1
            for low, high in zip([0, *edges], [*edges, len(partner)]):
                if high - low < 2 or place[high - 1] - place[low] + SEED + 2 * MARGIN < MIN_WORDS:
                    continue
                x, y = place[low:high].tolist(), other[low:high].tolist()
                for chain in chains(x, y):
                    first = chain[0]
                    for k, nxt in zip(chain, [*chain[1:], None]):
                        if nxt is None or x[nxt] - x[first] > PIECE:
                            if x[k] - x[first] + SEED + 2 * MARGIN >= MIN_WORDS:
                                out.append((doc.as_py(), x[first], x[k] + SEED, int(partner[low]), y[first], y[k] + SEED))
                            first = nxt
        columns = list(zip(*out)) or [()] * 6
        kinds = (pa.int64(), pa.int32(), pa.int32()) * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [x.split()[0] for x in CHAIN.split(", ")])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column(1)):
            codes, bounds, vocabulary = words(batch.column(1)[start:stop])
            own = (hashed(vocabulary) >> np.uint64(32)).astype(np.uint32).view(np.int32)[codes]  # enough to tell a passage's words apart
            rows = [(batch.column(0)[start + k].as_py(), s["first"], s["last"], own[bounds[k]:bounds[k + 1]][s["first"]:s["last"]])
                    for k, asked in enumerate(batch.column(2)[start:stop].to_pylist()) for s in asked]
            if rows:
                doc, first, last, parts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                     lists(np.concatenate(parts), np.cumsum([0, *map(len, parts)]))], ["doc", "first", "last", "words"])


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    masks: dict[int, int] = {}
    for k, word in enumerate(a):
        masks[word] = masks.get(word, 0) | 1 << k
    full = left = (1 << len(a)) - 1
    for word in b:
        hit = left & masks.get(word, 0)
        left = ((left + hit) | (left - hit)) & full
    return len(a) - left.bit_count()


def _extension(a: list[int], b: list[int]) -> int:
    """How many words both go on alike; one other word may stand before each two equal ones."""
    k = 0
    while True:
        if a[k:k + 1] == b[k:k + 1] != []:
            k += 1
        elif len(a) > k + 2 and a[k + 1:k + 3] == b[k + 1:k + 3]:
            k += 3
        else:
            return k


def alike_parts(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int, float]]:
    """The longest parts of both that are long and alike enough: start and end in each, and their similarity."""
    # Two parts of at least 50 words in one text can't be alike enough with fewer equal words.
    if common_words(a, b) < MIN_WORDS * SIMILARITY / (2 - SIMILARITY):
        return
    same = [m for m in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks() if m.size]
    total, waiting = [0, *accumulate(m.size for m in same)], [(0, len(same))]
    while waiting:
        low, high = waiting.pop()
        longest, best = MIN_WORDS - 1, None
        for i in range(low, high):
            for j in range(high - 1, i - 1, -1):
                start, other, end, stop = same[i].a, same[i].b, same[j].a + same[j].size, same[j].b + same[j].size
                if end - start <= longest:
                    break
                alike = 2 * (total[j + 1] - total[i]) / (end - start + stop - other)
                if alike >= SIMILARITY:
                    longest, best = end - start, (i, j + 1, (start, end, other, stop, alike))
                    break
        if best:
            yield best[2]
            waiting += [(low, best[0]), (best[1], high)]


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            a, b = r["words"], r["source_words"]
            low, high, other, end = r["start"] - r["first"], r["end"] - r["first"], r["source_start"] - r["source_first"], r["source_end"] - r["source_first"]
            more = _extension(a[:low][::-1], b[:other][::-1])
            low, other = low - more, other - more
            more = _extension(a[high:], b[end:])
            high, end = high + more, end + more
            alike = 2 * common_words(a[low:high], b[other:end]) / (high - low + end - other)
            if high - low >= MIN_WORDS and alike >= SIMILARITY:
                parts = [(low, high, other, end, alike)]
            else:
                parts = [p for p in alike_parts(a, b) if p[0] < high and low < p[1] and p[2] < end and other < p[3]]
            out += [(r["doc"], low + r["first"], high + r["first"], r["source"], other + r["source_first"], end + r["source_first"], alike)
                    for low, high, other, end, alike in parts]
        columns = list(zip(*out)) or [()] * 7
        kinds = (pa.int64(), pa.int32(), pa.int32()) * 2 + (pa.float64(),)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [*(x.split()[0] for x in CHAIN.split(", ")), "similarity"])


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each passage of 50 words or more that an earlier document has, word for word or nearly.

    (doc, start, end, source, source_start, source_end, similarity), places counted in words.
    Long passages come in pieces of about a thousand words.  NULL and short texts and rows
    without an id have none; rows that share an id aren't compared with each other.
    """
    ensure_importable(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    seeds = shared_keys(docs, "text", "doc", _seeds, buckets_for(text_bytes(docs, "text") / CHARS_PER_SEED))
    chained = seeds.select("doc", "places", "partners", "partner_places").mapInArrow(_chain, CHAIN)
    near = lambda c: F.greatest(F.floor((F.col(c) - MIN_WORDS) / BLOCK) * BLOCK, F.lit(0)).cast("int")
    past = lambda c: (F.ceil((F.col(c) + MIN_WORDS) / BLOCK) * BLOCK).cast("int")
    chained = written(chained.select("*", near("start").alias("first"), past("end").alias("last"),
                                     near("source_start").alias("source_first"), past("source_end").alias("source_last")), "chains")
    asked = chained.select("doc", "first", "last").unionAll(chained.select("source", "source_first", "source_last")).distinct()
    asked = written(asked.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("asked")), "asked-passages")
    parts = written(docs.where("text is not null").join(asked, "doc").select("doc", "text", "asked").dropDuplicates(["doc"]).mapInArrow(_cut, CUT), "passage-words")
    pairs = chained.join(parts, ["doc", "first", "last"]).join(
        parts.select(F.col("doc").alias("source"), F.col("first").alias("source_first"), F.col("last").alias("source_last"), F.col("words").alias("source_words")),
        ["source", "source_first", "source_last"])
    # Several chains may lie in one passage.
    return pairs.mapInArrow(_align, f"{CHAIN}, similarity double").distinct()
