"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a benchmark item when tiles, that is common passages of at least
five words that don't overlap in either text, cover half of the item's words.  Tiles may stand
in any order, so reordered passages count.  Seeds, the hashes of five words, find the items that a
document may contain; the longest common passages are then marked again and again with running
Karp-Rabin hashes until none of five words is left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedway.llm.text import hashed, shingles, slices, words
from feedway.session import ensure_importable

TILE = 5
COVERED = 0.5
BLOCK_CHARS = 16 << 20
BASE, MODULUS = 1_000_003, (1 << 61) - 1


def normal_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without case and punctuation, and where each text begins."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN]+", " ")
    codes, bounds, vocabulary = words(plain)
    return hashed(vocabulary)[codes] if len(codes) else np.zeros(0, np.uint64), bounds


def _windows(text: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """(hash, start) of each unmarked window of ``size`` words, the hash carried on from window to window."""
    top, value, run = pow(BASE, size, MODULUS), 0, 0
    for k, word in enumerate(text):
        if not free[k]:
            value = run = 0
            continue
        value, run = (value * BASE + word) % MODULUS, run + 1
        if run > size:
            value, run = (value - text[k - size] * top) % MODULUS, size
        if run == size:
            yield value, k - size + 1


def tiles(text: list[int], item: list[int], least: int = TILE) -> list[tuple[int, int, int]]:
    """Common passages (start in text, start in item, words), the longest first, none overlapping."""
    free, open_, found, size = [True] * len(text), [True] * len(item), [], min(len(text), len(item))
    while size >= least:
        places = defaultdict(list)
        for value, k in _windows(item, open_, size):
            places[value].append(k)
        hit = False
        for value, k in list(_windows(text, free, size)) if places else ():
            for j in places.get(value, ()):
                if all(free[k:k + size]) and all(open_[j:j + size]) and text[k:k + size] == item[j:j + size]:
                    free[k:k + size] = open_[j:j + size] = [False] * size
                    found.append((k, j, size))
                    hit = True
        size -= not hit
    return found


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[str]]]:
    """The benchmark in blocks of bounded size; only one is held at a time."""
    ids, texts, size = [], [], 0
    for item, passage in benchmark.select(item_id, text).where(F.col(text).isNotNull()).toLocalIterator():
        ids.append(item)
        texts.append(passage)
        size += len(passage)
        if size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _search(docs: DataFrame, ids: list, texts: list[str], covered: float) -> DataFrame:
    spark = docs.sparkSession
    hashes, bounds = normal_words(pa.array(texts))
    seeds: dict[int, set[int]] = defaultdict(set)
    for k in range(len(ids)):
        part = hashes[bounds[k]:bounds[k + 1]]
        for seed in shingles(part, min(TILE, max(1, len(part)))).tolist():
            seeds[seed].add(k)
    short = sorted({int(n) for n in np.diff(bounds) if 0 < n < TILE})
    shared = spark.sparkContext.broadcast((ids, hashes, bounds, dict(seeds), np.array(sorted(seeds), np.uint64), short))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, item_words, item_bounds, places, known, short_sizes = shared.value
        filtered = np.zeros(1 << 22, bool)
        filtered[(known >> np.uint64(42)).astype(np.int64)] = True
        for batch in batches:
            out = []
            for start, stop in slices(batch.column(1)):
                own, at = normal_words(batch.column(1)[start:stop])
                hits = []
                for size in [TILE, *short_sizes]:
                    found = shingles(own, size)
                    near = np.flatnonzero(filtered[(found >> np.uint64(42)).astype(np.int64)])
                    hits += [(int(p), places[v], size) for p, v in zip(near, found[near].tolist()) if v in places]
                by_row = defaultdict(lambda: defaultdict(set))
                for p, found_in, size in hits:
                    row = int(np.searchsorted(at, p, side="right")) - 1
                    if p + size <= at[row + 1]:
                        for item in found_in:
                            by_row[row][item].update(range(p, p + size))
                for row, of_items in by_row.items():
                    for item, positions in of_items.items():
                        passage = item_words[item_bounds[item]:item_bounds[item + 1]].tolist()
                        seen = set(own[sorted(positions)].tolist())
                        if sum(word in seen for word in passage) < covered * len(passage):  # tiles can't cover more
                            continue
                        kept, last = [], None
                        for p in sorted(positions):
                            kept += [-1] * (last is not None and p != last + 1) + [int(own[p])]
                            last = p
                        found = tiles(kept, passage, min(TILE, len(passage)))
                        share = sum(t[2] for t in found) / len(passage)
                        if share >= covered:
                            out.append((batch.column(0)[start + row].as_py(), items[item], share, len(found)))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                                             ["doc_id", "item_id", "covered", "n_tiles"])

    return docs.mapInArrow(search, "doc_id bigint, item_id bigint, covered double, n_tiles bigint")


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", covered: float = COVERED) -> DataFrame:
    """One row for each document and benchmark item found in it: share of its words and number of tiles.

    Texts and items that are NULL or without words match nothing; an item of fewer than five words
    matches as a whole.  Repeated rows give repeated results.
    """
    ensure_importable(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("bigint"), F.col(text))
    out = None
    for ids, texts in _blocks(benchmark, item_id, item_text):
        found = _search(docs, ids, texts, covered)
        out = found if out is None else out.unionAll(found)
    if out is None:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, covered double, n_tiles bigint")
    return out
