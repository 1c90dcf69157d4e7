"""Compress vectors to a few bytes each: product quantization with exact whole-number distances.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in the
codebook of its position.  Codebooks are refined in rounds.  The search for the nearest entry
follows LAESA: distances between parts and a few fixed pivots are computed once and stored; in
each round only the entries are measured against the pivots.  By the triangle inequality the
difference of both distances bounds that between part and entry from below.  Entries are
evaluated in the order of these bounds, until none left can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedway.llm.text import written
from feedway.session import ensure_importable

PARTS = 4
ENTRIES = 256
ROUNDS = 4
PIVOTS = 8
#: One step of a whole number stands for 1/1024.  Larger components than this limit count as the
#: limit, so that squared distances stay exact in 64 bits.
SCALE, LIMIT = 1024, 1 << 27
#: Entries evaluated at once for a part, and parts compared at once.
WAVE, SLICE = 16, 1024


def whole_numbers(vector: Column) -> Column:
    """The vector's components as whole numbers, rounded down; NULL where one is NULL or not finite."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN is above all numbers
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int")
    return F.when(F.forall(vector, finite), F.transform(vector, whole))


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    gap = a - b
    return np.einsum("...d,...d->...", gap, gap)


def pivots_of(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far apart from each other: each next one is the farthest from those before."""
    chosen = [0]
    near = squares(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, squares(entries, entries[chosen[-1]]))
    return entries[chosen]


def distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(squares(parts[:, None], pivots[None]).astype(np.float64))


def nearest(parts: np.ndarray, part_pivots: np.ndarray, entries: np.ndarray, entry_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the first of its nearest entries and the squared distance to it."""
    bound = np.zeros((len(parts), len(entries)))
    for a, b in zip(part_pivots.T, entry_pivots.T):
        np.maximum(bound, np.abs(a[:, None] - b), out=bound)
    rounding = 1e-12 * (part_pivots.max(1, initial=0)[:, None] + entry_pivots.max(initial=0))
    bound = np.square(np.maximum(bound - rounding, 0))
    order = bound.argsort(1)
    bound = np.take_along_axis(bound, order, 1)
    choice, best = np.full(len(parts), len(entries)), np.full(len(parts), np.iinfo(np.int64).max)
    open_ = np.arange(len(parts))
    for k in range(0, len(entries), WAVE):
        open_ = open_[bound[open_, k] <= best[open_]]
        if not len(open_):
            break
        asked = order[open_, k:k + WAVE]
        found = squares(entries[asked], parts[open_, None])
        least = found.min(1)
        first = np.where(found == least[:, None], asked, len(entries)).min(1)
        better = (least < best[open_]) | (least == best[open_]) & (first < choice[open_])
        choice[open_[better]], best[open_[better]] = first[better], least[better]
    return choice, best


class Codebooks:
    """The entries of each part position, with the fixed pivots and the entries' distances to them."""

    def __init__(self, entries: np.ndarray, pivots: list[np.ndarray] | None = None):
        self.entries = entries  # position, entry, component
        self.pivots = pivots or [pivots_of(e) for e in entries]
        self.entry_pivots = [distances(e, p) for e, p in zip(self.entries, self.pivots)]

    def parts(self, vectors: pa.Array) -> np.ndarray:
        """Position, vector, component."""
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        return flat.reshape(len(vectors), len(self.entries), -1).swapaxes(0, 1)

    def assigned(self, vectors: pa.Array, to_pivots: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Rows, their parts, chosen entries and squared distances, each by position first."""
        parts = self.parts(vectors)
        known = to_pivots.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(parts), -1).swapaxes(0, 1)
        for start in range(0, len(vectors), SLICE):
            rows = slice(start, start + SLICE)
            found = [nearest(*x) for x in zip(parts[:, rows], known[:, rows], self.entries, self.entry_pivots)]
            yield rows, parts[:, rows], *map(np.array, zip(*found))


def _with_pivots(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Add each part's distances to the pivots of its position."""
    def measure(whole: pa.Array) -> pa.Array:
        parts = books.parts(whole)
        found = np.concatenate([distances(x, p) for x, p in zip(parts, books.pivots)], 1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))

    return vectors.withColumn("to_pivots", F.arrow_udf(measure, "array<double>")(F.col("whole")))


def _refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks of which each entry is the rounded-down mean of the parts it was nearest to."""
    n_parts, n_entries, width = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((n_parts, n_entries, width), np.int64), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            for _, parts, choice, _ in books.assigned(batch.column(0), batch.column(1)):
                for k in range(n_parts):
                    np.add.at(total[k], choice[k], parts[k])
                    count[k] += np.bincount(choice[k], minlength=n_entries)
        part, entry = np.nonzero(count)
        sums = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * width), pa.array(total[part, entry].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), sums], ["part", "entry", "n", "sums"])

    sums = vectors.select("whole", "to_pivots").mapInArrow(add, "part bigint, entry bigint, n bigint, sums array<bigint>")
    means = sums.select("part", "entry", "n", F.posexplode("sums").alias("place", "total")).groupBy("part", "entry", "place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))
    entries = books.entries.copy()
    found = means.toArrow()  # as many rows as the codebooks have components
    part, entry, place, total, n = (found.column(c).to_numpy() for c in ("part", "entry", "place", "total", "n"))
    entries[part, entry, place] = total // n
    return Codebooks(entries, books.pivots)


def compressed(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
               entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The rows with ``code`` (an entry's number per part) and ``error`` (squared distances, summed), and the codebooks.

    Codebooks start as the parts of the vectors with the smallest ids; with fewer vectors than
    entries they are smaller.  Left out are vectors that are NULL, hold NULL, NaN or infinite
    components, or differ in length from the one with the smallest id.  The length has to be a
    multiple of ``parts``.  Other columns stay; equal rows get equal codes.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    kept = vectors.withColumn("whole", whole_numbers(F.col(vector))).drop(vector).where("whole is not null")
    first = kept.select(vec_id, "whole").orderBy(F.col(vec_id).asc_nulls_last(), "whole").limit(entries).collect()
    if not first:
        empty = F.lit(None)
        return kept.drop("whole").withColumns({"code": empty.cast("array<int>"), "error": empty.cast("bigint")}), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0].whole)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = np.array([r.whole for r in first if len(r.whole) == length], np.int64)
    books = Codebooks(start.reshape(len(start), parts, -1).swapaxes(0, 1))
    ready = written(_with_pivots(kept.where(F.size("whole") == length), books), "whole-vectors")
    for _ in range(rounds):
        books = _refined(ready, books)

    def encode(whole: pa.Array, to_pivots: pa.Array) -> pa.Array:
        codes, errors = [np.zeros((0, parts), np.int32)], [np.zeros(0, np.int64)]
        for _, _, choice, error in books.assigned(whole, to_pivots):
            codes.append(choice.T.astype(np.int32))
            errors.append(error.sum(0))
        code = pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1, dtype=np.int32) * parts), pa.array(np.concatenate(codes).ravel()))
        return pa.StructArray.from_arrays([code, pa.array(np.concatenate(errors))], ["code", "error"])

    coded = ready.withColumn("_c", F.arrow_udf(encode, "struct<code:array<int>,error:bigint>").asNondeterministic()(F.col("whole"), F.col("to_pivots")))
    return coded.select(*[c for c in kept.columns if c != "whole"], "_c.code", "_c.error"), books.entries
