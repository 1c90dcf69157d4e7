"""Words, hashes and written tables shared by the text operators.

A word is a run of characters other than ASCII white space.  Everything here works on whole
Arrow batches inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedway.session import scratch_dir

SLICE_BYTES = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text each, or of lists of numbers, so that memory doesn't follow the batch."""
    length = pc.multiply(pc.list_value_length(texts), 8) if pa.types.is_list(texts.type) else pc.binary_length(texts)
    ends = np.cumsum(pc.fill_null(length, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop
        start = stop


def strings(texts: pa.Array) -> list[str]:
    """As ``to_pylist`` gives them, in a tenth of the time."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of all texts as numbers, where each text begins among them, and what the numbers mean."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    bounds = parts.offsets.to_numpy().astype(np.int64)
    coded = parts.values.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    codes, bounds = codes[bounds[0]:bounds[-1]], bounds - bounds[0]
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if blank >= 0:  # what stands before leading and after trailing white space
        real = codes != blank
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return codes, bounds, coded.dictionary


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """As :func:`coded_words`, with what the numbers mean as a list."""
    codes, bounds, vocabulary = coded_words(texts)
    return codes, bounds, strings(vocabulary)


def hashed(vocabulary: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def shingles(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each position on; the last ``n - 1`` positions have none."""
    count = max(0, len(word_hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * MIX + word_hashes[k:k + count]
    return mixed(out)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word the row of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Later steps then restart from files that all executors see, and the optimizer knows the
    table's size when it picks a join.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(df: DataFrame, text: str) -> int:
    return df.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
