"""Quality rules that reject texts which repeat themselves, found with suffix arrays.

The words of a text are sorted as suffixes by prefix doubling; many texts are sorted at once.
Suffixes that are neighbours in that order share the longest prefixes, so their common lengths
give, for each position, the longest passage that also starts elsewhere in the text.  Passages
that can't be extended to the left are the maximal repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedway.llm.text import owners, slices, words

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
LONG_REPEAT = 10
MAX_COVERED = 0.3
MAX_LONGEST = 0.2
SORTED_BYTES = 1 << 20  # sorting takes many times the memory of the text

PROFILE = "struct<n_words:bigint,n_repeat_words:bigint,n_long_repeat_words:bigint,longest_repeat:bigint>"


def repeat_lengths(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from it on that also starts elsewhere in its text."""
    n = len(codes)
    longest = np.zeros(n + 1, np.int64)
    if n == 0:
        return longest[:0]
    end = np.repeat(bounds[1:], np.diff(bounds))
    key = owners(bounds) * (int(codes.max()) + 1) + codes
    order = np.argsort(key, kind="stable")
    first = np.concatenate([[True], np.diff(key[order]) != 0])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, step = [rank], 1
    tied = order[~(first & np.append(first[1:], True))]
    while len(tied):
        after = tied + step
        follow = np.where(after < end[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.lexsort((follow, rank[tied]))
        tied, follow = tied[order], follow[order]
        old = rank[tied]
        place = np.arange(len(tied))
        group = np.concatenate([[True], np.diff(old) != 0])
        first = group | np.concatenate([[True], np.diff(follow) != 0])
        new = old + np.maximum.accumulate(np.where(first, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        rank = rank.copy()
        rank[tied] = new
        levels.append(rank)
        step *= 2
        tied = tied[~(first & np.append(first[1:], True))]
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    a, b = order[:-1].copy(), order[1:].copy()
    common, live = np.zeros(n - 1, np.int64), np.arange(n - 1)
    live = live[levels[0][a] == levels[0][b]]
    for k in reversed(range(len(levels))):
        x, y = a[live], b[live]
        inside = (x < end[x.clip(max=n - 1)]) & (y < end[y.clip(max=n - 1)]) if len(live) else np.zeros(0, bool)
        same = inside.copy()
        same[inside] = levels[k][x[inside]] == levels[k][y[inside]]
        hit = live[same]
        common[hit] += 1 << k
        a[hit] += 1 << k
        b[hit] += 1 << k
        done = (a >= end[order[:-1]]) | (b >= end[order[1:]])
        live = live[~done[live]]
    np.maximum.at(longest, order[:-1], common)
    np.maximum.at(longest, order[1:], common)
    return longest[:n]


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a maximal repeat of at least ``least`` words."""
    before = np.concatenate([[0], lengths[:-1]])
    start = np.flatnonzero((lengths >= least) & (before != lengths + 1))
    edge = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + lengths[start], -1)
    return np.cumsum(edge[:-1]) > 0


def _profile(texts: pa.Array) -> pa.Array:
    out = [np.zeros((0, 4), np.int64)]
    for start, stop in slices(texts, SORTED_BYTES):
        codes, bounds, _ = words(texts[start:stop])
        lengths = repeat_lengths(codes, bounds)
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])
        longest = np.zeros(stop - start, np.int64)
        np.maximum.at(longest, owners(bounds), lengths)
        out.append(np.stack([np.diff(bounds), total(covered(lengths, 3)), total(covered(lengths, LONG_REPEAT)), longest], 1))
    values = np.concatenate(out)
    names = ["n_words", "n_repeat_words", "n_long_repeat_words", "longest_repeat"]
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(values[:, k])) for k in range(4)], names)


def repetition(text: Column) -> Column:
    """Struct with the words of a text, those in repeats of 3 and of 10 words or more, and the longest repeat.

    NULL, empty and blank texts give zeros.
    """
    def profile(texts: pa.Array) -> pa.Array:
        return _profile(texts)

    return F.arrow_udf(profile, PROFILE)(text)


def base_failed(profile: Column) -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    return (profile["n_words"] < MIN_WORDS) | (100 * profile["n_repeat_words"] > 50 * profile["n_words"])


def acceptable(profile: Column) -> Column:
    """Whether a text with this repetition profile is kept."""
    n = profile["n_words"]
    return (~base_failed(profile) & (profile["n_long_repeat_words"] <= MAX_COVERED * n)
            & (profile["longest_repeat"] <= MAX_LONGEST * n))


def line_and_character_counts(text: Column) -> dict[str, Column]:
    """Characters in words, markup-like symbols, and lines with a word that equal an earlier line."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "word_chars": F.char_length(F.translate(text, SPACES, "")).cast("bigint"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
    }
