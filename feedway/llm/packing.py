"""Pack tokenized documents into training sequences of fixed length, with little room left over.

Documents come as token ids with an end id; only those longer than a sequence are cut.  Pieces
are fitted online: each goes into the open sequence in which the least room stays.  Open
sequences are kept by their free space, and a bit set tells which amounts of free space exist,
so the best fit is its lowest bit from the piece's size on.  The number of open sequences is
fixed; when none of them fits, the fullest one is closed for a new one.  Memory thus doesn't
follow the number of documents.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedway.llm.text import coded_words, lists, slices, strings, text_bytes
from feedway.session import ensure_importable

LENGTH = 4096
END = 1
OPEN = 1024
#: Text for each task that packs.  A few sequences per task stay partly empty, so tasks are large.
BYTES_PER_TASK = 64 << 20
#: Text encoded at once.
SLICE_BYTES = 6 << 20


def tokenizer_json(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def picked(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Stretches of the values, each given by its first place and its size, in a row."""
    return values[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())]


class WordTokens:
    """Token ids of single words, by a tokenizer that drops white space, ignores case and marks word ends.

    Most words are plain Latin letters, perhaps with punctuation after them.  They need none of
    the tokenizer's patterns, only its merges, and these once for all forms of a word.
    """

    PLAIN = r"^[A-Za-zÀ-ÖØ-öø-įı-ſ]+[.,;:!?]*$"
    MARKS = ".,;:!?"
    WORD_END = "</w>"

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        plain = {"type": "Sequence", "pretokenizers": [
            {"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
        self.full = Tokenizer.from_str(tokenizer)
        self.merges = Tokenizer.from_str(json.dumps(json.loads(tokenizer) | {"normalizer": None, "pre_tokenizer": plain, "added_tokens": []}))
        vocabulary = self.full.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(self.WORD_END)]] = True

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        plain = pc.match_substring_regex(words, self.PLAIN)
        lower = pc.utf8_lower(words.filter(plain))
        letters = pc.utf8_rtrim(lower, self.MARKS).dictionary_encode()
        marks = pc.replace_substring_regex(lower, r"^\pL+", "").dictionary_encode()
        known = strings(letters.dictionary)
        some = [" ".join(known[k:k + 100]) for k in range(0, len(known), 100)]
        ids = np.fromiter(chain.from_iterable(x.ids for x in self.merges.encode_batch_fast(some, add_special_tokens=False)), np.int32)
        sizes = np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)
        rest = [x.ids for x in self.full.encode_batch_fast(
            ["", *strings(marks.dictionary), *strings(words.filter(pc.invert(plain)))], add_special_tokens=False)]
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(rest), np.int32)])
        sizes = np.concatenate([sizes, np.fromiter(map(len, rest), np.int64, len(rest))])
        plain = plain.to_numpy(zero_copy_only=False)
        parts = np.full((len(words), 2), len(known))
        parts[plain, 0] = letters.indices.to_numpy()
        parts[plain, 1] = marks.indices.to_numpy() + len(known) + 1
        parts[~plain, 0] = np.arange(len(sizes) - np.count_nonzero(~plain), len(sizes))
        return picked(ids, (np.cumsum(sizes) - sizes)[parts.ravel()], sizes[parts.ravel()]), sizes[parts].sum(1)


@lru_cache(1)
def word_tokens(tokenizer: str) -> WordTokens:
    """Made once for all tasks of a worker."""
    return WordTokens(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, end: int = END) -> DataFrame:
    """(doc_id, piece, start, ids): each document's token ids and ``end``, cut where a sequence is full.

    Words that several megabytes of text repeat are encoded once, as :class:`WordTokens` says.
    NULL and empty texts give the end id alone.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        tokens = word_tokens(shared.value)
        for batch in batches:
            for low, high in slices(batch.column(1), SLICE_BYTES):
                codes, bounds, vocabulary = coded_words(batch.column(1)[low:high])
                ids, size = tokens.of(vocabulary)
                n = size[codes]
                at = np.concatenate([[0], np.cumsum(n)])[bounds]
                ids = np.insert(picked(ids, (np.cumsum(size) - size)[codes], n), at[1:], end)
                total = np.diff(at) + 1
                pieces = -(-total // length)
                row = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sizes = np.minimum(total[row] - piece * length, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * length),
                     lists(ids, np.concatenate([[0], np.cumsum(sizes)]))], ["doc_id", "piece", "start", "ids"])
                pa.default_memory_pool().release_unused()  # else a worker keeps the most that any text took

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(encode, "doc_id bigint, piece int, start bigint, ids array<int>")


def checksum(ids: Column) -> Column:
    """CRC-32 of the ids as little-endian 32-bit numbers."""
    def crc(lists_: pa.Array) -> pa.Array:
        data, ends = np.asarray(lists_.values, "<u4"), lists_.offsets.to_numpy()
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return F.arrow_udf(crc, "bigint")(ids)


class OpenSequences:
    """A fixed number of sequences with room left, found by their free space."""

    def __init__(self, length: int, most: int):
        self.length, self.most, self.count, self.started = length, most, 0, 0
        self.of_space: list[list[int]] = [[] for _ in range(length + 1)]
        self.spaces = 0  # a bit for each amount of free space that an open sequence has

    def _take(self, space: int) -> int:
        found = self.of_space[space].pop()
        if not self.of_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """Number of the sequence that takes ``size`` more tokens, and where they begin there."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.length, self.started
            self.started += 1
        left = space - size
        if left:
            self.of_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.length - space


def packed(pieces: DataFrame, size: str, length: int = LENGTH, most: int = OPEN) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece goes.  Its size is 1 to ``length``.

    Each task packs the rows of its own partition, so partitions should be large and mixed.
    Repeated rows are packed as often as they come.
    """
    ensure_importable(pieces.sparkSession)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sequences = TaskContext.get().partitionId() << 40, OpenSequences(length, most)
        for batch in batches:
            sizes = batch.column(size).to_numpy()
            sequence, offset = np.zeros((2, len(sizes)), np.int64)
            for k in np.argsort(-sizes, kind="stable").tolist():  # small pieces fill what large ones leave
                sequence[k], offset[k] = sequences.place(int(sizes[k]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence + task), pa.array(offset)], [*batch.schema.names, "sequence_id", "offset"])

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return pieces.mapInArrow(fit, T.StructType([*pieces.schema.fields, *added]))


def packing_tasks(docs: DataFrame, text: str = "text") -> int:
    return 1 + text_bytes(docs, text) // BYTES_PER_TASK
