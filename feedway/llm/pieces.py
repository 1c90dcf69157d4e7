"""SentencePiece byte-pair encoding by a table of last tokens, and decoding.

For each prefix of a word exactly one token can end its encoding.  An automaton finds the
vocabulary's tokens that end at each position; the one that fits behind the last token of the
shorter prefix is stored.  Following the table backwards from the word's end gives the tokens.
Merges never cross from a character to a following space, nor a character that the vocabulary
lacks, so a text is encoded word by word.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")  # runs of spaces belong together
#: Shorter words, for a vocabulary without a token that goes on from a Latin letter to a mark.
LATIN = "(?<=[A-Za-zÀ-ɏ])"
LETTER_END = rf"{LATIN}[^\w{SPACE}]"
SHORT_WORD = re.compile(rf"(?:{SPACE}+|[^{SPACE}])(?:\w|(?!{LATIN})[^\w{SPACE}])*")
CACHED_WORDS = 100_000
DECODED_ROWS = 500


class Pairs(dict):
    """Whether two tokens, ``left << 32 | right``, may follow each other; found when first asked for."""

    def __init__(self, fit):
        super().__init__()
        self.fit = fit

    def __missing__(self, pair: int) -> bool:
        if len(self) > 4 * CACHED_WORDS:
            self.clear()
        self[pair] = fit = self.fit(pair >> 32, pair & 0xFFFFFFFF)
        return fit


class Encoder:
    """Encodes as the model in ``proto`` does, with the end id appended."""

    def __init__(self, proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = range(model.vocab_size())
        self.end, self.unknown = model.eos_id(), model.unk_id()
        names = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in ids]
        self.rank = {names[i]: -model.get_score(i) for i in ids if not special[i]}
        self.id = {names[i]: i for i in ids if not special[i]}
        self.parts = self._merge_parts()
        self.automaton = ahocorasick.Automaton()
        for piece in self.parts:
            self.automaton.add_word(piece, (len(piece), self.id[piece]))
        self.automaton.make_automaton()
        self.names, self.sizes, self.start = names, [len(n) for n in names], len(names)
        self.fits = Pairs(lambda x, y: x == self.start or self._fit(names[x], names[y]))
        self.known: dict[str, bytes] = {}
        self.cut = WORD if any(re.search(LETTER_END, p) for p in self.parts) else SHORT_WORD
        singles = "".join(re.escape(p) for p in self.parts if len(p) == 1)
        self.foreign = re.compile(f"([^{singles}])")

    def _merge_parts(self) -> dict[str, tuple[str, str] | None]:
        """The two tokens whose merge makes each token; tokens that merging never makes are left out."""
        parts: dict[str, tuple[str, str] | None] = {p: None for p in self.id if len(p) == 1}
        for piece in self.id:
            if len(piece) > 1:
                symbols, last = list(piece), None
                while len(symbols) > 1:
                    pairs = [(self.rank[x + y], k) for k, (x, y) in enumerate(zip(symbols, symbols[1:])) if x + y in self.rank]
                    if not pairs:
                        break
                    k = min(pairs)[1]
                    last = (symbols[k], symbols[k + 1])
                    symbols[k:k + 2] = ["".join(last)]
                if len(symbols) == 1:
                    parts[piece] = last
        return parts

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one edge of a token while it is merged, and the merge that ends each state."""
        states, rank = [(piece, float("inf"))], self.rank[piece]
        while (pair := self.parts[piece]) is not None:
            piece = pair[side]
            states.append((piece, rank))
            rank = max(self.rank[piece], 0) if self.parts[piece] else rank
        return states[::-1]

    def _fit(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart when the text of both is encoded."""
        a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            joined = self.rank.get(x + y, float("inf"))
            if joined < x_ends and joined <= y_ends and joined != float("inf"):
                return False
            if i + 1 == len(a) and j + 1 == len(b):
                return True
            if x_ends <= y_ends and i + 1 < len(a):
                i += 1
            else:
                j += 1

    def _segment(self, text: str) -> list[int]:
        last = [-1] * len(text) + [self.start]  # at -1, before the first character, stands the start
        fits = self.fits
        for end, (size, token) in self.automaton.iter(text):
            if last[end] < 0 and fits[last[end - size] << 32 | token]:
                last[end] = token
        out, end, sizes = [], len(text) - 1, self.sizes
        while end >= 0:
            out.append(last[end])
            end -= sizes[last[end]]
        return out[::-1]

    def word(self, text: str) -> bytes:
        """The ids of a word as packed 32-bit integers; kept, since words recur."""
        ids: list[int] = []
        for k, part in enumerate(self.foreign.split(text)):
            if k % 2:
                ids += [self.bytes.get(b, self.unknown) for b in part.encode()] if self.bytes else [self.unknown]
            elif part:
                ids += self._segment(part)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.known[text] = packed = array("i", ids).tobytes()
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        text = SPACE + text.replace(" ", SPACE) if text else ""
        known, word = self.known, self.word
        packed = [known.get(w) or word(w) for w in self.cut.findall(text)]
        return np.frombuffer(b"".join([*packed, array("i", [self.end]).tobytes()]), np.int32)


class Decoder:
    """Decodes as the model in ``proto`` does; holds nothing but the bytes of each token."""

    def __init__(self, proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        raw = []
        for i in range(model.vocab_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                raw.append(bytes([int(name[3:5], 16)]))
            elif model.is_unknown(i):
                raw.append(" ⁇ ".encode())
            else:
                raw.append(b"" if model.is_control(i) else name.replace(SPACE, " ").encode())
        self.raw = pa.array(raw, pa.large_binary())

    def texts(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; the bytes of all tokens are looked up at once."""
        size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        found = self.raw.take(ids.flatten())
        bounds = np.frombuffer(found.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(size)])]
        data = memoryview(found.buffers()[2] or b"")
        texts = (str(data[start:stop], "utf-8", "replace").removeprefix(" ") for start, stop in zip(bounds[:-1], bounds[1:]))
        return pa.array([text if real.as_py() else None for text, real in zip(texts, ids.is_valid())], pa.string())


@lru_cache(maxsize=2)
def _encoder(proto: bytes) -> Encoder:
    return Encoder(proto)


@lru_cache(maxsize=2)
def _decoder(proto: bytes) -> Decoder:
    return Decoder(proto)


def model_bytes(path: str | None = None) -> bytes:
    """The model file, by default the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode(text: Column, proto: bytes) -> Column:
    """The ids of a text as array<int>, the end id last; NULL counts as the empty text."""
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(proto)
        found = [encoder.encode(t.as_py()) for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return F.arrow_udf(ids, "array<int>").asNondeterministic()(text)  # so that several uses share one run


def decode(ids: Column, proto: bytes) -> Column:
    """The text that the ids stand for; NULL gives NULL."""
    def text(arrays: pa.Array) -> pa.Array:
        parts = [_decoder(proto).texts(arrays[k:k + DECODED_ROWS]) for k in range(0, len(arrays), DECODED_ROWS)]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    return F.arrow_udf(text, "string")(ids)
