"""Token ids against the tokenizer's own, and sequences against the rules of packing."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedway.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return packing.tokenizer_json()


def texts():
    rnd = random.Random(3)
    letters = [chr(c) for c in range(0x21, 0x180)] + list("\x85\xa0　́ÅΣςİ日本😀") + [" "] * 40 + ["\x0b", "\f", "\r\n", "\t"]
    plain = ["don't", "It's", "end.", "Straße,", "ÉTÉ!", "a...b", "x1y22", "<|endoftext|>", "we'll've", "ŉ", "ſo", "?!", "3.14"]
    found = ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 60))) for _ in range(300)]
    return found + [" ".join(rnd.choice(plain) for _ in range(30)) for _ in range(40)] + ["word " * 9000, "", "   ", None]


def test_ids_are_the_tokenizers_own(spark, tokenizer):
    rows = list(enumerate(texts()))
    pieces = packing.token_pieces(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), tokenizer)
    found = {}
    for r in sorted(pieces.withColumn("crc", packing.checksum(F.col("ids"))).collect()):
        assert r.piece * 4096 == r.start == len(found.setdefault(r.doc_id, []))
        assert r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        found[r.doc_id] += r.ids
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for k, text in rows:
        assert found[k] == [*model.encode(text or "", add_special_tokens=False).ids, 1], text


def test_sequences_are_filled_without_gaps_and_nearly_full(spark):
    rnd = random.Random(4)
    sizes = [min(4096, int(rnd.lognormvariate(5.5, 1.3)) + 1) for _ in range(20_000)]
    table = spark.createDataFrame([(k, s) for k, s in enumerate(sizes)], "piece bigint, size bigint").repartition(2)
    rows = packing.packed(table, "size").collect()
    assert sorted((r.piece, r.size) for r in rows) == list(enumerate(sizes))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.size
    assert max(ends.values()) <= 4096
    assert len(ends) <= 1.002 * sum(sizes) / 4096 + 4


def test_best_fit_takes_the_least_room_and_closes_the_fullest():
    sequences = packing.OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [sequences.place(n) for n in (6, 8, 9, 1, 4)] == [(2, 0), (3, 0), (4, 0), (4, 9), (2, 6)]


def test_empty_tables_give_no_sequences(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    pieces = packing.token_pieces(docs, tokenizer).withColumn("size", F.size("ids"))
    assert packing.packed(pieces, "size").count() == 0 and packing.packing_tasks(docs) == 1
