"""Vector codes against a plain search over all codebook entries."""

import numpy as np
import pytest

from feedway.llm import vector_codes


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks when every distance is computed; ``vectors`` are by id."""
    ids = sorted(vectors)
    whole = np.array([[int(np.floor(1024 * float(x))) for x in vectors[i]] for i in ids], np.int64)
    split = np.split(whole, parts, 1)
    books = [s[:entries].copy() for s in split]
    gap = lambda s, b: ((s[:, None] - b[None]) ** 2).sum(2)
    for _ in range(rounds):
        for s, b in zip(split, books):
            near = gap(s, b).argmin(1)
            for k in set(near.tolist()):
                b[k] = s[near == k].sum(0) // np.count_nonzero(near == k)
    found = [gap(s, b) for s, b in zip(split, books)]
    codes, errors = np.array([f.argmin(1) for f in found]).T, sum(f.min(1) for f in found)
    return {i: (c.tolist(), int(e)) for i, c, e in zip(ids, codes, errors)}, np.array(books)


@pytest.mark.parametrize("spread", [0.2, 4.0])
def test_codes_equal_a_plain_search(spark, spread):
    rnd = np.random.default_rng(5)
    centers = rnd.normal(0, spread, (12, 8))
    vectors = {k: (centers[k % 12] + rnd.normal(0, 0.02, 8)).astype(np.float32).tolist() for k in range(600)}
    vectors |= {k: np.round(vectors[k], 1).tolist() for k in range(0, 600, 3)}  # ties and equal parts
    odd = [(-5, None, 1), (-4, [None] * 8, 1), (-3, [float("nan")] * 8, 1), (-2, [float("inf")] * 8, 1), (900, [1.0], 1)]
    rows = [*odd, *((k, v, k % 5) for k, v in vectors.items())]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, error int").withColumnRenamed("error", "label").repartition(3)
    coded, books = vector_codes.compressed(table, parts=4, entries=32, rounds=4)
    expected, codebooks = plain(vectors, 4, 32, 4)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert (books == codebooks).all() and coded.columns == ["vec_id", "label", "code", "error"]


def test_few_or_no_vectors(spark):
    kind = "vec_id bigint, embedding array<float>"
    coded, books = vector_codes.compressed(spark.createDataFrame([(1, [0.5] * 4), (1, [0.5] * 4)], kind))
    assert [(r.code, r.error) for r in coded.collect()] == [([0] * 4, 0)] * 2 and books.shape == (4, 2, 1)
    assert vector_codes.compressed(spark.createDataFrame([(1, None)], kind))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compressed(spark.createDataFrame([(1, [0.5] * 5)], kind))
