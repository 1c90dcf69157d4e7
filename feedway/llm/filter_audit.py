"""How filters interact: what each removes, alone, in any order and on average over all orders.

A filter's yield depends on the filters before it.  So each set of filters (a coalition) is
valued by the rows that it removes, and the differences between coalitions tell what a filter
removes at any step of any order.  The Hart-Mas-Colell potential of these games, computed from
smaller coalitions to larger ones, gives each filter's fair share (its Shapley value): the
potential of all filters less the potential without that one.

All that is needed of the rows is how many fail each combination of filters, so the corpus is
reduced to 32 numbers for each of its parts before any coalition is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial, lcm

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedway.llm.text import coded_words, owners, slices, written
from feedway.session import ensure_importable

COUNTS = ("n", "good", "toxic")
STEPS = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")
PARTS_AT_ONCE = 64


def text_failures(text: Column) -> Column:
    """A number with one bit for each filter that a text fails on its own.

    A: fewer than 50 words.  B: fewer than 65% of the words differ.  C: over 5% capital letters.
    D: holds a character of markup or code.
    """
    def judge(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0, np.int32)]
        for start, stop in slices(texts):
            some = texts[start:stop]
            codes, bounds, vocabulary = coded_words(some)
            size, n = np.diff(bounds), max(1, len(vocabulary))
            of_row = np.sort(owners(bounds) * n + codes)
            distinct = np.bincount(of_row[np.diff(of_row, prepend=-1) > 0] // n, minlength=stop - start)
            capitals, length = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (pc.count_substring_regex(some, "[A-Z]"), pc.utf8_length(some)))
            marked = pc.match_substring_regex(some, r"[#$%&*|]").to_numpy(zero_copy_only=False)
            fails = [size < 50, 100 * distinct < 65 * size, 100 * capitals > 5 * length, marked]
            found.append(sum(f.astype(np.int32) << k for k, f in enumerate(fails)))
        return pa.array(np.concatenate(found), pa.int32())

    return F.arrow_udf(judge, "int")(text)


def failure_counts(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, part: str) -> DataFrame:
    """(part, failed, n, good, toxic): rows that fail exactly the filters in ``failed``, with E for repeated texts.

    Each text's first row is found by a minimum per digest.  All rows are counted as copies,
    and the first ones are then moved, so no text's copies ever come together.
    """
    ensure_importable(docs.sparkSession)
    copy = 1 << 4
    body = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text"))
    facts = body.select("doc", "part", text_failures(F.col("text")).alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    known = labels.groupBy(F.col("doc_id").alias("doc")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    facts = written(facts.join(known, "doc", "left").fillna(0, ["good", "toxic"]).withColumn("n", F.lit(1)), "filter-failures")
    counted = lambda rows, failed: rows.groupBy("part", failed.alias("failed")).agg(*[F.sum(c).alias(c) for c in COUNTS])
    first = facts.groupBy("digest").agg(F.min(F.struct(F.col("doc").isNull().alias("last"), "doc", "part", "failed", *COUNTS)).alias("f")).select("f.*")
    moved = first.select("part", F.explode(F.array(F.struct("failed", *COUNTS), F.struct(
        (F.col("failed") + copy).alias("failed"), *[(-F.col(c)).alias(c) for c in COUNTS]))).alias("m")).select("part", "m.*")
    return counted(counted(facts, F.col("failed") + copy).unionByName(counted(moved, F.col("failed"))), F.col("failed"))


def removed_by(counts: np.ndarray) -> np.ndarray:
    """For each coalition (a number with a bit for each filter) the rows that any of its filters removes."""
    size = counts.shape[-1]
    hit = (np.arange(size)[:, None] & np.arange(size)) != 0
    return counts @ hit.astype(np.int64)


def potentials(value: np.ndarray, n_filters: int) -> np.ndarray:
    """The potential of each coalition, in units that keep it whole: times the least common multiple of 1 to ``n_filters``."""
    out, unit = np.zeros_like(value), lcm(*range(1, n_filters + 1))
    for s in range(1, value.shape[-1]):
        members = [k for k in range(n_filters) if s >> k & 1]
        out[..., s] = (unit * value[..., s] + sum(out[..., s ^ (1 << k)] for k in members)) // len(members)
    return out


def step_table(counts: np.ndarray, filters: str) -> dict[str, np.ndarray]:
    """Columns of all steps of all orders for each part; ``counts`` is by part, count and combination of failures."""
    orders = list(permutations(range(len(filters))))
    chosen = np.array(orders)
    after = np.cumsum(1 << chosen, axis=1)
    before = after - (1 << chosen)
    value, everyone = removed_by(counts), counts.shape[-1] - 1
    rows, single = value[:, 0], 1 << np.arange(len(filters))
    potential = potentials(rows, len(filters))
    share = (potential[:, [everyone]] - potential[:, everyone - single]) * factorial(len(filters)) // lcm(*range(1, len(filters) + 1))
    lost = value[:, :, after] - value[:, :, before]
    return {
        "filter_order": np.repeat(["".join(filters[k] for k in o) for o in orders], len(filters)),
        "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
        "kept": counts[:, 0].sum(1)[:, None, None] - rows[:, after], "removed": lost[:, 0],
        "redundant": rows[:, single][:, chosen] - lost[:, 0],
        "unique_fails": (rows[:, [everyone]] - rows[:, everyone - single])[:, chosen],
        "good_lost": lost[:, 1], "toxic_lost": lost[:, 2], "shapley": share[:, chosen],
    }


def removal_audit(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What each filter does at each step of each order, for each part of the corpus.

    ``counts`` is (part, failed, n, good, toxic).  ``shapley`` is what a filter removes summed
    over all orders; divided by their number it is the filter's Shapley value.  An empty table
    gives no rows.
    """
    ensure_importable(counts.sparkSession)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PARTS_AT_ONCE):
                some = batch.slice(start, PARTS_AT_ONCE).to_pylist()
                table = np.zeros((len(some), len(COUNTS), 1 << len(filters)), np.int64)
                for k, row in enumerate(some):
                    for cell in row["cells"]:
                        table[k, :, cell["failed"]] = [cell[c] for c in COUNTS]
                found = step_table(table, filters)
                n_rows = len(found["step"])
                order, step = (np.tile(found.pop(c), len(some)) for c in ("filter_order", "step"))
                part = np.repeat(np.array([r["part"] for r in some], object), n_rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.string()), pa.array(order), pa.array(step.astype(np.int32)), *(pa.array(c.ravel()) for c in found.values())],
                    ["part", "filter_order", "step", *found])

    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))  # 32 at most
    return cells.mapInArrow(steps, STEPS)


def audited(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """The removal audit of five text filters over documents, for each of their sources.

    A NULL text counts as empty and a NULL source as ''.  Of equal texts the one with the
    smallest id passes the filter on copies; rows that share id and text are copies too.
    Documents without labels are neither good nor toxic.
    """
    return removal_audit(failure_counts(docs, labels, doc_id, text, part))
