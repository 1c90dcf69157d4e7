"""Groups of similar documents: an exact Jaccard join of word n-gram sets, by vertical partitions.

All n-grams have one global order, that of their hashes, which is cut into fragments.  One
fragment alone already shows which documents can't have a similar partner, since too few of
their n-grams in it occur anywhere else.  For the pairs that remain, overlaps are counted
fragment by fragment and summed.

Documents with equal sets count as one.  Each of the others is first compared with one document
per n-gram.  Groups that are still apart though they have n-grams in common then meet in blocks of
whole sets, which give no more links than it takes to join them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedway.llm.components import components
from feedway.llm.shared_keys import buckets_for, shared_keys
from feedway.llm.text import hashed, lists, mixed, owners, shingles, slices, text_bytes, words, written
from feedway.session import ensure_importable

WORDS = 5
SIMILARITY = 75
FRAGMENTS = 4
CHARS_PER_WORD = 6
PLACED = ("doc", "n", "alone", "place", "top")
#: N-grams in the sets of a block.
BLOCK_GRAMS = 1 << 20
BLOCK = "main bigint, doc bigint, component bigint, slot int, low int, high int, n bigint, fragment int, grams array<bigint>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct n-grams of each text, sorted; a shorter text is one n-gram itself."""
    codes, bounds, vocabulary = words(pc.ascii_lower(pc.fill_null(texts, "")))
    own = hashed(vocabulary)[codes] if len(codes) else np.zeros(0, np.uint64)
    row, size = owners(bounds), np.diff(bounds)
    found = shingles(own, WORDS)
    whole = row[:len(found)] == row[WORDS - 1:]
    rows, hashes = [row[:len(found)][whole]], [found[whole]]
    for n in range(1, WORDS):
        short = np.flatnonzero(size == n)
        if len(short):
            rows.append(short)
            hashes.append(shingles(own, n)[bounds[short]])
    row, value = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (value[1:] != value[:-1])
    return row[new], value[new]


def _first_fragment(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start, stop in slices(texts):
        row, value = shingle_sets(texts[start:stop])
        first = value < np.uint64(1 << 63)
        rows.append(row[first] + start)
        keys.append(mixed(value[first]))
    row = np.concatenate(rows)
    return row, np.zeros(len(row), np.int32), np.concatenate(keys)


def set_profiles(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, n, n_first, a, b): size of each document's set, of its part in the first half of the order, and a digest."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                row, value = shingle_sets(batch.column(1)[start:stop])
                bounds = np.searchsorted(row, np.arange(stop - start + 1))
                total = lambda x: np.diff(np.concatenate([np.zeros(1, x.dtype), np.cumsum(x)])[bounds]).view(np.int64)
                first = (value < np.uint64(1 << 63)).astype(np.int64)
                columns = [np.diff(bounds), total(first), total(value), total(mixed(value + np.uint64(1)))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], *map(pa.array, columns)], ["doc", "n", "n_first", "a", "b"])

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(profile, "doc bigint, n bigint, n_first bigint, a bigint, b bigint")


def fragment_sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, n, fragment, grams): each document's set, cut where the global order is cut."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                row, value = shingle_sets(batch.column(1)[start:stop])
                if not len(row):
                    continue
                fragment = (value >> np.uint64(62)).astype(np.int64)
                place = row * FRAGMENTS + fragment
                first = np.flatnonzero(np.concatenate([[True], np.diff(place) != 0]))
                n = np.bincount(row, minlength=stop - start)[row[first]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop].take(pa.array(row[first])), pa.array(n), pa.array(fragment[first].astype(np.int32)),
                     lists((value ^ np.uint64(1 << 63)).view(np.int64), np.append(first, len(row)))], ["doc", "n", "fragment", "grams"])

    return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(cut, "doc bigint, n bigint, fragment int, grams array<bigint>")


def _grams(lists_: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, name and key of each n-gram; its name is the upper half of its hash."""
    grams = lists_.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lists_)), pc.list_value_length(lists_).to_numpy(zero_copy_only=False))
    return row, (grams >> 32).astype(np.int32), mixed(grams.view(np.uint64))


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the n-grams of each row whose names are listed."""
    for batch in batches:
        kept = []
        for grams, names in zip(batch.column("grams"), batch.column("names")):
            grams, names = (x.values.to_numpy(zero_copy_only=False) for x in (grams, names))
            kept.append(grams[np.isin((grams >> 32).astype(np.int32), names)])
        grams = lists(np.concatenate([np.zeros(0, np.int64), *kept]), np.cumsum([0, *map(len, kept)]))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc", "n", "alone", "fragment")), grams], ["doc", "n", "alone", "fragment", "grams"])


def _with_possible_partners(sets: DataFrame) -> DataFrame:
    """The sets of which at most a quarter is in no other one, without that part; ``alone`` is its size.

    Copies are gone by now, so n-grams that only copies share no longer count.
    """
    size = sets.agg(F.sum(F.size("grams"))).first()[0] or 0
    shared = shared_keys(sets, "grams", "doc", _grams, buckets_for(size), ["places"]).select("doc", F.col("places").alias("names"))
    alone = F.col("n") - F.size("names")
    kept = sets.join(written(shared, "set-candidates"), "doc").withColumn("alone", alone).where(alone <= F.floor(F.col("n") * (100 - SIMILARITY) / 100))
    return written(kept.mapInArrow(_named, "doc bigint, n bigint, alone bigint, fragment int, grams array<bigint>"), "sets")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough; overlaps are counted per fragment and summed."""
    left = sets.select(F.col("doc").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("grams").alias("grams_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("grams").alias("grams_b"))
    overlap = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("common"))
               .groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common")))
    return overlap.where(100 * F.col("common") >= SIMILARITY * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _prefixes(sets: DataFrame) -> DataFrame:
    """(gram, doc, n, alone, place, top): the first n-grams of each set in global order, numbered, with the last of them.

    At most a quarter of a set is not in a similar one.  What the set has alone is part of that,
    so similar sets share one of the next n-grams up to a quarter, and one more.
    """
    of_doc = Window.partitionBy("doc")
    before = F.coalesce(F.sum(F.size("grams")).over(of_doc.orderBy("fragment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ordered = sets.select("doc", "n", "alone", F.array_sort("grams").alias("grams"), before.alias("before")).where(F.size("grams") > 0)
    ordered = ordered.withColumn("room", (_prefix(F.col("n"), F.col("alone")) - F.col("before")).cast("int")).where("room > 0")
    ordered = ordered.withColumn("grams", F.expr("slice(grams, 1, room)")).withColumn("top", F.max(F.element_at("grams", -1)).over(of_doc))
    return ordered.select("doc", "n", "alone", "before", "top", F.posexplode("grams").alias("place", "gram")).select(
        "gram", "doc", "n", "alone", (F.col("place") + F.col("before") + 1).alias("place"), "top")


def _prefix(n: Column, alone: Column) -> Column:
    return F.floor(n * (100 - SIMILARITY) / 100) + 1 - alone


def _possible(x: DataFrame, lead: DataFrame) -> DataFrame:
    """Pairs (a, b) of a document and the first one with the same gram that can be similar, by their sizes and by what surely differs.

    Similar sets differ in at most a seventh of their joint size.  What a set has alone differs.
    The prefix that ends first lies in the other's range, so all of it that isn't shared differs too.
    A pair that shares n-grams led by another document is judged by its other n-grams alone; blocks find it if it matters.
    """
    x = x.select("gram", *[F.col(c).alias(f"x_{c}") for c in PLACED])
    y = lead.select("gram", *[F.col(c).alias(f"y_{c}") for c in PLACED])
    sizes = 100 * F.least("x_n", "y_n") >= SIMILARITY * F.greatest("x_n", "y_n")
    may_differ = lambda number: (100 + SIMILARITY) * number <= (100 - SIMILARITY) * (F.col("x_n") + F.col("y_n"))
    alone = F.col("x_alone") + F.col("y_alone")
    met = x.join(y, "gram").where((F.col("x_doc") != F.col("y_doc")) & sizes & may_differ(alone)).groupBy("x_doc", "y_doc").agg(
        F.count("*").alias("common"), *[F.max(f"{s}_{c}").alias(f"{s}_{c}") for s in "xy" for c in PLACED[1:]])
    prefix = lambda s: _prefix(F.col(f"{s}_n"), F.col(f"{s}_alone"))
    ends = F.when(F.col("x_top") <= F.col("y_top"), prefix("x") + F.col("y_place")).otherwise(prefix("y") + F.col("x_place"))
    return met.where(may_differ(alone + ends - 2 * F.col("common"))).select(F.col("x_doc").alias("a"), F.col("y_doc").alias("b"))


def _apart(grams: DataFrame, groups: DataFrame) -> DataFrame:
    """(main, doc, component, n): for each n-gram that several groups have, its documents and the largest of these groups.

    Two documents in different groups that share an n-gram of their prefixes thus meet under one ``main``.
    """
    placed = grams.join(groups.withColumnRenamed("doc", "member"), F.col("doc") == F.col("member"), "left")
    placed = written(placed.select("gram", "doc", "n", F.coalesce("component", "doc").alias("component")), "set-groups")
    largest = (placed.groupBy("gram", "component").agg(F.count("*").alias("size")).groupBy("gram")
               .agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("n_groups")).where("n_groups > 1"))
    return placed.join(largest.select("gram", "main"), "gram").groupBy("main", "doc", "component").agg(F.max("n").alias("n"))


def _blocks(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets to compare under each ``main``, dealt into slots of bounded size; a block holds one or two slots."""
    apart = written(apart, "set-meetings")
    slots = apart.groupBy("main").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).cast("int").alias("slots"))
    dealt = apart.drop("n").join(slots, "main").withColumn("slot", F.pmod(F.xxhash64("doc"), "slots").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    dealt = dealt.select("main", "doc", "component", "slot", F.least("slot", "other").alias("low"), F.greatest("slot", "other").alias("high"))
    return dealt.join(sets.select("doc", "n", "fragment", "grams"), "doc").select([c.split()[0] for c in BLOCK.split(", ")])


def _bits(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Some bits per set, of which each n-gram flips one: two sets differ in at least as many n-grams as bits."""
    size = 64 * (1 + len(grams) // (8 * (len(bounds) - 1)))
    place, step, rows = (mixed(grams.view(np.uint64)) % np.uint64(size)).astype(np.int64), 1 + (1 << 19) // size, []
    for a in range(0, len(bounds) - 1, step):
        ends = bounds[a:a + step + 1]
        flips = np.bincount(owners(ends) * size + place[ends[0]:ends[-1]], minlength=(len(ends) - 1) * size)
        rows.append(np.packbits((flips & 1).astype(bool)).view(np.uint64).reshape(len(ends) - 1, -1))
    return np.concatenate(rows)


def _links(table: pa.Table) -> pa.Table:
    """Links (a, b) between similar sets of a block that join all groups which any such link joins."""
    rows = np.stack([table.column(c).to_numpy() for c in ("doc", "n", "fragment")])
    # Rows that repeat a document count once.
    table = table.take(pa.array(np.unique(rows, axis=1, return_index=True)[1]))
    doc, n, main, group, slot = (table.column(c).to_numpy() for c in ("doc", "n", "main", "component", "slot"))
    first = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(n) != 0)]))
    grams = table.column("grams").combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(grams).to_numpy())])[np.append(first, len(doc))]
    grams = grams.flatten().to_numpy()
    doc, n, group, slot, stray = doc[first], n[first], group[first], slot[first], (group != main)[first]
    bits, size, at, across = _bits(grams, bounds), np.diff(bounds), np.arange(len(doc)), slot.min() != slot.max()
    group, found = group.copy(), []
    for s in np.flatnonzero(stray):
        near = np.flatnonzero((group != group[s]) & (~stray | (at > s)) & (100 * np.minimum(n, n[s]) >= SIMILARITY * np.maximum(n, n[s]))
                              & ((slot != slot[s]) | (not across)))
        differ = np.bitwise_count(bits[near] ^ bits[s]).sum(1, dtype=np.int64) + n[near] - size[near] + n[s] - size[s]
        possible = (100 + SIMILARITY) * differ <= (100 - SIMILARITY) * (n[near] + n[s])
        near, own = near[possible][np.argsort(differ[possible])], np.sort(grams[bounds[s]:bounds[s + 1]])
        while len(near):
            some, near = near[:32], near[32:]
            theirs = np.concatenate([grams[bounds[t]:bounds[t + 1]] for t in some])
            same = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            common = np.add.reduceat(same, np.cumsum(size[some]) - size[some], dtype=np.int64)
            some = some[100 * common >= SIMILARITY * (n[some] + n[s] - common)]
            found += [(doc[s], doc[t]) for t in some[np.unique(group[some], return_index=True)[1]]]
            group[np.isin(group, group[some])] = group[s]
            near = near[group[near] != group[s]]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, n_shingles, component_id) for each row: documents linked by a similarity of 0.75 or more, directly or through others.

    Documents without words, NULL included, have no n-grams and stand alone; a row without an id
    has no component.  Rows that share an id count as one document with all their links.
    """
    ensure_importable(docs.sparkSession)
    profiles = written(set_profiles(docs, doc_id, text), "set-profiles")
    own = profiles.where("n > 0 and doc is not null")
    classes = own.groupBy("n", "a", "b").agg(F.min("doc").alias("head"), F.min("n_first").alias("n_first"))

    buckets = buckets_for(text_bytes(docs, text) / CHARS_PER_WORD / 2)
    shared = shared_keys(docs, text, doc_id, _first_fragment, buckets, [])
    missing = F.col("n_first") - F.coalesce("n_shared", F.lit(0))
    heads = classes.join(shared, F.col("head") == F.col("doc"), "left").where(missing <= F.floor(F.col("n") * (100 - SIMILARITY) / 100))
    heads = written(heads.select(F.col("head").alias("doc")).distinct(), "set-candidates")
    chosen = docs.withColumn("_doc", F.col(doc_id).cast("bigint")).join(heads.select(F.col("doc").alias("_doc")), "_doc", "left_semi")
    sets = _with_possible_partners(written(fragment_sets(chosen, doc_id, text), "sets"))

    grams = written(_prefixes(sets), "set-prefixes")
    lead = grams.groupBy("gram").agg(F.min_by(F.struct(*PLACED), "doc").alias("first"), F.max("doc").alias("last"))
    pairs = _possible(grams, lead.where("first.doc < last").select("gram", "first.*"))
    links = written(similar(written(pairs, "set-pairs"), sets), "similar")
    # What is still apart is compared in full.
    met = _blocks(_apart(grams, components(links)), sets).groupBy("main", "low", "high").applyInArrow(_links, "a bigint, b bigint")
    groups = components(links.unionAll(met))

    named = classes.join(groups, F.col("head") == F.col("doc"), "left").select(
        "n", "a", "b", F.coalesce("component", "head").alias("component"))
    whole = profiles.join(named, ["n", "a", "b"], "left")
    return whole.select("doc", F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))
