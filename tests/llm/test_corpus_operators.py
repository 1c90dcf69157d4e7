"""Operators that compare documents with each other, against plain versions on small tables."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from feedway.llm import jaccard, passages, substrings
from feedway.llm.shared_keys import shared_keys
from feedway.llm.text import mixed, slices


def table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, docs string").repartition(3)


def groups(rows):
    def grams(text):
        parts = (text or "").lower().split()
        return {tuple(parts[k:k + 5]) for k in range(max(1, len(parts) - 4))} if parts else set()

    sets, parent = {i: grams(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_similar_documents_equal_all_pairs(spark):
    rnd = random.Random(5)
    bases = [[rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(1, 60))] for _ in range(10)]
    rows = []
    for i in range(160):
        text = list(rnd.choice(bases))
        for _ in range(rnd.choice([0, 0, 1, 1, 2, 3])):
            k = rnd.randrange(len(text) or 1)
            text[k:k + rnd.randint(0, 1)] = [rnd.choice("ABCDEFxyz")]
        rows.append((i, " ".join(text)))
    rows += [(900, ""), (901, None), (902, "  ")]
    assert {r.doc: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(table(spark, rows)).collect()} == groups(rows)


def test_groups_are_linked_though_their_common_words_lead_to_several_groups(spark):
    cuts = {"56.40": [(9, 38, None), (2, 42, None), (5, 38, 29), (10, 43, None), (7, 32, None)],
            "43.230": [(12, 46, None), (3, 35, None), (11, 51, 14), (0, 35, 32), (10, 52, 12), (2, 26, None)]}
    texts = [" ".join("x" if k == other else f"{name}.{k}" for k in range(first, last + 1)) for name, of in cuts.items() for first, last, other in of]
    rows = list(enumerate(texts))
    assert {r.doc: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(table(spark, rows)).collect()} == groups(rows)


def test_near_copies_below_the_threshold_make_no_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_GRAMS", 2000)
    checked, similar = [], jaccard.similar
    monkeypatch.setattr(jaccard, "similar", lambda pairs, sets: checked.append(pairs.count()) or similar(pairs, sets))
    rnd = random.Random(5)
    base = [f"w{k}" for k in range(100)]
    rows = []
    for i in range(150):
        text = list(base)
        for k in rnd.sample(range(0, 100, 5), rnd.choice([1, 3, 4, 5, 6])):
            text[k] = f"x{i}.{k}"
        rows.append((i, " ".join(text)))
    assert {r.doc: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(table(spark, rows)).collect()} == groups(rows)
    assert sum(checked) < 10 * len(rows)


def test_substring_cuts_equal_a_plain_search(spark):
    rnd = random.Random(5)
    syllables = ["the", "of", "ab", "é", "tion ", "xyz", "a", "\n"]
    known = ["".join(rnd.choice(syllables) for _ in range(rnd.randint(5, 90))) for _ in range(20)]
    rows = [(i, "".join(rnd.choice([rnd.choice(known), rnd.choice(known)[rnd.randint(0, 9):150], "ab" * rnd.randint(1, 60), str(rnd.random())])
                        for _ in range(rnd.randint(0, 5)))) for i in range(150)]
    rows += [(900, ""), (901, None), (902, rows[3][1])]
    first = {}
    for i, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            first[raw[k:k + 50]] = min(i, first.get(raw[k:k + 50], i))
    got = {r.doc: (r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.deduplicated(table(spark, rows)).collect()}
    for i, text in rows:
        raw = (text or "").encode()
        gone = {j for k in range(len(raw) - 49) if first[raw[k:k + 50]] < i for j in range(k, k + 50)}
        assert got[i] == (len(gone), sum(j - 1 not in gone for j in gone), bytes(c for k, c in enumerate(raw) if k not in gone))


def test_a_passage_in_many_texts_gathers_no_large_group(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CROWDED", 20)
    rnd = random.Random(5)
    text = lambda n: "".join(rnd.choice("abcdefghij ") for _ in range(n))
    passage = text(150)
    rows = [(i, text(80) + passage + text(80)) for i in range(120)]
    crowded = substrings.crowded_slots(table(spark, rows), "text", sum(len(t) for _, t in rows))

    def largest(*crowded):
        contents = {}
        for _, _, row, start, n, key in substrings.stretches(*substrings.raw_bytes(pa.array([t for _, t in rows])), *crowded):
            for r, s, m, k in zip(row, start, n, key):
                contents.setdefault(k, set()).add(rows[r][1][s:s + m + 49])
        return max(map(len, contents.values()))

    assert largest() > 100
    assert largest(crowded) <= 20
    got = {r.doc: (r.n_removed, r.n_spans) for r in substrings.deduplicated(table(spark, rows)).collect()}
    for i, t in rows:
        earlier = {u[k:k + 50] for _, u in rows[:i] for k in range(len(u) - 49)}
        gone = {j for k in range(len(t) - 49) if t[k:k + 50] in earlier for j in range(k, k + 50)}
        assert got[i] == (len(gone), sum(j - 1 not in gone for j in gone))


def test_a_text_has_the_same_stretches_in_any_batch(monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK", 300)
    rnd = random.Random(5)
    texts = ["".join(rnd.choice("abc") for _ in range(rnd.choice([0, 40, 90, 299, 300, 301, 700, 1000]))) + "-" * rnd.choice([0, 400]) for _ in range(60)]

    def found(batch):
        return [(batch[r], s, n, k) for _, _, *columns in substrings.stretches(*substrings.raw_bytes(pa.array(batch))) for r, s, n, k in zip(*(c.tolist() for c in columns))]

    alone = [x for t in texts for x in found([t])]
    assert found(texts) == alone
    assert sum(n for _, _, n, _ in alone) == sum(max(0, len(t) - 49) for t in texts)


def test_shared_passages_are_found_though_words_differ(spark):
    rnd = random.Random(5)
    text = lambda n: [rnd.choice("abcdefghijklmnopqrst") + str(rnd.randint(0, 99)) for _ in range(n)]
    known, holds, rows = [text(60), text(120), text(30)], {}, []
    for i in range(90):
        k = rnd.randrange(6)
        passage = list(known[k]) if k < 3 else []
        if k == 1:
            passage[rnd.randrange(120)] = "other"
        holds[i] = k
        rows.append((i, " ".join(text(rnd.randint(0, 80)) + passage + text(rnd.randint(0, 80)))))
    found = passages.repeated_passages(table(spark, rows + [(900, None), (901, ""), (None, rows[0][1])])).collect()
    assert {r.doc for r in found} | {r.source for r in found} == {i for i, k in holds.items() if k < 2}


def test_a_copy_is_found_though_its_parts_also_stand_in_earlier_documents(spark):
    words = [f"w{k}" for k in range(60)]
    for parts in ((words[:30], words[30:]), (words[:40], words[20:])):
        rows = [(k, " ".join([f"a{k}", *part, f"b{k}"])) for k, part in enumerate([*parts, words, words])]
        found = passages.repeated_passages(table(spark, rows)).collect()
        assert (3, 1, 61, 2, 1, 61, 1.0) in {tuple(r) for r in found}


def test_passages_are_found_though_every_few_words_one_was_replaced(spark):
    rnd, rows = random.Random(5), []
    for step in range(4, 11):
        for _ in range(5):
            passage = [f"w{rnd.randrange(10**6)}" for _ in range(62)]
            edited = [f"x{rnd.randrange(10**6)}" if k % step == step - 1 else w for k, w in enumerate(passage)]
            rows += [(len(rows), " ".join(passage)), (len(rows) + 1, " ".join(edited))]
    found = passages.repeated_passages(table(spark, rows)).collect()
    assert sorted((r.doc, r.source) for r in found) == [(k + 1, k) for k in range(0, len(rows), 2)]


def test_passages_stay_apart_though_other_text_stands_between(spark):
    text = lambda name, n: [f"{name}{k}" for k in range(n)]
    rows = [(k, " ".join([*text("a", 60), *text(f"x{k}-", 70), *text("b", 55)])) for k in range(2)]
    found = passages.repeated_passages(table(spark, rows)).collect()
    assert sorted(tuple(r)[1:3] for r in found) == [(0, 60), (130, 185)]


def test_words_repeated_on_and_on_are_one_passage_in_few_rows(spark):
    found = passages.repeated_passages(table(spark, [(0, "a " + "le " * 400), (1, "b " + "le " * 400 + "c")])).collect()
    assert {k for r in found for k in range(r.start, r.end)} == set(range(1, 401)) and len(found) < 12


def test_texts_are_worked_on_about_a_megabyte_at_a_time():
    texts = pa.array(["a" * 600_000] * 4)
    assert list(slices(texts)) == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_shared_keys_come_in_one_row_for_each_document(spark):
    numbers = random.Random(5)
    texts = {k: [numbers.randrange(400) for _ in range(60)] for k in range(-20, 40)}
    holders = Counter(x for own in texts.values() for x in set(own))
    expected = {k: sorted(p for p, x in enumerate(own) if holders[x] > 1) for k, own in texts.items()}

    def keys(lists_):
        row = np.repeat(np.arange(len(lists_)), 60)
        return row, np.tile(np.arange(60), len(lists_)), mixed(lists_.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + np.uint64(1))

    docs = spark.createDataFrame(list(texts.items()), "doc bigint, numbers array<bigint>").repartition(3)
    rows = shared_keys(docs, "numbers", "doc", keys, 8).collect()
    assert len(rows) == len({r.doc for r in rows})
    assert {r.doc: sorted(r.places) for r in rows} == {k: v for k, v in expected.items() if v}
    for r in rows:
        assert r.n_shared == len(r.places) == len(r.partners) == len(r.partner_places)
        assert all(texts[r.doc][p] == texts[q][at] and q <= r.doc for p, q, at in zip(r.places, r.partners, r.partner_places))
    counts = shared_keys(docs, "numbers", "doc", keys, 8, []).collect()
    assert {tuple(r) for r in counts} == {(r.doc, r.n_shared) for r in rows}
