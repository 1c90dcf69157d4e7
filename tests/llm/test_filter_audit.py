"""The removal audit against filters that are really applied in each order."""

import random
import re
from itertools import permutations

from feedway.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows):
    """The filters that each row fails, judged one by one."""
    first = {}
    for doc, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", doc)
    out = {}
    for doc, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] != doc}
        out[doc] = {f for f, failed in fails.items() if failed}
    return out


def applied(rows, labels):
    fails, out = failures(rows), {}
    for part in {r[2] or "" for r in rows}:
        docs = [r[0] for r in rows if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(docs)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if f in fails[d]}
                left -= gone
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in fails[d] for d in docs) - len(gone), sum(fails[d] == {f} for d in docs),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_audit_equals_filters_applied_in_every_order(spark):
    rnd = random.Random(2)
    words = ["one", "two", "Three", "X", "tab\tbed", "line\nend", "50%", "a|b", "é", " ", "\x1f"] + [f"w{k}" for k in range(80)]
    texts = [" ".join(rnd.choice(words[:rnd.choice([5, 30, 91])]) for _ in range(rnd.randint(0, 120))) for _ in range(60)] + [None, "", " \n"]
    rows = [(k, rnd.choice(texts), rnd.choice(["web", "books", None, ""])) for k in range(200)]
    labels = {k: (rnd.choice([0, 1, None]), rnd.choice([0, 1])) for k in range(0, 200, 2)}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, failed int").repartition(3)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id bigint, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.audited(docs, marks).collect()}
    assert found == applied(rows, labels)


def test_rows_with_one_id_and_text_are_copies_and_no_rows_give_none(spark):
    text = " ".join(f"w{k}" for k in range(60))
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, text, "a")], "doc_id bigint, text string, source string")
    rows = filter_audit.audited(docs, labels).where("filter_order = 'ABCDE' and step = 5").collect()
    assert [(r.kept, r.removed, r.unique_fails) for r in rows] == [(1, 2, 2)]
    assert filter_audit.audited(docs.where("false"), labels).count() == 0
