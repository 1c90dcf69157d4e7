"""Secret scans over a trigram index.

Each rule is a regular expression.  From it follows a Boolean query of trigrams: alternatives,
each a set of trigrams that every match of that alternative contains.  The index keeps, for the
trigrams that some rule names, the documents that contain them.  Postings are intersected per
document, and only the documents left for a rule are searched with its expression.  A rule
without a mandatory trigram searches every document.  All work is Spark expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedway.llm.text import written

#: The kinds of secrets, in the order in which spans at one place are listed: expression, and the
#: least length of a match (or of a group of it).
RULES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    "web_token": (r"eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", 0, 40),
    "host_token": (r"(?:ghp|gho|ghs|glpat|xoxb|xoxp)[_-][A-Za-z0-9-]+", 0, 20),
}
BASE = ("assign", "access", "hex")
MAX_ALTERNATIVES = 64


def _strings(items) -> list[list[str]]:
    """Alternatives of a parsed expression, each a list of literal runs that its matches contain in order.

    A run that goes on to its neighbour has no None between; None marks any other text.
    """
    ways: list[list[str | None]] = [[]]
    for kind, value in items:
        if kind is op.LITERAL:
            found = [[chr(value).lower()]]
        elif kind is op.SUBPATTERN:
            found = _strings(value[3])
        elif kind is op.BRANCH:
            found = [w for branch in value[1] for w in _strings(branch)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            found = [[], *_strings(value[2])]
        elif kind is op.MAX_REPEAT and value[0] > 0:
            found = [[*w, None] if value[1] > 1 else w for w in _strings(value[2])]
        elif kind is op.AT:
            continue
        else:
            found = [[None]]
        if len(ways) * len(found) > MAX_ALTERNATIVES:
            found = [[None]]
        ways = [[*a, *b] for a, b in product(ways, found)]
    return ways


def trigram_query(expression: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which each text with a match holds in full; empty if none is mandatory."""
    sets = set()
    for way in _strings(_parser.parse(expression)):
        runs = "".join("\0" if x is None else x for x in way).split("\0")
        sets.add(frozenset(r[k:k + 3] for r in runs for k in range(len(r) - 2)))
    return [] if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def trigram_index(docs: DataFrame, doc_id: str, text: str, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc): the documents whose text holds each of the given trigrams, in either case."""
    lowered = docs.select(F.col(doc_id).alias("doc"), F.lower(F.col(text)).alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(doc, rules): the rules whose query each document's trigrams fulfil."""
    names = sorted({t for q in queries.values() for s in q for t in s})
    bit = {t: 1 << k for k, t in enumerate(names)}
    of = F.element_at(F.create_map(*[F.lit(x) for t in names for x in (t, bit[t])]), F.col("trigram"))
    held = postings.groupBy("doc").agg(F.bit_or(of).alias("held"))
    ways = {rule: [sum(bit[t] for t in s) for s in q] for rule, q in queries.items()}
    fulfilled = F.array_compact(F.array(*[
        F.when(reduce(Column.__or__, [F.col("held").bitwiseAND(F.lit(w)) == F.lit(w) for w in masks]), F.lit(rule))
        for rule, masks in ways.items()]))
    return held.select("doc", fulfilled.alias("rules")).where(F.size("rules") > 0)


def _spans(text: Column, kind: str, order: int) -> Column:
    """Matches of one rule as structs (start, order, kind, end) in code points, end exclusive."""
    expression, group, least = RULES[kind]
    pattern = F.lit(expression)
    sizes = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(group)),
                       lambda m, g: F.struct(F.char_length(m).alias("size"), F.char_length(g).alias("counted")))
    gaps = F.transform(F.split(text, expression, -1), lambda x: F.char_length(x))
    empty = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    placed = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), sizes.alias("match")),
        F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda state, x: F.struct(
            (state["at"] + x["gap"] + F.coalesce(x["match"]["size"], F.lit(0))).alias("at"),
            F.when(x["match"]["counted"] >= least, F.concat(state["found"], F.array(F.struct(
                (state["at"] + x["gap"]).alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                (state["at"] + x["gap"] + x["match"]["size"]).alias("end"))))).otherwise(state["found"]).alias("found")))
    return placed["found"]


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``secrets``: the matches of all rules, by start and then in the order of the rules.

    NULL and empty texts have none.  Documents without an id are searched with every rule, and
    those that share an id with the rules that any of them may match.
    """
    queries = {kind: trigram_query(rule[0]) for kind, rule in RULES.items()}
    indexed = {kind: q for kind, q in queries.items() if q}
    names = sorted({t for q in indexed.values() for s in q for t in s})
    found = written(candidates(trigram_index(docs.where(F.col(doc_id).isNotNull()), doc_id, text, names), indexed), "secret-candidates")
    found = found.select(F.col("doc").alias("_indexed_doc"), F.col("rules").alias("_indexed_rules"))
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    spans = []
    for order, (kind, rule) in enumerate(RULES.items()):
        searched = F.col(doc_id).isNull() | F.array_contains("_indexed_rules", kind) if queries[kind] else F.lit(True)
        least = rule[0][:-1] + "{%d,}" % rule[2] if kind == "hex" else rule[0]
        spans.append(F.when(searched & body.rlike(least), _spans(body, kind, order)).otherwise(none))
    return (docs.join(found, F.col(doc_id) == F.col("_indexed_doc"), "left")
            .withColumn("secrets", F.array_sort(F.concat(*spans)))
            .drop("_indexed_doc", "_indexed_rules"))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each stretch of overlapping matches replaced."""
    state = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when((x["start"] >= s["at"]) & ((x["start"] > s["at"]) | (s["at"] == 0)),
                   F.concat(s["done"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mask))).otherwise(s["done"]).alias("done")))
    return F.concat(state["done"], F.substring(text, state["at"] + 1, F.char_length(text)))
