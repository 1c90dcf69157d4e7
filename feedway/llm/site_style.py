"""Main text of web pages, by their markup and by site style trees.

Elements that name their role come first: where a page has an article, only that counts, and
menus, headers, footers, sidebars, notices, adverts, forms and comments never do.  The pages of
a host are merged into a style tree: per branch, the entropy of its presentations (the elements
inside it) and of its contents over the host's pages says how important it is.  Branches that
most pages repeat alike are removed from each page, inside articles too.  Pages with the same
text count once, as a copied article is no template.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedway.llm.text import written
from feedway.session import ensure_importable

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|select|svg|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-z][a-z0-9]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNNESTED = set("p li dt dd tr td th option thead tbody tfoot".split())
NOISE_ELEMENTS = set("head nav header footer aside form button menu dialog iframe object".split())
CONTENT_ELEMENTS = {"article", "main"}
NOISE_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments respond cookie cookies consent "
                  "footer header masthead menu nav navbar navigation newsletter notice notices popup promo related "
                  "share sharing sidebar social sponsor sponsored subscribe widget complementary contentinfo".split())
MIN_PAGES = 5
COMMON_SHARE = 0.2
LEAST_IMPORTANCE = 0.3

BLOCKS = "array<struct<branch:bigint,article:boolean,text:string>>"
STYLES = "struct<page:bigint,branches:array<struct<branch:bigint,style:bigint,content:bigint>>>"


def _is_noise(name: str, attributes: str) -> bool:
    if name in NOISE_ELEMENTS:
        return True
    words = (w for m in NAMED.finditer(attributes) for w in re.split(r"[\s_-]+", "".join(x or "" for x in m.groups()).lower()))
    return "=" in attributes and name not in ("html", "body") and not NOISE_NAMES.isdisjoint(words)


def blocks(html: str) -> list[tuple[str, bool, str, str]]:
    """Text blocks in page order as (branch, whether in an article, presentation, text)."""
    found: list[tuple[str, bool, str, str]] = []
    open_: list[tuple[str, int, str]] = []  # name, 0 other, 1 content or -1 noise, and label
    text: list[str] = []
    styles: list[str] = []

    def flush() -> None:
        block = " ".join(unescape("".join(text)).split())
        if block:
            found.append(("/".join(x[2] for x in open_), any(x[1] > 0 for x in open_), ".".join(styles), block))
        text.clear()
        styles.clear()

    at, noisy = 0, 0
    for m in TOKEN.finditer(html):
        if not noisy:
            text.append(html[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if not noisy:
                styles.append(name)
            continue
        if name == "br":
            text.append(" ")
            continue
        if not noisy:
            flush()
        if name in VOID:
            continue
        if m[2]:
            if any(x[0] == name for x in open_):
                while open_:
                    last = open_.pop()
                    noisy -= last[1] < 0
                    if last[0] == name:
                        break
        elif name == "body":
            open_, noisy = [("body", 0, "body")], 0
        elif not m[4].endswith("/"):
            if name in UNNESTED and open_ and open_[-1][0] == name:
                noisy -= open_.pop()[1] < 0
            role = -1 if _is_noise(name, m[4]) else int(name in CONTENT_ELEMENTS)
            label = name + "".join("." + "".join(x or "" for x in n.groups()) for n in NAMED.finditer(m[4]))
            open_.append((name, role, label))
            noisy += role < 0
    if not noisy:
        text.append(html[at:])
        flush()
    return found


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def page_blocks(html: Column) -> Column:
    """The blocks of a page's articles, or all where it has none."""
    def parse(pages: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("branch", pa.int64()), ("article", pa.bool_()), ("text", pa.string())]))
        rows = []
        for page in pages.to_pylist():
            found = blocks(page or "")
            chosen = [b for b in found if b[1]] or found
            rows.append([{"branch": _digest(branch), "article": article, "text": text} for branch, article, _, text in chosen])
        return pa.array(rows, kind)

    return F.arrow_udf(parse, BLOCKS)(html)


def page_styles(html: Column) -> Column:
    """Digests of a page's text and of each branch, with all its presentations and contents on the page."""
    def parse(pages: pa.Array) -> pa.Array:
        branch = pa.struct([("branch", pa.int64()), ("style", pa.int64()), ("content", pa.int64())])
        rows = []
        for page in pages.to_pylist():
            found, of_branch = blocks(page or ""), {}
            for name, _, style, text in found:
                styles, texts = of_branch.setdefault(name, ([], []))
                styles.append(style)
                texts.append(text)
            rows.append({"page": _digest("\n".join(b[3] for b in found)), "branches": [
                {"branch": _digest(name), "style": _digest("\n".join(styles)), "content": _digest("\n".join(texts))}
                for name, (styles, texts) in of_branch.items()]})
        return pa.array(rows, pa.struct([("page", pa.int64()), ("branches", pa.list_(branch))]))

    return F.arrow_udf(parse, STYLES)(html)


def host_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, branches): branches of low importance, from different pages (host, branches).

    A branch counts only where at least a fifth of a host's pages have it, so a host's list is
    at most five times as long as a page has branches.
    """
    part = pages.select("host", F.explode("branches").alias("b"))
    counted = part.groupBy("host", "b.branch", "b.style", "b.content").agg(F.count("*").alias("n"))
    spread = lambda of: (counted.groupBy("host", "branch", of).agg(F.sum("n").alias("n")).groupBy("host", "branch")
                         .agg(F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("s"))
                         .select("host", "branch", "m", F.when(F.col("m") > 1, (F.log("m") - F.col("s") / F.col("m")) / F.log("m"))
                                 .otherwise(1.0).alias(f"{of}_importance")))
    sizes = pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    important = F.greatest("style_importance", "content_importance")
    return (spread("style").join(spread("content").drop("m"), ["host", "branch"]).join(sizes, "host")
            .where((F.col("m") >= MIN_PAGES) & (F.col("m") >= COMMON_SHARE * F.col("n_pages")) & (important < LEAST_IMPORTANCE))
            .groupBy("host").agg(F.collect_list("branch").alias("branches")))


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``main_text``: the blocks of each page's article in page order, two line ends between them.

    It is empty for pages that are NULL, empty or without an article's text.  An article of which
    the style tree would leave nothing stays whole.
    """
    ensure_importable(pages.sparkSession)
    styles = pages.select(host_of(F.col(url)).alias("host"), page_styles(F.col(html)).alias("s")).select("host", "s.*")
    styles = written(styles.dropDuplicates(["host", "page"]), "page-styles")
    noise = written(style_tree(styles), "site-style").select(F.col("host").alias("_host"), F.col("branches").alias("_noise"))
    kept = F.filter("_blocks", lambda b: ~F.coalesce(F.array_contains("_noise", b["branch"]), F.lit(False)))
    kept = F.when((F.size(kept) == 0) & F.exists("_blocks", lambda b: b["article"]), F.col("_blocks")).otherwise(kept)
    return (pages.withColumn("_blocks", page_blocks(F.col(html)))
            .join(noise, host_of(F.col(url)) == F.col("_host"), "left")
            .withColumn("main_text", F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n"))
            .drop("_blocks", "_host", "_noise"))
