"""URL filters: listed sites first, then association rules mined from labelled pages.

Frequent combinations of URL tokens are mined with FP-growth.  A combination that goes with bad
labels often enough becomes a blocking rule, unless a part of it blocks as surely.  Rules are
matched by an inverted index: each is filed under its rarest token, and a URL is compared only
with the rules filed under its own tokens.  All work is Spark expressions.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedway.llm.text import written

#: Listed sites: host with its subdomains, then a path's beginning.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BAD = "\0bad"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def site_rule(host: Column, path: Column) -> Column:
    """The longest listed rule that fits, or NULL."""
    found = []
    for rule in sorted(SITE_RULES, key=len, reverse=True):
        site, _, start = rule.partition("/")
        found.append(F.when(((host == site) | host.endswith("." + site)) & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*found)


def tokens(url: Column) -> Column:
    """The distinct runs of letters and digits in a URL."""
    return F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(url, F.lit(""))), r"[^\p{L}\p{N}]+")), "")


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (tokens, confidence, filed_under) from URLs with labels (url, bad)."""
    baskets = labelled.select(F.concat(tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items"))
    frequent = labelled.select(F.explode(tokens(F.col("url"))).alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = written(model.associationRules.where(F.col("consequent")[0] == BAD).select(
        F.array_sort("antecedent").alias("tokens"), "confidence"), "url-rules")
    rules = rules.withColumn("rule", F.xxhash64("tokens"))
    part = F.explode(F.col("tokens"))
    shorter = (rules.select("rule", "tokens", "confidence", part.alias("item")).alias("a")
               .join(rules.select(F.col("tokens").alias("less"), F.col("confidence").alias("sure"), F.col("tokens")[0].alias("item")).alias("b"), "item")
               .where((F.size("less") < F.size("tokens")) & (F.col("sure") >= F.col("confidence")) & (F.size(F.array_except("less", "tokens")) == 0))
               .select("rule").distinct())
    rarest = (rules.select("rule", part.alias("item")).join(frequent, "item").groupBy("rule")
              .agg(F.min(F.struct("n", "item"))["item"].alias("filed_under")))
    return rules.join(shorter, "rule", "left_anti").join(rarest, "rule").select("tokens", "confidence", "filed_under")


def blocked_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """(url, confidence): distinct URLs that a rule fits, with the surest rule's confidence."""
    urls = pages.select(F.col(url).alias("url")).where(F.col(url).isNotNull()).distinct()
    listed = urls.select("url", tokens(F.col("url")).alias("own")).select("url", "own", F.explode("own").alias("filed_under"))
    return (listed.join(rules, "filed_under").where(F.size(F.array_except("tokens", "own")) == 0)
            .groupBy("url").agg(F.max("confidence").alias("confidence")))


def judge(pages: DataFrame, labelled: DataFrame, url: str = "url") -> DataFrame:
    """Add ``verdict``: a struct (host, path, rule, verdict, confidence) for each page.

    URLs that are NULL or have no scheme have an empty host and path and are allowed.
    """
    rules = written(mine(labelled), "url-filter")
    blocked = written(blocked_urls(pages, rules, url), "url-blocked").select(F.col("url").alias("_url"), F.col("confidence").alias("_confidence"))
    h, p = host(F.col(url)), path(F.col(url))
    rule = site_rule(h, p)
    listed = F.create_map(*[F.lit(x) for item in SITE_RULES.items() for x in item])
    verdict = F.coalesce(F.element_at(listed, rule), F.when(F.col("_confidence").isNotNull(), F.lit("block")).otherwise(F.lit("allow")))
    return (pages.join(blocked, F.col(url) == F.col("_url"), "left")
            .withColumn("verdict", F.struct(h.alias("host"), p.alias("path"), rule.alias("rule"), verdict.alias("verdict"), F.col("_confidence").alias("confidence")))
            .drop("_url", "_confidence"))
