"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedway.llm.text import written


def components(links: DataFrame) -> DataFrame:
    """(doc, component) for each document in the links (a, b); a component is named by its smallest document.

    Each round points every neighbour of a document to the smallest one near it, first the
    larger neighbours and then the smaller ones, until every document points to its component.
    Chains shorten by a factor in each round, so few rounds are needed.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, before = written(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("doc"), F.col("low").alias("component")).unionAll(
                edges.select(F.col("low").alias("doc"), F.col("low").alias("component"))).distinct()
        before = state
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("u")).agg(F.min("low").alias("near")).select("u", F.least("u", "near").alias("root"))
        large = both.where("low > high").join(least, F.col("high") == F.col("u")).select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        root = large.groupBy(F.col("high").alias("u")).agg(F.min("low").alias("root"))
        small = large.join(root, F.col("high") == F.col("u")).select(
            F.explode(F.array(F.struct("high", "root"), F.struct(F.col("low").alias("high"), "root"))).alias("e"))
        edges = written(small.select(F.col("e.high"), F.col("e.root").alias("low")).where("high <> low").distinct(), "links")
