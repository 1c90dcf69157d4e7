"""Column profiles of landed and replica tables, exact and approximate.

Exact distinct counts unpivot every column into (position, value) and count distinct pairs
with a two-level grouped aggregation, so a hot value is combined map-side and no column's
values meet in one task.  The approximate variants are single-pass sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.DecimalType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def _unpivot_text(df: DataFrame) -> DataFrame:
    """(POSITION, VALUE as text) for every non-NULL cell."""
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("p"), F.col(f"`{c}`").cast("string").alias("v")) for i, c in enumerate(df.columns)
    ])
    cells = df.select(F.explode(pairs).alias("c")).select(F.col("c.p").alias("POSITION"), F.col("c.v").alias("VALUE"))
    return cells.where(F.col("VALUE").isNotNull())


def _null_counts(df: DataFrame) -> DataFrame:
    counts = df.agg(
        F.count(F.lit(1)).alias("ROW_COUNT"),
        *[F.count_if(F.col(f"`{c}`").isNull() | F.isnan(F.col(f"`{c}`")) if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))
                     else F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    stack = f"stack({len(df.columns)}, " + ", ".join(f"{i + 1}, n{i}" for i in range(len(df.columns))) + ") as (POSITION, NULL_COUNT)"
    return counts.select("ROW_COUNT", F.expr(stack))


def _columns(df: DataFrame):
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "POSITION int, COLUMN_NAME string, DATA_TYPE string")


def profile(df: DataFrame) -> DataFrame:
    """Per column: type, NULL count and percentage, exact distinct count, row and column counts.

    Every cell (NULLs included) is unpivoted to (position, value) and counted per distinct pair
    with map-side combining; one more small aggregation per position then gives the NULL
    count (the NULL value's count), the distinct count (non-NULL values) and the row count.
    """
    floats = {c for c in df.columns if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))}
    pairs = F.array(*[
        F.struct(
            F.lit(i + 1).alias("p"),
            (F.when(F.isnan(F.col(f"`{c}`")), F.lit(None)).otherwise(F.col(f"`{c}`")) if c in floats
             else F.col(f"`{c}`")).cast("string").alias("v"),
        )
        for i, c in enumerate(df.columns)
    ])
    cells = df.select(F.explode(pairs).alias("c")).select(F.col("c.p").alias("POSITION"), F.col("c.v").alias("VALUE"))
    per_value = cells.groupBy("POSITION", "VALUE").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("POSITION").agg(
        F.sum("_n").alias("ROW_COUNT"),
        F.coalesce(F.sum(F.when(F.col("VALUE").isNull(), F.col("_n"))), F.lit(0)).alias("NULL_COUNT"),
        F.count("VALUE").alias("DISTINCT_COUNT"),
    )
    out = _columns(df).join(F.broadcast(per_column), "POSITION", "left")
    rows = F.coalesce(F.col("ROW_COUNT"), F.lit(0))
    nulls = F.coalesce(F.col("NULL_COUNT"), F.lit(0))
    pct = F.when(rows > 0, F.bround(F.lit(100.0) * nulls / rows, 2))
    return out.select(
        "POSITION", "COLUMN_NAME", "DATA_TYPE", nulls.alias("NULL_COUNT"), pct.alias("NULL_PCT"),
        F.coalesce("DISTINCT_COUNT", F.lit(0)).alias("DISTINCT_COUNT"), rows.alias("ROW_COUNT"),
        F.lit(len(df.columns)).alias("COLUMN_COUNT"),
    )


def approx_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact NULL and row counts with HyperLogLog distinct estimates per column.

    Cells are unpivoted to (position, value) so that one sketch per column is built by a
    grouped, partially aggregated pass instead of one very wide aggregation buffer.
    """
    sketches = _unpivot_text(df).groupBy("POSITION").agg(
        F.approx_count_distinct("VALUE", rsd).alias("DISTINCT_APPROX")
    )
    nulls = _null_counts(df)
    out = _columns(df).join(nulls, "POSITION").join(sketches, "POSITION", "left")
    return out.select(
        F.col("POSITION").cast("int"), "COLUMN_NAME", "NULL_COUNT", "ROW_COUNT",
        F.coalesce("DISTINCT_APPROX", F.lit(0)).alias("DISTINCT_APPROX"),
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def _unpivot_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(f"`{c}`").cast("double").alias("v")) for c in columns])
    return df.select(F.explode(pairs).alias("c")).select(F.col("c.k").alias("COLUMN_NAME"), F.col("c.v").alias("VALUE"))


def exact_quantiles(cells: DataFrame, probs: list[float], accuracy: int = 100_000) -> DataFrame:
    """Exact interpolated quantiles (value at position p*(N-1) of the sorted values) per column.

    ``cells`` holds (COLUMN_NAME, VALUE double).  A quantile sketch first brackets each target
    position by a narrow value band [L, U]; one pass then counts the values below L and groups
    the values inside the band, and a window over that small band finds the exact neighbours.
    No task ever holds a column's values: the band holds about 6 * N / accuracy of them.  A
    band that misses its target (never expected) falls back to the exact aggregate.
    """
    spark = cells.sparkSession
    eps = 3.0 / accuracy
    bound_probs = sorted({min(1.0, max(0.0, round(x, 12))) for p in probs for x in (p - eps, p + eps)})
    sketch = cells.where(F.col("VALUE").isNotNull()).groupBy("COLUMN_NAME").agg(
        F.count(F.lit(1)).alias("N"), F.percentile_approx("VALUE", bound_probs, accuracy).alias("_b")
    ).collect()
    bands = []
    for r in sketch:
        if r.N == 0 or r._b is None:
            continue
        bound = dict(zip(bound_probs, r._b))
        for qi, p in enumerate(probs):
            pos = p * (r.N - 1)
            lo_idx, hi_idx = int(pos // 1), int(-(-pos // 1))
            lo_b = bound[min(1.0, max(0.0, round(p - eps, 12)))]
            hi_b = bound[min(1.0, max(0.0, round(p + eps, 12)))]
            bands.append((r.COLUMN_NAME, qi, float(lo_b), float(hi_b), lo_idx, hi_idx, float(pos - lo_idx)))
    schema = "COLUMN_NAME string, QI int, L double, U double, LO bigint, HI bigint, FRAC double"
    if not bands:
        return spark.createDataFrame([], "COLUMN_NAME string, `0` double, `1` double, `2` double")
    band = F.broadcast(spark.createDataFrame(bands, schema))
    j = cells.where(F.col("VALUE").isNotNull()).join(band, "COLUMN_NAME")
    below = j.groupBy("COLUMN_NAME", "QI").agg(F.count_if(F.col("VALUE") < F.col("L")).alias("_below"))
    inside = j.where((F.col("VALUE") >= F.col("L")) & (F.col("VALUE") <= F.col("U"))) \
        .groupBy("COLUMN_NAME", "QI", "VALUE").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("COLUMN_NAME", "QI").orderBy("VALUE").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.join(below, ["COLUMN_NAME", "QI"]).join(band, ["COLUMN_NAME", "QI"]) \
        .withColumn("_cum", F.col("_below") + F.sum("_n").over(w))
    picks = ranked.groupBy("COLUMN_NAME", "QI").agg(
        F.min(F.when(F.col("_cum") > F.col("LO"), F.col("VALUE"))).alias("_lo"),
        F.min(F.when(F.col("_cum") > F.col("HI"), F.col("VALUE"))).alias("_hi"),
        F.first("FRAC").alias("FRAC"), F.first("_below").alias("_below"), F.first("LO").alias("LO"),
    )
    ok = F.col("_lo").isNotNull() & F.col("_hi").isNotNull() & (F.col("_below") <= F.col("LO"))
    q = F.when(ok, F.col("_lo") + F.col("FRAC") * (F.col("_hi") - F.col("_lo")))
    result = picks.select("COLUMN_NAME", "QI", q.alias("Q"))
    missed = result.where(F.col("Q").isNull()).select("COLUMN_NAME", "QI").collect()
    if missed:
        exact = cells.groupBy("COLUMN_NAME").agg(F.percentile("VALUE", probs).alias("_q"))
        fix = spark.createDataFrame([(m.COLUMN_NAME, m.QI) for m in missed], "COLUMN_NAME string, QI int")
        fixed = fix.join(exact, "COLUMN_NAME").select("COLUMN_NAME", "QI", F.col("_q")[F.col("QI")].alias("Q"))
        result = result.where(F.col("Q").isNotNull()).unionByName(fixed)
    return result.groupBy("COLUMN_NAME").pivot("QI", list(range(len(probs)))).agg(F.first("Q"))


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles (position p*(N-1)), max per column."""
    columns = columns or numeric_columns(df)
    cells = _unpivot_numeric(df, columns)
    stats = cells.groupBy("COLUMN_NAME").agg(
        F.count("VALUE").alias("N"), F.avg("VALUE").alias("MEAN"), F.stddev_samp("VALUE").alias("STD"),
        F.min("VALUE").alias("MIN"), F.max("VALUE").alias("MAX"),
    )
    quart = exact_quantiles(cells, [0.25, 0.5, 0.75])
    out = stats.join(quart, "COLUMN_NAME", "left")
    return out.select(
        "COLUMN_NAME", "N", "MEAN", F.when(F.col("N") >= 2, F.col("STD")).alias("STD"), "MIN",
        F.col("`0`").alias("Q25"), F.col("`1`").alias("Q50"), F.col("`2`").alias("Q75"), "MAX",
    )


def approx_quartiles(df: DataFrame, columns: list[str] | None = None, accuracy: int = 100_000) -> DataFrame:
    """Quartiles from a quantile sketch (rank error at most N / accuracy); MIN and MAX exact."""
    columns = columns or numeric_columns(df)
    cells = _unpivot_numeric(df, columns)
    stats = cells.groupBy("COLUMN_NAME").agg(
        F.count("VALUE").alias("N"), F.min("VALUE").alias("MIN"),
        F.percentile_approx("VALUE", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("VALUE").alias("MAX"),
    )
    return stats.select(
        "COLUMN_NAME", "N", "MIN", F.col("_q")[0].alias("Q25"), F.col("_q")[1].alias("Q50"),
        F.col("_q")[2].alias("Q75"), "MAX",
    )
