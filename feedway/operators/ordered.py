"""Ordered sequences within groups that may be very large (a hot business key).

A window partitioned by key puts each key in one task, so a key holding a third of all rows
would hold a third of the work.  Instead the rows are range-partitioned on (key, order): a
hot key's rows spread over many partitions.  Each partition numbers its slice of a key
locally; a small per-(partition, key) summary then gives every slice its offset — the count
and running maximum of the key's earlier slices and the first row of the next slice.  The
summary has at most one row per partition for any key, whatever the key's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedway.session import checkpoint_root


def sequence_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    running_max: dict[str, str] | None = None,
    following: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Adds per key, in ``order`` (a column with a total order inside each key):

    * ``_SEQ``: 1, 2, ... ;
    * for each ``out: col`` of ``running_max``, the maximum of ``col`` over the key's earlier rows;
    * for each ``out: col`` of ``following``, the value of ``col`` on the key's next row.
    """
    running_max = running_max or {}
    following = following or {}
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kcols = [F.col(f"`{k}`") for k in keys]
    checkpoint_root(spark)
    # The partition of a row must be the same in both uses below, so the range-partitioned
    # rows are checkpointed once (reliable storage, lineage cut) rather than recomputed.
    ranged = df.repartitionByRange(n, *kcols, F.col(order)).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)

    w = Window.partitionBy("_pid", *kcols).orderBy(order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*",
        F.row_number().over(w).alias("_lseq"),
        *[F.max(c).over(before).alias(f"_lmax_{o}") for o, c in running_max.items()],
        *[F.lead(c).over(w).alias(f"_lnext_{o}") for o, c in following.items()],
    )

    slices = ranged.groupBy("_pid", *kcols).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(c).alias(f"_smax_{o}") for o, c in running_max.items()],
        *[F.min_by(c, F.col(order)).alias(f"_sfirst_{o}") for o, c in following.items()],
    )
    sw = Window.partitionBy(*kcols).orderBy("_pid")
    earlier = sw.rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_pid", *kcols,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        *[F.max(f"_smax_{o}").over(earlier).alias(f"_omax_{o}") for o in running_max],
        *[F.lead(f"_sfirst_{o}").over(sw).alias(f"_onext_{o}") for o in following],
    )
    offsets = offsets.select(*[F.col(f"`{c}`").alias(f"_o_{c}") if c in keys or c == "_pid" else F.col(c)
                               for c in offsets.columns])
    cond = (local["_pid"] == offsets["_o__pid"]) & reduce(
        lambda a, b: a & b, [local[f"`{k}`"].eqNullSafe(offsets[f"`_o_{k}`"]) for k in keys]
    )
    j = local.join(offsets, cond, "inner")
    out = [local[f"`{c}`"] for c in df.columns]
    out.append((F.col("_lseq") + F.col("_offset")).cast("int").alias("_SEQ"))
    out += [F.greatest(F.col(f"_lmax_{o}"), F.col(f"_omax_{o}")).alias(o) for o in running_max]
    out += [F.coalesce(F.col(f"_lnext_{o}"), F.col(f"_onext_{o}")).alias(o) for o in following]
    return j.select(*out)
