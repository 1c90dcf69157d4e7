"""Change-feed operators: the latest change per business key, and merging it into a replica.

Ranking rule for the changes of one key (highest wins):
  1. the run id ``AUDIT_ID`` (a number, so run 10 outranks run 9);
  2. each order-by column read as a number, NULL ranking above every number;
  3. remaining ties: the landed row greatest by its columns in table order, compared as
     text with NULL lowest, so that retries and reruns always pick the same row.

The winner is found with a grouped ``max_by`` over a rank struct instead of a window, so
the aggregation is partial: each map task reduces its share of a hot key to one row before
the shuffle, and a key holding a third of the feed costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedway.functions.casts import cast_decimal, cast_for_spark_type, cast_string
from feedway.tables import stored

AUDIT_ID = "AUDIT_ID"
DEFAULT_COUNTER = "ODQ_ENTITYCNTR"
DEFAULT_MODE = "ODQ_CHANGEMODE"
DEFAULT_DELETE = "D"
METADATA_FIELD = "__metadata"


def q(name: str) -> Column:
    """A column by its exact name; names keep the source's case and spaces."""
    return F.col(f"`{name}`")


def without_metadata(df: DataFrame) -> DataFrame:
    """Drop every column named __metadata in any letter case; other columns keep their order."""
    return df.select(*[q(c) for c in df.columns if c.lower() != METADATA_FIELD])


def _order_columns(df: DataFrame, order_by: str | Sequence[str] | None) -> list[str]:
    if order_by is None:
        names = [DEFAULT_COUNTER] if DEFAULT_COUNTER in df.columns else []
    elif isinstance(order_by, str):
        names = [order_by]
    else:
        names = list(order_by)
    out = []
    for n in names:
        n = n.strip()
        if n.upper().endswith(" DESC"):
            n = n[: -len(" DESC")].strip()
        out.append(n)
    return out


def change_rank(df: DataFrame, order_by: str | Sequence[str] | None = None) -> Column:
    """Struct whose ordering is the ranking rule; the greatest struct is the latest change."""
    if AUDIT_ID not in df.columns:
        raise ValueError("a change feed needs an AUDIT_ID column to rank its changes")
    parts = [q(AUDIT_ID).cast("bigint").alias("_run")]
    for i, name in enumerate(_order_columns(df, order_by)):
        num = cast_decimal(q(name))
        parts.append(num.isNull().alias(f"_null{i}"))
        parts.append(num.alias(f"_num{i}"))
    parts += [cast_string(q(c), df.schema[c].dataType).alias(f"_t{i}") for i, c in enumerate(df.columns)]
    return F.struct(*parts)


def latest_per_key(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: str | Sequence[str] | None = None,
    count_column: str | None = "CHANGES",
) -> DataFrame:
    """One row per key (NULL parts group together): its latest change, as landed.

    The aggregate is a single ``max`` over one struct: the ordering fields first (run,
    counters with a NULL flag), then every landed column as text (the tie-break, and for text
    columns the value itself), then the original value of each non-text column.  Each row is
    carried once, and the counters are parsed once, before the aggregation.  The __metadata
    envelope takes part in the tie-break but is not returned.
    ``count_column`` (if given) counts the key's changes, repeats included.
    """
    if AUDIT_ID not in changes.columns:
        raise ValueError("a change feed needs an AUDIT_ID column to rank its changes")
    landed = changes.columns
    payload = [c for c in landed if c.lower() != METADATA_FIELD]
    order_cols = _order_columns(changes, order_by)
    pre = changes.select(
        *[q(c) for c in landed], *[cast_decimal(q(n)).alias(f"_num{i}") for i, n in enumerate(order_cols)]
    )
    fields = [q(AUDIT_ID).cast("bigint").alias("_run")]
    for i in range(len(order_cols)):
        fields += [F.col(f"_num{i}").isNull().alias(f"_null{i}"), F.col(f"_num{i}").alias(f"_num{i}")]
    is_text = {c: isinstance(changes.schema[c].dataType, T.StringType) for c in landed}
    fields += [(q(c) if is_text[c] else cast_string(q(c), changes.schema[c].dataType)).alias(f"_t{i}")
               for i, c in enumerate(landed)]
    fields += [q(c).alias(f"_v{i}") for i, c in enumerate(landed) if not is_text[c] and c in payload]
    aggs = [F.max(F.struct(*fields)).alias("_latest")]
    if count_column:
        aggs.append(F.count(F.lit(1)).alias(count_column))
    latest = pre.groupBy(*[q(k) for k in keys]).agg(*aggs)
    out = [
        F.col("_latest").getField(f"_t{i}" if is_text[c] else f"_v{i}").alias(c)
        for i, c in enumerate(landed) if c in payload
    ]
    if count_column:
        out.append(F.col(count_column))
    return latest.select(*out)


def typed_like(df: DataFrame, schema: T.StructType, carry: Sequence[str] = ()) -> DataFrame:
    """Read landed text columns as the types of ``schema`` with the lenient casts.

    Columns of ``schema`` missing from ``df`` are NULL; ``carry`` columns are passed through.
    """
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = df.schema[field.name].dataType
        if isinstance(src, T.StringType) and not isinstance(field.dataType, T.StringType):
            cols.append(cast_for_spark_type(q(field.name), field.dataType.simpleString()).alias(field.name))
        else:
            cols.append(q(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols, *[q(c) for c in carry])


def _no_null_key(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & q(k).isNotNull()
    return cond


def delete_flag(df: DataFrame, mode_column: str | None, delete_value: str) -> Column:
    """True where the change mode is exactly the delete value; NULL or absent modes upsert."""
    if mode_column and mode_column in df.columns:
        return F.coalesce(q(mode_column) == F.lit(delete_value), F.lit(False))
    return F.lit(False)


def _staged_merge(
    replica: DataFrame,
    latest: DataFrame,
    keys: Sequence[str],
    mode_column: str | None,
    delete_value: str,
    guard_stale: bool,
) -> DataFrame:
    """Replica rows and changes stacked, each row carrying its key's change and outcome.

    Columns added: ``_side`` (1 replica, 2 change), ``_gside`` (0 for a complete key),
    ``_change`` (the key's change as a struct ``_c0 ..`` plus ``_delete``), ``_held`` (replica
    rows of the key) and ``_applies`` (the change is applied to the key).
    """
    cols = replica.columns
    if "_delete" not in latest.columns:
        latest = latest.withColumn("_delete", delete_flag(latest, mode_column, delete_value))
    complete = _no_null_key(keys)
    stacked = replica.select(
        *[q(c) for c in cols], F.lit(None).cast("boolean").alias("_delete"), F.lit(1).alias("_side")
    ).unionByName(latest.select(*[q(c) for c in cols], "_delete", F.lit(2).alias("_side")))
    stacked = stacked.select(
        "*",
        F.when(complete, F.lit(0)).otherwise(F.col("_side")).alias("_gside"),
        F.when(complete, F.lit(0).cast("bigint"))
        .otherwise(F.xxhash64(*[q(c) for c in cols]))
        .alias("_ghash"),
    )
    group = Window.partitionBy(*[q(k) for k in keys], "_gside", "_ghash")
    is_change = F.col("_side") == 2
    change = F.max(
        F.when(is_change, F.struct(*[q(c).alias(f"_c{i}") for i, c in enumerate(cols)], "_delete"))
    ).over(group)
    held = F.sum((~is_change).cast("int")).over(group)
    applies = change.isNotNull()
    if guard_stale:
        newest = F.max(F.when(~is_change, q(AUDIT_ID))).over(group)
        applies = applies & (newest.isNull() | (change.getField(f"_c{cols.index(AUDIT_ID)}") >= newest))
    return stacked.select(
        "*",
        change.alias("_change"),
        held.alias("_held"),
        F.coalesce(applies, F.lit(False)).alias("_applies"),
    )


def merge_latest(
    replica: DataFrame,
    latest: DataFrame,
    keys: Sequence[str],
    mode_column: str | None = DEFAULT_MODE,
    delete_value: str = DEFAULT_DELETE,
    guard_stale: bool = False,
) -> DataFrame:
    """Apply one latest change per key to a replica (both typed alike).

    Matched and delete: the key's rows go.  Matched otherwise: each of the key's rows is
    replaced by the change.  Unmatched and not a delete: the change is inserted.  Keys with a
    NULL part never match (plain equality), so their replica rows stay and their changes are
    inserted.  With ``guard_stale`` a change older than the newest replica row of its key is
    ignored.  ``latest`` may carry a boolean ``_delete`` column instead of the mode column, and
    ``_reset`` where the key was deleted before the change: its rows go and one is inserted.

    The changes are written once, so their size is known.  Where they are few they are
    broadcast and the replica is neither shuffled nor sorted; only their own keys are looked
    up in it a second time, to tell inserts from updates.
    """
    cols = replica.columns
    if "_delete" not in latest.columns:
        latest = latest.withColumn("_delete", delete_flag(latest, mode_column, delete_value))
    if "_reset" not in latest.columns:
        latest = latest.withColumn("_reset", F.lit(False))
    latest = stored(latest.select(*[q(c) for c in cols], "_delete", "_reset"), "latest-changes")
    same_key = reduce(Column.__and__, [q(k) == F.col(f"_k{i}") for i, k in enumerate(keys)])
    named = [q(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    if guard_stale:
        held = replica.select(*named, q(AUDIT_ID).alias("_run")).join(latest.select(*[q(k) for k in keys]), same_key, "left_semi")
        newest = held.groupBy(*[f"_k{i}" for i in range(len(keys))]).agg(F.max("_run").alias("_newest"))
        latest = latest.join(newest, same_key, "left").where(F.col("_newest").isNull() | (q(AUDIT_ID) >= F.col("_newest"))).select(
            *[q(c) for c in latest.columns])
    change = F.struct(*[q(c).alias(f"_c{i}") for i, c in enumerate(cols)], (F.col("_delete") | F.col("_reset")).alias("_gone"))
    joined = replica.join(latest.select(*named, change.alias("_change")), same_key, "left")
    kept = joined.where(F.col("_change").isNull() | ~F.col("_change._gone")).select(*[
        F.when(F.col("_change").isNull(), q(c)).otherwise(F.col("_change").getField(f"_c{i}")).alias(c) for i, c in enumerate(cols)])
    matched = replica.select(*named).join(latest.where(~F.col("_reset")).select(*[q(k) for k in keys]), same_key, "left_semi").distinct()
    inserted = latest.where(~F.col("_delete")).join(matched, same_key, "left_anti")
    return kept.unionByName(inserted.select(*[q(c) for c in cols]))


def merge_key_classes(
    replica: DataFrame,
    latest: DataFrame,
    keys: Sequence[str],
    mode_column: str | None = DEFAULT_MODE,
    delete_value: str = DEFAULT_DELETE,
    guard_stale: bool = False,
) -> DataFrame:
    """Per key without NULL parts: what :func:`merge_latest` does to it, without running it.

    Equal to :func:`key_classes` of the replica before and after the merge, but read off one
    keyed window over replica rows and changes: inserted (no replica rows, a change that is not a delete),
    deleted (an applied delete), unchanged (no applied change, or every replica row already
    equals the change) or updated.  The replica is read and shuffled once.
    """
    cols = replica.columns
    staged = _staged_merge(replica, latest, keys, mode_column, delete_value, guard_stale)
    staged = staged.where(F.col("_gside") == 0)
    is_change = F.col("_side") == 2
    same = F.lit(True)
    for i, c in enumerate(cols):
        same = same & q(c).eqNullSafe(F.col("_change").getField(f"_c{i}"))
    per_key = staged.groupBy(*[q(k) for k in keys], "_gside", "_ghash").agg(
        F.max("_held").alias("_held"),
        F.max("_applies").alias("_applies"),
        F.max(F.col("_change._delete")).alias("_delete"),
        F.min(F.when(~is_change, same)).alias("_same"),
    )
    change = (
        F.when(F.col("_held") == 0, F.when(F.col("_applies") & ~F.col("_delete"), F.lit("inserted")))
        .when(~F.col("_applies"), F.lit("unchanged"))
        .when(F.col("_delete"), F.lit("deleted"))
        .when(F.col("_same"), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return per_key.select(*[q(k) for k in keys], change.alias("CHANGE")).where(F.col("CHANGE").isNotNull())


def cdc_merge(
    replica: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: str | Sequence[str] | None = None,
    mode_column: str | None = DEFAULT_MODE,
    delete_value: str = DEFAULT_DELETE,
    guard_stale: bool = False,
) -> DataFrame:
    """The replica after merging the latest landed change per key (see :func:`merge_latest`)."""
    typed = typed_latest(replica, changes, keys, order_by, mode_column, delete_value)
    return merge_latest(replica, typed, keys, mode_column, delete_value, guard_stale)


def typed_latest(
    replica: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: str | Sequence[str] | None = None,
    mode_column: str | None = DEFAULT_MODE,
    delete_value: str = DEFAULT_DELETE,
) -> DataFrame:
    """The latest landed change per key, typed like the replica, with its ``_delete`` flag."""
    latest = latest_per_key(changes, keys, order_by, count_column=None)
    flagged = latest.withColumn("_delete", delete_flag(latest, mode_column, delete_value))
    return typed_like(flagged, replica.schema, carry=["_delete"])


def cdc_merge_classes(
    replica: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: str | Sequence[str] | None = None,
    mode_column: str | None = DEFAULT_MODE,
    delete_value: str = DEFAULT_DELETE,
    guard_stale: bool = False,
) -> DataFrame:
    """Per key, what :func:`cdc_merge` does to it (see :func:`merge_key_classes`)."""
    typed = typed_latest(replica, changes, keys, order_by, mode_column, delete_value)
    return merge_key_classes(replica, typed, keys, mode_column, delete_value, guard_stale)


def key_classes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key without NULL parts: inserted, deleted, unchanged or updated by a merge.

    Rows are compared as multisets of whole rows: both sides are counted per distinct row
    (a partial aggregation) and joined null-safely, so no key's rows are ever collected.
    """
    cols = before.columns
    has_key = _no_null_key(keys)
    b = before.where(has_key).groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("_nb"))
    a = after.where(has_key).groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("_na"))
    cond = None
    for c in cols:
        e = b[f"`{c}`"].eqNullSafe(a[f"`{c}`"])
        cond = e if cond is None else cond & e
    j = b.join(a, cond, "full_outer").select(
        *[F.coalesce(b[f"`{k}`"], a[f"`{k}`"]).alias(k) for k in keys], "_nb", "_na"
    )
    per_key = j.groupBy(*[q(k) for k in keys]).agg(
        F.max(F.col("_nb").isNotNull()).alias("_before"),
        F.max(F.col("_na").isNotNull()).alias("_after"),
        F.max(F.coalesce(F.col("_nb"), F.lit(0)) != F.coalesce(F.col("_na"), F.lit(0))).alias("_diff"),
    )
    change = (
        F.when(~F.col("_before"), "inserted")
        .when(~F.col("_after"), "deleted")
        .when(~F.col("_diff"), "unchanged")
        .otherwise("updated")
    )
    return per_key.select(*[q(k) for k in keys], change.alias("CHANGE"))


def distinct_versions(changes: DataFrame, keys: Sequence[str], order_by=None) -> DataFrame:
    """Distinct landed rows (exact repeats once) with the rank struct; __metadata left out after ranking."""
    changes = changes.distinct()
    ranked = changes.withColumn("_rank", change_rank(changes, order_by))
    return ranked.select(*[q(c) for c in ranked.columns if c.lower() != METADATA_FIELD])
