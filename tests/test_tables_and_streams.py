"""Landing, archive, retention, profiles and the streaming jobs on the sf0.01 tables."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedway.operators import cdc, profile as PR, tables as TB
from feedway.plans import changes, payloads, pipeline, streams, tables
from feedway.session import scratch_dir
from feedway.sources import landing
from feedway.streaming import jobs
from feedway.tables import read_table


def multiset(df):
    return sorted(tuple((x is None, str(x)) for x in r) for r in df.collect())


def test_landing_rewrite_replaces_runs(spark, sf001):
    got = pipeline.landing_write(spark, sf001)
    src = read_table(spark, sf001, "change_rows")
    assert got.columns == src.columns
    assert multiset(got) == multiset(src)


def test_archive_twice_gives_the_same_rows(spark, sf001):
    source = tables.landing_scan(spark, sf001)
    batches = source.select("AUDIT_ID").distinct().orderBy("AUDIT_ID").limit(2)
    path = scratch_dir(spark, "test-archive") + "/a"
    first = TB.archive(spark, source, path, batches).collect()
    second = TB.archive(spark, source, path, batches).collect()
    assert all(r.OK for r in first + second) and len(first) == 2
    assert sorted(first) == sorted(second)


def test_retention_refuses_empty_scope_and_keeps_newest(spark, sf001):
    landed = tables.landing_scan(spark, sf001)
    with pytest.raises(ValueError):
        TB.retain_runs(spark, landed, scratch_dir(spark, "t") + "/x")
    with pytest.raises(ValueError):
        TB.retain_runs(spark, landed, scratch_dir(spark, "t") + "/x", audit_ids=[-1])
    target = scratch_dir(spark, "t") + "/kept"
    removed = TB.retain_runs(spark, landed, target, keep_newest=2).collect()
    runs = sorted(r.AUDIT_ID for r in landed.select("AUDIT_ID").distinct().collect())
    assert sorted(r.AUDIT_ID for r in removed) == runs[:-2]
    kept = TB.live_rows(landed, target)
    assert kept.count() == landed.where(F.col("AUDIT_ID").isin(runs[-2:])).count()


def test_profile_matches_pandas(spark, sf001):
    df = read_table(spark, sf001, "landed_answers")
    pdf = pd.read_parquet(os.path.join(sf001, "landed_answers.parquet"))
    got = {r.COLUMN_NAME: (r.NULL_COUNT, r.DISTINCT_COUNT, r.ROW_COUNT) for r in PR.profile(df).collect()}
    want = {c: (int(pdf[c].isna().sum()), int(pdf[c].nunique(dropna=True)), len(pdf)) for c in pdf.columns}
    assert got == want


def test_numeric_stats_match_pandas(spark, sf001):
    df = read_table(spark, sf001, "replica_rows")
    pdf = pd.read_parquet(os.path.join(sf001, "replica_rows.parquet"))
    got = {r.COLUMN_NAME: r for r in PR.describe(df, ["NET_VALUE", "AUDIT_ID"]).collect()}
    for c in ["NET_VALUE", "AUDIT_ID"]:
        s = pdf[c].dropna().astype(float)
        d = s.describe()
        assert got[c].N == int(d["count"])
        for k, q in [("Q25", "25%"), ("Q50", "50%"), ("Q75", "75%"), ("MIN", "min"), ("MAX", "max")]:
            assert getattr(got[c], k) == pytest.approx(d[q])
        assert got[c].STD == pytest.approx(d["std"])


def test_incremental_sync_equals_one_merge_for_full_keys_held_once_and_survives_restart(spark, sf001):
    workdir, keys = scratch_dir(spark, "test-sync"), ["SALES_DOC", "ITEM_NO"]
    repeated = read_table(spark, sf001, "replica_rows").groupBy(*keys).count().where("count > 1")
    single = lambda df: df.dropna(subset=keys).join(repeated, keys, "left_anti").select(*df.columns)
    first = jobs.incremental_sync(spark, sf001, workdir)
    assert multiset(single(first)) == multiset(single(changes.cdc_merge(spark, sf001)))
    assert multiset(jobs.incremental_sync(spark, sf001, workdir)) == multiset(first)


def test_streaming_dedup_equals_distinct(spark, sf001):
    got = streams.streaming_dedup_changes(spark, sf001)
    assert multiset(got) == multiset(read_table(spark, sf001, "change_rows").distinct())


def test_streaming_landing_equals_batch_landing(spark, sf001):
    got = streams.streaming_landing(spark, sf001)
    assert multiset(got) == multiset(payloads.pages_to_landing(spark, sf001))


def test_streaming_outcomes_equal_batch_outcomes(spark, sf001):
    from feedway.plans import control
    assert multiset(streams.streaming_outcomes_to_control(spark, sf001)) == multiset(control.record_outcomes(spark, sf001))


def test_replicate_entity_equals_merge(spark, sf001):
    assert multiset(pipeline.replicate_entity(spark, sf001)) == multiset(changes.cdc_merge(spark, sf001))


def test_replica_as_of_top_run_equals_merge(spark, sf001):
    replica = read_table(spark, sf001, "replica_rows")
    feed = read_table(spark, sf001, "change_rows")
    top = feed.select(F.max("AUDIT_ID")).first()[0]
    upto = cdc.cdc_merge(replica, feed.where(F.col("AUDIT_ID") <= top), ["SALES_DOC", "ITEM_NO"])
    assert multiset(upto) == multiset(changes.cdc_merge(spark, sf001))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_quartiles_equal_spark_percentile(spark, data_root, scale):
    df = read_table(spark, os.path.join(data_root, scale), "replica_rows")
    cols = PR.numeric_columns(df)
    got = {r.COLUMN_NAME: (r.Q25, r.Q50, r.Q75) for r in PR.describe(df).collect()}
    for c in cols:
        want = df.select(F.percentile(F.col(c).cast("double"), [0.25, 0.5, 0.75])).first()[0]
        assert got[c] == pytest.approx(tuple(want), rel=1e-12, abs=1e-9)


def test_quartiles_of_empty_and_single_columns(spark):
    df = spark.createDataFrame([(None, 5.0), (None, None)], "a double, b double")
    got = {r.COLUMN_NAME: r for r in PR.describe(df, ["a", "b"]).collect()}
    assert got["a"].N == 0 and got["a"].Q50 is None and got["a"].MEAN is None
    assert got["b"].N == 1 and got["b"].Q25 == 5.0 and got["b"].STD is None


def test_archive_with_source_removal_keeps_only_unarchived_runs(spark, sf001):
    source = tables.landing_scan(spark, sf001)
    runs = sorted(r.AUDIT_ID for r in source.select("AUDIT_ID").distinct().collect())
    batches = source.select("AUDIT_ID").distinct().where(F.col("AUDIT_ID") < runs[-1])
    base = scratch_dir(spark, "test-archive-move")
    checks = TB.archive(spark, source, base + "/archive", batches, retained_path=base + "/landing")
    assert all(r.OK for r in checks.collect())
    kept = TB.live_rows(source, base + "/landing")
    assert sorted(r.AUDIT_ID for r in kept.select("AUDIT_ID").distinct().collect()) == [runs[-1]]
    assert multiset(kept) == multiset(source.where(F.col("AUDIT_ID") == runs[-1]))


def test_replica_store_switches_only_on_commit(spark, sf001):
    from feedway.sources.replica_store import ReplicaStore
    store = ReplicaStore(spark, scratch_dir(spark, "test-store"))
    start = read_table(spark, sf001, "replica_rows")
    assert store.current(start) is start and store.applied_audit_id() is None
    path = store.write(start.limit(5))
    assert store.current(start) is start
    store.commit(path, 7)
    assert store.current(start).count() == 5 and store.applied_audit_id() == 7


def test_streams_read_tables_of_many_files(spark, sf001):
    folder = scratch_dir(spark, "test-parts")
    for name in ("change_rows", "replica_rows"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got = jobs.incremental_sync(spark, folder, f"{folder}/work")
    assert multiset(got) == multiset(jobs.incremental_sync(spark, sf001, f"{folder}/work-one"))
    assert multiset(got) != multiset(read_table(spark, sf001, "replica_rows"))

def test_dedup_over_two_deliveries_lands_each_row_once(spark, sf001):
    changes_ = read_table(spark, sf001, "change_rows")
    runs = sorted(r.AUDIT_ID for r in changes_.select("AUDIT_ID").distinct().collect())
    base = scratch_dir(spark, "test-dedup-two")
    source = f"{base}/landing"
    landing.write_batches(changes_.where(F.col("AUDIT_ID").isin(runs[:3])), source)
    jobs.dedup_stream(spark, spark.readStream.schema(changes_.schema).parquet(source), f"{base}/work")
    landing.write_batches(changes_.where(F.col("AUDIT_ID").isin(runs[2:])), source)
    got = jobs.dedup_stream(spark, spark.readStream.schema(changes_.schema).parquet(source), f"{base}/work")
    assert multiset(got) == multiset(changes_.distinct())


def test_dedup_writes_no_files_per_run(spark):
    base = scratch_dir(spark, "test-dedup-files")  # made-up rows: 300 runs, each row twice
    spark.range(600).selectExpr("'x' as A", "id % 300 as AUDIT_ID").write.parquet(f"{base}/rows")
    got = jobs.dedup_stream(spark, spark.readStream.schema("A string, AUDIT_ID bigint").parquet(f"{base}/rows"), f"{base}/work")
    assert sorted(r.AUDIT_ID for r in got.collect()) == list(range(300))
    assert len(got.inputFiles()) < 20
