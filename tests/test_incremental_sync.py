"""The replica kept current run by run, against a plain merge of one run after the other (rows made up here)."""

import random

import pytest

from feedway.session import scratch_dir
from feedway.streaming import jobs

FEED = "K string, V string, AUDIT_ID bigint, ODQ_ENTITYCNTR string, ODQ_CHANGEMODE string"
REPLICA = "K string, V string, AUDIT_ID bigint, ODQ_ENTITYCNTR decimal(38,10), ODQ_CHANGEMODE string"


def merged(replica, changes):
    """The last replica and the history of its versions; rows are (K, V, AUDIT_ID, counter, mode)."""
    history = [(0, None, len(replica), 0, 0, 0)]
    for run in sorted({c[2] for c in changes}):
        winners = {}
        for c in changes:
            if c[2] == run and (c[0] not in winners or int(c[3]) > int(winners[c[0]][3])):
                winners[c[0]] = c
        counts = [0, 0, 0]
        for key, c in winners.items():
            held = [r for r in replica if r[0] == key and key is not None]
            if key is not None:
                replica = [r for r in replica if r[0] != key]
                if held or c[4] != "D":
                    counts[2 if c[4] == "D" else 1 if held else 0] += 1
            replica = replica + [c] * (0 if c[4] == "D" else max(1, len(held)))
        history.append((len(history), run, len(replica), *counts))
    return replica, history


class Service:
    """Lands changes in a folder and reads it as a stream, one file per micro-batch."""

    def __init__(self, spark, replica):
        self.spark, self.base = spark, scratch_dir(spark, "test-sync")
        self.replica = spark.createDataFrame([(*r[:3], None, r[4]) for r in replica], REPLICA)

    def deliver(self, rows):
        self.spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{self.base}/landing")

    def sync(self):
        stream = self.spark.readStream.schema(FEED).option("maxFilesPerTrigger", 1).parquet(f"{self.base}/landing")
        store = jobs.sync_store(self.spark, stream, self.replica, f"{self.base}/work", ["K"])
        rows = sorted(((r.K, r.V, r.AUDIT_ID, r.ODQ_CHANGEMODE) for r in store.current().collect()), key=repr)
        return rows, sorted(tuple(r) for r in store.history().collect())


def expected(replica, changes):
    rows, history = merged(replica, changes)
    return sorted(((r[0], r[1], r[2], r[4]) for r in rows), key=repr), history


START = [("a", "a1", 1, "0", "C"), ("a", "a2", 1, "0", "C"), ("b", "b1", 1, "0", "C"), (None, "n", 1, "0", "C")]


def test_a_repeated_key_that_is_deleted_and_added_again_ends_as_one_row(spark):
    service = Service(spark, START)
    service.deliver([("a", "", 5, "1", "D"), ("a", "new", 6, "1", "C"), ("b", "b2", 6, "1", "U")])
    assert service.sync() == ([("a", "new", 6, "C"), ("b", "b2", 6, "U"), (None, "n", 1, "C")],
                              [(0, None, 4, 0, 0, 0), (1, 5, 2, 0, 0, 1), (2, 6, 3, 1, 1, 0)])


def test_each_run_adds_its_change_of_a_null_key(spark):
    service = Service(spark, [])
    service.deliver([(None, "x", 5, "1", "C"), (None, "y", 5, "2", "C"), (None, "z", 6, "1", "C"), (None, "", 7, "1", "D")])
    assert service.sync()[0] == [(None, "y", 5, "C"), (None, "z", 6, "C")]


def test_a_run_in_parts_is_one_batch_and_late_runs_are_skipped(spark):
    service = Service(spark, START)
    service.deliver([("b", "first part", 5, "2", "C")])
    service.deliver([("b", "second part", 5, "1", "C"), ("c", "c1", 5, "1", "C")])
    done = service.sync()
    assert ("b", "first part", 5, "C") in done[0] and ("c", "c1", 5, "C") in done[0] and len(done[1]) == 2
    service.deliver([("b", "late", 4, "9", "C"), ("b", "again", 5, "9", "C")])
    assert service.sync() == done == service.sync()


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_at_once_equal_one_merge_after_the_other(spark, seed):
    rnd = random.Random(seed)
    replica = [(rnd.choice("abcdef"), f"r{k}", 1, "0", "C") for k in range(8)] + START
    changes = [(rnd.choice(["a", "b", "c", "d", "g", "h", None]), f"v{k}", rnd.randint(2, 9), str(k), rnd.choice("CUDD")) for k in range(60)]
    service = Service(spark, replica)
    for some in ([c for c in changes if c[2] < 6], [c for c in changes if c[2] >= 6]):
        service.deliver(some)
        found = service.sync()
    assert found == expected(replica, changes)
