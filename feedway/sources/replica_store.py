"""A replica kept as immutable versions with a small commit log.

Spark cannot overwrite a Parquet table it is reading, and plain Parquet has no MERGE.  Each
merge or reload therefore writes the next version to its own folder, checks it, and only then
appends a commit row (version, path, highest applied AUDIT_ID).  Readers take the latest
commit, so a failed write is never seen and a retried one simply writes its version again.

What each applied run changed is written beside the version that it led to, and read only for
committed versions.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedway.operators.tables import constraint_violations
from feedway.sources import landing

log = logging.getLogger(__name__)

COMMIT_SCHEMA = "VERSION long, APPLIED_AUDIT_ID long, PATH string"


class ReplicaStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"

    def last_commit(self):
        if not landing.path_exists(self.spark, self.log):
            return None
        return self.spark.read.parquet(self.log).orderBy(F.col("VERSION").desc()).first()

    def current(self, initial: DataFrame | None = None) -> DataFrame | None:
        """The committed replica, or ``initial`` when nothing has been committed yet."""
        last = self.last_commit()
        return self.spark.read.parquet(last.PATH) if last is not None else initial

    def applied_audit_id(self) -> int | None:
        last = self.last_commit()
        return None if last is None else last.APPLIED_AUDIT_ID

    def write(self, df: DataFrame) -> str:
        """Write the next version (not yet visible) and return its folder."""
        last = self.last_commit()
        version = (last.VERSION if last is not None else 0) + 1
        path = f"{self.root}/v{version}"
        df.write.mode("overwrite").parquet(path)
        return path

    def write_history(self, history: DataFrame, path: str) -> None:
        """Keep what the runs that led to the version at ``path`` changed."""
        history.write.mode("overwrite").parquet(f"{path}-history")

    def history(self) -> DataFrame:
        """One row per run applied by any committed version, after one for the replica that all began with."""
        rows = self.spark.read.parquet(self.log).select("PATH").collect()  # a row per commit
        paths = [f"{r.PATH}-history" for r in rows if landing.path_exists(self.spark, f"{r.PATH}-history")]
        return self.spark.read.parquet(*paths)

    def publish(self, df: DataFrame, applied_audit_id: int | None, required: Sequence[str] = (), keys: Sequence[str] = ()) -> str:
        """Write the next version, warn about NULLs and repeated keys in it, make it current and return its folder."""
        path = self.write(df)
        if keys:
            for r in constraint_violations(self.spark.read.parquet(path), required, keys).where("VIOLATIONS > 0").collect():
                log.warning("%s: constraint %s violated by %s rows", self.root, r.CONSTRAINT_NAME, r.VIOLATIONS)
        self.commit(path, applied_audit_id)
        return path

    def commit(self, path: str, applied_audit_id: int | None) -> None:
        """Make a written version current."""
        last = self.last_commit()
        version = (last.VERSION if last is not None else 0) + 1
        row = [(version, None if applied_audit_id is None else int(applied_audit_id), path)]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).write.mode("append").parquet(self.log)
