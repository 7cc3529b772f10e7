"""Warehouse tables on shared storage, replaced atomically.

Each table is a folder holding immutable data versions and a commit log:

    <root>/<table>/data/<version>/      Parquet files of one complete content
    <root>/<table>/_commits/<stamp>/    one JSON record per commit, naming a version

A writer writes a new data version, then commits it by writing its record. Spark's
output committer publishes the record's file only when its job succeeds, so a reader
(which takes the newest committed version) sees either the old or the new content,
never a partial one. A write that stops midway leaves an uncommitted version that
no reader sees; the next write simply uses a new version.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = ("committed string, version string, run_id string, rows long, "
                 "key_violations long, type_violations long, fingerprint string")


class KeyViolation(ValueError):
    """A primary key is null or repeated; the table was left unchanged."""


@dataclass(frozen=True)
class Commit:
    committed: str
    version: str
    run_id: str
    rows: int
    key_violations: int
    type_violations: int
    fingerprint: str


def content_fingerprint(df: DataFrame) -> DataFrame:
    """One row: the row count and an order-independent hash sum of all rows."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum(row_hash), F.lit(0)).cast("string").alias("hash"))


class Warehouse:
    """Tables under `root`, read at their newest committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def of_session(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """A warehouse at `root`, by default the session's spark.sql.warehouse.dir."""
        return cls(spark, root or spark.conf.get("spark.sql.warehouse.dir"))

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def commits(self, name: str) -> list[Commit]:
        """Committed versions of `name`, oldest first (a bounded, small list)."""
        try:
            rows = (self.spark.read.schema(COMMIT_SCHEMA)
                    .json(f"{self._table_dir(name)}/_commits/*").collect())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        commits = [Commit(**r.asDict()) for r in rows if r.committed and r.version]
        return sorted(commits, key=lambda c: c.committed)

    def current(self, name: str) -> Commit | None:
        found = self.commits(name)
        return found[-1] if found else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        """The newest committed content of `name`."""
        commit = self.current(name)
        if commit is None:
            raise LookupError(f"warehouse table {name} has no committed version")
        return self.read_version(name, commit)

    def read_version(self, name: str, commit: Commit) -> DataFrame:
        """The content that `commit` published, whatever came later."""
        return self.spark.read.parquet(f"{self._table_dir(name)}/data/{commit.version}")

    def commit_of_run(self, name: str, run_id: str) -> Commit | None:
        for commit in reversed(self.commits(name)):
            if commit.run_id == run_id:
                return commit
        return None

    @staticmethod
    def new_version() -> str:
        return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"

    def write_version(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write `df` as a new, not yet committed data version; returns the version."""
        version = self.new_version()
        df.write.partitionBy(*partition_by).parquet(f"{self._table_dir(name)}/data/{version}")
        return version

    def commit(self, name: str, version: str, run_id: str = "", rows: int = 0,
               key_violations: int = 0, type_violations: int = 0,
               fingerprint: str = "") -> Commit:
        """Publish `version` as the current content of `name`."""
        # Numbered after the newest commit, so a clock that runs behind hides nothing.
        newest = self.current(name)
        number = int(newest.committed.split("-")[0]) + 1 if newest else 1
        committed = f"{number:013d}-{uuid.uuid4().hex[:8]}"
        record = Commit(committed, version, run_id, rows, key_violations, type_violations,
                        fingerprint)
        (self.spark.createDataFrame([tuple(record.__dict__.values())], COMMIT_SCHEMA)
             .coalesce(1).write.json(f"{self._table_dir(name)}/_commits/{committed}"))
        return record

    def replace(self, name: str, df: DataFrame, key: str | None = None, run_id: str = "",
                label: str | None = "index", partition_by: Sequence[str] = ()) -> Commit:
        """Replace `name` with the rows of `df`, without the row-label column `label`.

        With `key`, a null or repeated key raises KeyViolation and the table keeps its
        previous content. The rows are written once; the key check and the fingerprint
        then read the written version, not the source plan.
        """
        if not isinstance(df, DataFrame):
            raise TypeError(f"expected a DataFrame, got {type(df).__name__}")
        if label and label in df.columns:
            df = df.drop(label)
        version = self.write_version(name, df, partition_by)
        written = self.spark.read.parquet(f"{self._table_dir(name)}/data/{version}")
        key_violations = 0
        if key is not None:
            key_violations = duplicate_key_rows(written, key)
            if key_violations:
                raise KeyViolation(f"{name}: {key_violations} rows with a null or repeated {key}")
        stats = content_fingerprint(written).first()
        return self.commit(name, version, run_id, stats["rows"], key_violations, 0,
                           stats["hash"])

    def replace_if_changed(self, name: str, df: DataFrame, run_id: str = "") -> Commit:
        """Replace `name` with `df` unless its current content is already the same.

        Meant for small audit tables; the comparison is by row count and content hash.
        """
        stats = content_fingerprint(df).first()
        current = self.current(name)
        if current is not None and current.fingerprint == stats["hash"] \
                and current.rows == stats["rows"]:
            return current
        return self.replace(name, df, run_id=run_id, label=None)


def duplicate_key_rows(df: DataFrame, key: str) -> int:
    """Rows whose `key` is null or shared with another row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = counts.filter((F.col("n") > 1) | F.col(key).isNull())
    return int(bad.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
