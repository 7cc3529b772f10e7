"""Staged tables in the cluster's shared folder and slicing of Arrow batches."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.session import scratch_path

# Bytes of text that one numpy step works on; keeps a task's memory independent of how
# many rows Spark puts in an Arrow batch.
SLICE_BYTES = 1_000_000


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below spark.checkpoint.dir.

    Where no folder is configured, a session on a single machine gets one of its own; a
    cluster must name one, because executors do not share local disks.
    """
    context = spark.sparkContext
    if (not context.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None)
            and context.master.startswith("local") and "cluster" not in context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-shared-"))
    return scratch_path(spark, purpose)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    Cuts the lineage at a copy that outlives lost executors, and gives the next plan
    measured sizes and columns that can be pruned.
    """
    path = shared_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_slices(batch: pa.RecordBatch, column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about `limit` bytes of `column`."""
    values = batch.column(column)
    start, size = 0, 0
    for row in range(batch.num_rows):
        value = values[row].as_buffer() if values[row].is_valid else None
        size += value.size if value is not None else 0
        if size >= limit:
            yield batch.slice(start, row + 1 - start)
            start, size = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)
