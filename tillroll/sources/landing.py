"""Raw source tables landed as Parquet, one `<name>.parquet` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landing_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table `name` under `folder`, with its own schema."""
    return spark.read.parquet(landing_path(folder, name))
