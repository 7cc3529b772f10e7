"""Objects named by object-store URLs, read as CSV or JSON tables by extension."""

from __future__ import annotations

import re
from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.csv_table import read_csv_table
from tillroll.sources.json_table import read_json_table

_VIRTUAL_HOST = re.compile(r"(?P<bucket>.+)\.s3[.-](?:[^/]*)$")


def parse_object_url(url: str) -> tuple[str, str]:
    """(bucket, key) of s3://BUCKET/KEY or https://BUCKET.s3.REGION.HOST/KEY.

    Bucket names may contain dots.
    """
    parts = urlparse(url)
    if parts.scheme in ("s3", "s3a", "s3n"):
        bucket, key = parts.netloc, parts.path.lstrip("/")
    elif parts.scheme in ("http", "https"):
        match = _VIRTUAL_HOST.fullmatch(parts.netloc)
        if not match:
            raise ValueError(f"not an object-store URL: {url}")
        bucket, key = match.group("bucket"), parts.path.lstrip("/")
    else:
        raise ValueError(f"not an object-store URL: {url}")
    if not bucket or not key:
        raise ValueError(f"object-store URL without bucket or key: {url}")
    return bucket, key


def object_path(url: str, bucket_roots: Mapping[str, str] | None = None) -> str:
    """The Hadoop path of the object: s3a://bucket/key, or under a mapped bucket root."""
    bucket, key = parse_object_url(url)
    roots = bucket_roots or {}
    if bucket in roots:
        return f"{roots[bucket].rstrip('/')}/{key}"
    return f"s3a://{bucket}/{key}"


READERS = {"csv": read_csv_table, "json": read_json_table}


def read_object(spark: SparkSession, url: str, bucket_roots: Mapping[str, str] | None = None
                ) -> DataFrame:
    """The table in the object at `url`: .csv and .json (any case) are read; other
    extensions raise ValueError before anything is read."""
    _bucket, key = parse_object_url(url)
    extension = key.rsplit(".", 1)[-1].lower() if "." in key.rsplit("/", 1)[-1] else ""
    if extension not in READERS:
        raise ValueError(f"unsupported object type {extension!r} for {url}")
    return READERS[extension](spark, object_path(url, bucket_roots))
