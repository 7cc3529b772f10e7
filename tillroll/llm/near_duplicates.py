"""Near-duplicate documents by MinHash, with links confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import byte_slices, staged
from tillroll.llm.components import connected_components
from tillroll.llm.minhash import (BLOCK_BYTES, BLOCK_ROWS, Banding, bucket_links, jaccard_links,
                                  shared_buckets, signature_links)
from tillroll.llm.words import hash_texts, shingle_sets

# 32 bands of 6 minima: pairs of similarity 0.8 share a band with probability 0.99994,
# pairs of similarity 0.85 with 0.9999997.
BANDING = Banding(bands=32, rows=6)
# Over four standard errors of a similarity estimated from 192 minima.
ESTIMATE_MARGIN = 0.12

_SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_x", pa.int64()),
                     ("set_y", pa.int64()), ("signature", pa.binary()),
                     ("keys", pa.list_(pa.int64()))])
_SETS = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("payload", pa.binary())])


def _slices(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for part in byte_slices(batch, "text"):
            yield part.column("doc_id"), shingle_sets(*hash_texts(part.column("text").to_pylist()))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _slices(batches):
        full = [i for i, s in enumerate(sets) if len(s)]
        filled = [sets[i] for i in full]
        xs, ys = np.zeros(len(sets), np.int64), np.zeros(len(sets), np.int64)
        signatures, keys = [None] * len(sets), [None] * len(sets)
        if filled:
            minima = BANDING.minima(filled)
            starts = np.cumsum([0] + [len(s) for s in filled[:-1]])
            joined = np.concatenate(filled)
            xs[full] = np.bitwise_xor.reduceat(joined, starts).view(np.int64)
            ys[full] = np.add.reduceat(joined, starts).view(np.int64)
            low = (minima >> np.uint32(8)).astype(np.uint8)
            for i, signature, own in zip(full, low, BANDING.keys(minima), strict=True):
                signatures[i], keys[i] = signature.tobytes(), own
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(xs), pa.array(ys),
             pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            schema=_SIGNED)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _slices(batches):
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()),
             pa.array([s.tobytes() for s in sets], pa.binary())], schema=_SETS)


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose sets of 5-word shingles overlap by `percent` or more.

    Needs doc_id (unique) and text; other columns are ignored. Returns one row per
    document: doc_id, n_shingles (size of its set), component_id (least doc_id reachable
    over links) and kept (whether it is that document). Documents with fewer than five
    words count as one shingle; null texts and texts without words have no shingles and
    stay alone.

    Documents with equal sets are reduced to one first, so a large group of copies costs
    one row. The others meet in MinHash buckets; signatures pick families of likely
    copies, and inside a family every pair is decided on the full sets.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    signed = staged(texts.mapInArrow(
        _sign, "doc_id long, n_shingles long, set_x long, set_y long, signature binary, "
               "keys array<long>"), "signatures")
    same = ["n_shingles", "set_x", "set_y"]
    first = staged(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")),
                   "distinct-sets")

    one_each = signed.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = one_each.select(F.explode("keys").alias("key"), F.col("doc_id").alias("id"))
    candidates = bucket_links(members, shared_buckets(members),
                              one_each.select(F.col("doc_id").alias("id"),
                                              F.col("signature").alias("payload")),
                              signature_links(percent / 100, ESTIMATE_MARGIN))
    families = staged(connected_components(candidates), "families")

    sets = staged(texts.join(families.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                  .mapInArrow(_full_sets, "id long, n_shingles long, payload binary"), "full-sets")
    members = families.select(F.col("component").alias("key"), "id")
    blocks = (members.join(sets.select("id", "n_shingles"), "id").groupBy("key")
              .agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS),
                              F.ceil(F.sum("n_shingles") * 8 / BLOCK_BYTES)).alias("blocks")))
    links = bucket_links(members, blocks, sets.select("id", "payload"), jaccard_links(percent))
    components = connected_components(links)

    groups = (first.join(components, first["first"] == components["id"], "left")
              .select(*same, F.coalesce("component", "first").alias("component_id")))
    return (signed.select("doc_id", *same).join(groups, same, "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id = component_id")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups at similarity 0.85 over the whole documents table."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
