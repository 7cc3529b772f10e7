"""Balanced shards of indivisible groups by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import staged

GROUPS_PER_PART = 50_000  # groups that one task differences; a few MB of its memory


def difference(parts: list[tuple[list[int], object]], shards: int) -> tuple[list[int], list]:
    """Combine partial partitions until one is left.

    A partial partition is (loads, content), loads sorted from large to small. The two with
    the largest spread between loads are combined in opposite order: the fullest shard of
    one joins the emptiest of the other. Returns the loads and, per shard, the (part, shard
    of that part) pairs that it is made of.
    """
    heap = [(loads[-1] - loads[0], i, loads, [[(i, k)] for k in range(shards)])
            for i, (loads, _) in enumerate(parts)]
    heapq.heapify(heap)
    serial = len(parts)
    while len(heap) > 1:
        _, _, a, x = heapq.heappop(heap)
        _, _, b, y = heapq.heappop(heap)
        joined = []
        for k in range(shards):
            u, v = x[k], y[shards - 1 - k]
            if len(u) < len(v):
                u, v = v, u
            u.extend(v)
            joined.append((a[k] + b[shards - 1 - k], k, u))
        joined.sort(key=lambda t: (-t[0], t[1]))
        loads = [t[0] for t in joined]
        heapq.heappush(heap, (loads[-1] - loads[0], serial, loads, [t[2] for t in joined]))
        serial += 1
    _, _, loads, content = heap[0]
    return loads, content


def shard_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Add `shard`, 0 to shards - 1, to groups (key, size) so that summed sizes are near equal.

    Groups are dealt by hash over tasks; each task differences its own groups to one
    partial partition. The driver then differences those partial partitions, of which it
    sees only the loads: one row per task.
    """
    parts = max(1, -(-groups.count() // GROUPS_PER_PART))
    dealt = groups.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int"))

    def own(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_pylist()
        _, content = difference([([n] + [0] * (shards - 1), None) for n in sizes], shards)
        local = [0] * len(sizes)
        for shard, members in enumerate(content):
            for i, k in members:
                if k == 0:  # the only shard of a single group that holds anything
                    local[i] = shard
        return table.select(["key", "size", "part"]).append_column("local", pa.array(local, pa.int32()))

    schema = dealt.select("key", "size", "part", F.lit(0).alias("local")).schema
    local = staged(dealt.groupBy("part").applyInArrow(own, schema), "partial-shards")
    loads: dict[int, list[int]] = {}
    for part, k, size in local.groupBy("part", "local").agg(F.sum("size")).collect():
        loads.setdefault(part, [0] * shards)[k] = size
    order = {part: sorted(range(shards), key=lambda k, part=part: -loads[part][k]) for part in loads}
    known = sorted(loads)
    rows = []
    if known:
        _, content = difference([(sorted(loads[p], reverse=True), None) for p in known], shards)
        rows = [(known[i], order[known[i]][k], shard)
                for shard, members in enumerate(content) for i, k in members]
    final = groups.sparkSession.createDataFrame(rows, "part int, local int, shard int")
    return local.join(F.broadcast(final), ["part", "local"]).select("key", "size", "shard")


def number_rows(docs: DataFrame, group: str, order: str, into: str) -> DataFrame:
    """Add `into`, the gapless position from 0 of each row in its group by `order`.

    Rows are range-partitioned by (group, order), so a large group spans many tasks; each
    task numbers its own rows and adds the count of those before them.
    """
    placed = staged(docs.repartitionByRange(group, order).withColumn("range", F.spark_partition_id()),
                    "ranges")
    before = (placed.groupBy(group, "range").agg(F.count("*").alias("n")).selectExpr(
        group, "range", f"coalesce(sum(n) over (partition by {group} order by range rows between "
                        "unbounded preceding and 1 preceding), 0) as before"))
    within = f"row_number() over (partition by {group}, range order by {order}) - 1 + before"
    return (placed.join(F.broadcast(before), [group, "range"])
            .withColumn(into, F.expr(within).cast("long")).drop("before", "range"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents into shards of near equal bytes; equal texts stay together.

    Needs a unique doc_id and text. Returns doc_id, size (UTF-8 bytes of the text plus 1;
    a null text has none), text_crc32, shard and slot (position in the shard by doc_id).
    A text repeated so often that its copies exceed an even share fills one shard alone.
    """
    binary = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = staged(docs.select("doc_id", (F.octet_length(binary) + 1).cast("long").alias("size"),
                               F.crc32(binary).alias("text_crc32"),
                               F.unhex(F.sha2(binary, 256)).alias("key")), "sized")
    groups = sized.groupBy("key").agg(F.sum("size").alias("size"))
    dealt = sized.join(shard_groups(groups, shards).select("key", "shard"), "key").drop("key")
    return number_rows(dealt, "shard", "doc_id", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    dealt = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
