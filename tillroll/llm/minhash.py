"""MinHash signatures, banding, and links inside large buckets without listing their pairs.

Sets are arrays of distinct 64-bit shingle hashes. A signature holds the least value of
each of many universal hash functions; bands of consecutive minima are bucket keys. A
bucket is cut into blocks of bounded size, each pair of blocks is one unit of work, and a
unit returns a spanning forest of the links it found, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mix

# Members of a bucket block, and bytes of payload in it: two blocks are held at once.
BLOCK_ROWS = 512
BLOCK_BYTES = 4_000_000


class Banding:
    """`bands` bands of `rows` minima each.

    Sets of similarity s share a band with probability 1 - (1 - s**rows)**bands.
    """

    def __init__(self, bands: int, rows: int, seed: int = 7):
        self.bands, self.rows = bands, rows
        random = np.random.default_rng(seed)
        n = bands * rows
        self.factors = random.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.terms = random.integers(0, 2**32, n, dtype=np.uint32)
        self.band_factors = random.integers(1, 2**63, (bands, rows), dtype=np.uint64) | np.uint64(1)
        self.band_terms = random.integers(1, 2**63, bands, dtype=np.uint64)

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of minima per set; sets must not be empty."""
        out = np.empty((len(sets), len(self.factors)), np.uint32)
        at = 0
        while at < len(sets):
            end, size = at, 0
            while end < len(sets) and (end == at or size + len(sets[end]) <= 32_768):
                size += len(sets[end])
                end += 1
            values = (np.concatenate(sets[at:end]) >> np.uint64(32)).astype(np.uint32)
            starts = np.cumsum([0] + [len(s) for s in sets[at:end - 1]])
            hashed = np.empty_like(values)
            for k in range(len(self.factors)):
                np.multiply(values, self.factors[k], out=hashed)
                np.add(hashed, self.terms[k], out=hashed)
                out[at:end, k] = np.minimum.reduceat(hashed, starts)
            at = end
        return out

    def keys(self, minima: np.ndarray) -> np.ndarray:
        """The bucket key of each band, one row per set."""
        grouped = minima.reshape(len(minima), self.bands, self.rows).astype(np.uint64)
        return mix((grouped * self.band_factors).sum(axis=2, dtype=np.uint64)
                   + self.band_terms).view(np.int64)


def signature_links(threshold: float, margin: float) -> Callable:
    """Link rule on signatures: share of equal minima, kept as one byte each.

    `margin` covers the estimate's error; links are candidates that need the full sets.
    """
    def neighbours(payloads: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        matrix = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), -1)
        least = (threshold - margin) * matrix.shape[1]

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            return (matrix[rest] == matrix[i]).sum(axis=1) >= least
        return near
    return neighbours


def jaccard_links(percent: int) -> Callable:
    """Link rule on full sets: 100 * intersection >= percent * union, in whole numbers."""
    def neighbours(payloads: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(p) // 8 for p in payloads])
        _, codes = np.unique(np.frombuffer(b"".join(payloads), np.uint64), return_inverse=True)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        marked = np.zeros(codes.max() + 1, np.int64)

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            own = codes[starts[i]:starts[i + 1]]
            marked[own] = 1
            if len(rest) * 4 > len(sizes):
                shared = np.add.reduceat(marked[codes], starts[:-1])[rest]
            else:
                shared = np.array([marked[codes[starts[j]:starts[j + 1]]].sum() for j in rest])
            marked[own] = 0
            return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)
        return near
    return neighbours


def _forest(ids: np.ndarray, near: Callable) -> Iterator[tuple[int, int]]:
    """Links (id, least id of its group) of the groups that `near` connects."""
    left = np.argsort(ids, kind="stable")
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            found = near(queue.pop(), left)
            for j in left[found]:
                yield ids[j], ids[root]
                queue.append(j)
            left = left[~found]


def _link_groups(rule: Callable, schema: pa.Schema) -> Callable:
    """Reads rows sorted by (key, i, j) and links each group of equal keys in turn."""
    def flush(group: list[tuple]) -> list[tuple[int, int]]:
        members = dict(group)  # a block paired with itself holds its rows once
        if len(members) < 2:
            return []
        return list(_forest(np.fromiter(members, np.int64), rule(list(members.values()))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group, out = None, [], []
        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in ("key", "i", "j")), strict=True)
            for key, member, payload in zip(keys, batch.column("id").to_pylist(),
                                            batch.column("payload").to_pylist(), strict=True):
                if key != current:
                    out += flush(group)
                    current, group = key, []
                group.append((member, payload))
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)],
                                                 schema=schema)
                out = []
        out += flush(group)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)],
                                             schema=schema)
    return run


def bucket_links(members: DataFrame, buckets: DataFrame, payloads: DataFrame,
                 rule: Callable) -> DataFrame:
    """Links (a, b) among the members of each bucket.

    members: (key, id); buckets: (key, blocks), how many blocks to cut each bucket into;
    payloads: (id, payload), what `rule` compares. A bucket of n blocks makes n(n+1)/2
    units of at most two blocks, spread over the cluster.
    """
    blocks = (members.join(buckets, "key")
              .withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, cast(blocks as int) - 1)")))
              .select("key", "id", F.least("own", "other").alias("i"),
                      F.greatest("own", "other").alias("j")))
    units = (blocks.join(payloads, "id").repartition("key", "i", "j")
             .sortWithinPartitions("key", "i", "j"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    return units.mapInArrow(_link_groups(rule, schema), "a long, b long")


def shared_buckets(members: DataFrame) -> DataFrame:
    """Buckets (key, blocks) with two or more members, each set of members once."""
    return (members.groupBy("key")
            .agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(id))").alias("x"),
                 F.expr("bit_xor(xxhash64(id, 1))").alias("y"))
            .where("n > 1").groupBy("n", "x", "y").agg(F.min("key").alias("key"))
            .select("key", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
