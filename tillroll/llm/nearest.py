"""Approximate nearest neighbours by multiprobe p-stable hashing with exact reranking."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import staged

SAMPLE_ROWS = 1_000  # vectors that the bucket width and neighbour distance are fitted on
GROUP_ROWS = 25_000  # index vectors that one task holds for a group of buckets
USABLE = ("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < "
          "double('infinity')) and exists(vector, x -> x != 0)")


@dataclass
class StableHash:
    """`tables` tables of `hashes` Gaussian projections, cut into cells of one width."""

    directions: np.ndarray  # tables x hashes x dimensions, in cells
    offsets: np.ndarray
    spread: float  # distance of near neighbours, in cells
    probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, tables: int, hashes: int, probes: int, width: float,
            seed: int = 5) -> StableHash:
        """Cell width is `width` times the root mean square distance to the sample's mean."""
        random = np.random.default_rng(seed)
        scale = math.sqrt(((sample - sample.mean(axis=0)) ** 2).sum(axis=1).mean()) or 1.0
        squares = (sample ** 2).sum(axis=1)
        apart = np.maximum(squares[:, None] + squares - 2 * sample @ sample.T, 0)
        apart[apart < 1e-9 * scale ** 2] = np.inf
        nearest = np.sqrt(apart.min(axis=1))
        near = np.median(nearest[np.isfinite(nearest)]) if np.isfinite(nearest).any() else scale
        return cls(random.normal(size=(tables, hashes, sample.shape[1])) / (width * scale),
                   random.uniform(0, 1, (tables, hashes)), near / (width * scale), probes)

    def places(self, table: int, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.directions[table].T + self.offsets[table]

    @staticmethod
    def keys(cells: np.ndarray) -> np.ndarray:
        """One long per cell tuple; different tuples may share it, which only adds candidates."""
        factors = np.array([pow(1_000_003, i, 2**61 - 1) for i in range(1, cells.shape[-1] + 1)])
        return (cells.astype(np.int64) * factors).sum(axis=-1)

    def probed(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """Keys of the cells likeliest to hold a near neighbour, likeliest first.

        A neighbour's place differs by a Gaussian of the neighbour distance, so each step to
        the cell below or above has a known chance, and a cell's chance is their product.
        """
        places = self.places(table, vectors)
        cells = np.floor(places)
        cdf = np.vectorize(lambda x: 0.5 * math.erfc(-x / math.sqrt(2)))
        edges = cdf((cells[..., None] + np.arange(-1, 3) - places[..., None]) / self.spread)
        chances = np.log(np.diff(edges, axis=-1) + 1e-300)
        steps = np.array(list(itertools.product((0, 1, 2), repeat=cells.shape[1])))
        scores = sum(chances[:, i, steps[:, i]] for i in range(cells.shape[1]))
        best = np.argsort(-scores, axis=1, kind="stable")[:, :self.probes]
        return self.keys(cells[:, None, :] + steps[best] - 1)


def _matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(batch.num_rows, -1)


def _search_group(k: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        """The k nearest of a group's vectors in each query's probed buckets."""
        out = ([], [], [])
        if index.num_rows and queries.num_rows:
            order = np.argsort(index.column("bucket").to_numpy(), kind="stable")
            buckets, ids = index.column("bucket").to_numpy()[order], index.column("id").to_numpy()[order]
            vectors = _matrix(index)[order]
            for query, own, wanted in zip(queries.column("id").to_pylist(), _matrix(queries),
                                          queries.column("buckets"), strict=True):
                if wanted.is_valid:
                    keys = np.unique(wanted.values.to_numpy())
                    spans = zip(np.searchsorted(buckets, keys), np.searchsorted(buckets, keys, "right"),
                                strict=True)
                    at = np.concatenate([np.arange(a, b) for a, b in spans])
                else:
                    at = np.arange(len(ids))
                at = at[ids[at] != query]
                far = np.sqrt(((vectors[at] - own) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], far))[:k]
                out[0].extend([query] * len(best))
                out[1].extend(ids[at][best])
                out[2].extend(far[best])
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                         pa.array(out[2], pa.float64())], names=["query_id", "vec_id", "score"])
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 8,
                       hashes: int = 6, probes: int = 200, width: float = 1.5) -> DataFrame:
    """The k nearest found among `vectors` for each of `queries`, by Euclidean distance.

    Both need vec_id (unique) and embedding (an array of numbers). Null, all-zero and
    non-finite embeddings, and those of another length than most, take no part. Returns
    query_id, rank from 1, vec_id and score (the distance in double precision); a vector is
    never its own neighbour, and ties go to the smaller vec_id.

    Every vector is indexed in every table. Buckets are dealt to groups of bounded size and
    queries visit the groups that their probed buckets lie in; each group returns k rows a
    query. Queries that found fewer than k are compared with all vectors in the same
    groups, so few vectors or outliers lose nothing. Copies of one vector beyond its k + 1
    smallest ids cannot be among the nearest and are not indexed.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>")
                           .alias("vector")).where(f"id is not null and {USABLE}")

    result = "query_id long, vec_id long, score double"
    spark, known = vectors.sparkSession, usable(vectors)
    usual = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = known.where(F.size("vector") == usual.n)
    sample = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    rule = StableHash.fit(_matrix(sample), tables, hashes, probes, width)
    kept = known.withColumn("copy", F.expr("row_number() over (partition by vector order by id)")).where(
        F.col("copy") <= k + 1).drop("copy")

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch)
            for table in range(tables if batch.num_rows else 0):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(matrix), table, np.int32)),
                     pa.array(rule.keys(np.floor(rule.places(table, matrix)))), *batch.columns],
                    names=["part", "bucket", "id", "vector"])

    index = staged(kept.mapInArrow(hash_rows, "part int, bucket long, id long, vector array<double>"),
                   "vector-index")
    sizes = index.where("part = 0").groupBy("bucket").count().agg(
        F.sum("count"), F.max("count")).first()
    groups, salts = (max(1, -(-n // GROUP_ROWS)) for n in sizes)
    index = index.withColumn("g", F.expr(f"pmod(bucket, {groups})")).withColumn(
        "salt", F.expr(f"pmod(xxhash64(id), {salts})"))

    def probe_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                for table in range(tables):
                    keys = rule.probed(table, _matrix(batch))
                    for g in range(groups):
                        own = [row[row % groups == g] for row in keys]
                        visit = np.array([len(x) > 0 for x in own])
                        part = batch.filter(pa.array(visit))
                        n = part.num_rows
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(n, table, np.int32)), pa.array(np.full(n, g, np.int64)),
                             pa.array([x for x in own if len(x)], pa.list_(pa.int64())), *part.columns],
                            names=["part", "g", "buckets", "id", "vector"])

    def search(probes: DataFrame) -> DataFrame:
        probes = probes.withColumn("salt", F.explode(F.expr(f"sequence(0L, {salts - 1}L)")))
        return index.groupBy("part", "g", "salt").cogroup(
            probes.groupBy("part", "g", "salt")).applyInArrow(_search_group(k), result)

    asked = usable(queries).where(F.size("vector") == usual.n)
    found = staged(search(asked.mapInArrow(
        probe_rows, "part int, g long, buckets array<long>, id long, vector array<double>")), "neighbours")
    enough = found.groupBy(F.col("query_id").alias("id")).agg(
        F.countDistinct("vec_id").alias("n")).where(F.col("n") >= k)
    short = staged(asked.join(enough, "id", "left_anti"), "short-queries")
    if not short.isEmpty():
        everywhere = short.select(F.lit(0).alias("part"), F.explode(F.expr(
            f"sequence(0L, {groups - 1}L)")).alias("g"), F.expr("cast(null as array<long>)").alias("buckets"),
            "id", "vector")
        found = found.union(search(everywhere))
    return (found.distinct().withColumn("rank", F.expr(
        "row_number() over (partition by query_id order by score, vec_id)")).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector among all embeddings."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
