"""Hard negatives: rows of other labels that score almost like an anchor's best positives.

Vectors hold whole numbers and a score is their inner product. Each vector is rotated and
written as a sum of one-bit codes: the signs of what is left of it, and its alignment with
them. Counting common bits with an anchor gives an estimate of the score, and what the
codes leave over bounds its error by the Cauchy-Schwarz inequality. Only rows whose interval
reaches into the wanted range are scored in full, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import staged

CODES = 6  # one-bit codes per vector; each takes away some 40 % of the length left over
PLANES = 7  # bits per component of an anchor
ROWS, ANCHORS = 16_384, 2_048  # about as many meet in one unit of work
_SCHEMA = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("anchor", pa.bool_()),
                     ("numbers", pa.binary()), ("codes", pa.binary()), ("alignments", pa.binary())])


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same on every machine."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def encode(numbers: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-bit codes (vectors x CODES x words of 64 bits), and for each vector its alignment with
    each code and the length left over.
    """
    left = numbers.astype(np.float64) @ turn
    root = math.sqrt(left.shape[1])
    codes = np.empty((len(left), CODES, left.shape[1] // 64), np.uint64)
    alignments = np.empty((len(left), CODES + 1))
    for i in range(CODES):
        signs = left >= 0
        codes[:, i] = np.packbits(signs, axis=1, bitorder="little").view(np.uint64)
        alignments[:, i] = np.abs(left).sum(axis=1) / root
        left -= np.where(signs, 1, -1) * (alignments[:, i] / root)[:, None]
    alignments[:, CODES] = np.sqrt((left ** 2).sum(axis=1))
    return codes, alignments


@dataclass
class Block:
    """Vectors of one unit of work, as read from their stored columns."""

    ids: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray
    codes: np.ndarray
    alignments: np.ndarray

    @classmethod
    def read(cls, table: pa.Table, width: int) -> Block:
        def matrix(name: str, kind: type, *shape: int) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(len(table), *shape)
        codes = matrix("codes", np.uint64, CODES, width // 64)
        return cls(table.column("vec_id").to_numpy(), table.column("label").to_numpy(),
                   matrix("numbers", np.int64, width), np.ascontiguousarray(codes.transpose(1, 2, 0)),
                   np.ascontiguousarray(matrix("alignments", np.float64, CODES + 1).T))

    def __post_init__(self):
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)

    def intervals(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of every row with a rotated anchor."""
        width, root = len(anchor), math.sqrt(len(anchor))
        low = anchor.min()
        step = (anchor.max() - low) / (2 ** PLANES - 1) or 1.0
        levels = np.rint((anchor - low) / step).astype(np.uint8)
        planes = np.packbits(levels[:, None] >> np.arange(PLANES) & 1, axis=0, bitorder="little").T.copy().view(np.uint64)
        rounded = np.abs(anchor - low - step * levels).sum() / root  # most that rounding moves one alignment
        total = (low + step * levels).sum()
        estimate, bits = np.zeros(len(self.ids)), np.empty(len(self.ids), np.uint64)
        counts = np.empty(len(self.ids), np.uint8)
        for code, ones, alignment in zip(self.codes, self.ones, self.alignments, strict=False):
            common = np.zeros(len(self.ids), np.uint32)
            for plane in planes[::-1]:  # the highest bit first
                common <<= 1
                for own, others in zip(plane, code, strict=True):
                    np.bitwise_and(others, own, out=bits)
                    common += np.bitwise_count(bits, out=counts)
            along = (2 * (step * common + low * ones) - total) / root  # anchor along this code
            estimate += alignment * along
        # What is left over stands at right angles to the last code.
        length = anchor @ anchor
        across = np.sqrt(np.maximum(length - np.maximum(np.abs(along) - rounded, 0) ** 2, 0))
        error = across * self.alignments[CODES] + rounded * self.alignments[:CODES].sum(axis=0)
        error += 1e-9 * math.sqrt(length) * self.alignments.sum(axis=0) + 1e-6  # floating-point error
        return estimate - error, estimate + error

    def best(self, bounds: tuple[np.ndarray, np.ndarray], allowed: np.ndarray, numbers: np.ndarray,
             most: int, low: float = -math.inf, high: float = math.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the `most` allowed rows with the highest scores from low to high."""
        least, greatest = bounds
        sure = least[allowed & (least >= low) & (greatest <= high)]
        if len(sure) >= most:
            low = max(low, np.partition(sure, -most)[-most])
        rows = np.flatnonzero(allowed & (greatest >= low) & (least <= high))
        scores = self.numbers[rows] @ numbers
        inside = (scores >= low) & (scores <= high)
        rows, scores = rows[inside], scores[inside]
        order = np.lexsort((self.ids[rows], -scores))[:most]
        return self.ids[rows[order]], scores[order]


def _stored(vectors: DataFrame, width: int) -> DataFrame:
    def run(batches):
        turn = rotation(width)
        for batch in batches:
            values = batch.column("numbers")
            sizes, flat = values.value_lengths().to_numpy(), values.flatten().to_numpy()
            numbers = np.zeros((batch.num_rows, width), np.int64)
            numbers[np.arange(width) < sizes[:, None]] = flat
            columns = (numbers, *encode(numbers, turn))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "anchor")),
                 *(pa.array([row.tobytes() for row in c], pa.binary()) for c in columns)], schema=_SCHEMA)
    return vectors.mapInArrow(run, "vec_id long, label long, anchor boolean, numbers binary, codes binary, "
                                   "alignments binary")


def _in_units(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], search: Callable,
              schema: str) -> DataFrame:
    """Let every block of anchors meet every block of rows once, spread over the cluster."""
    own, other = (F.expr(f"cast(pmod(xxhash64(vec_id), {n}) as int)") for n in blocks)
    each = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    left = anchors.withColumn("a", own).withColumn("r", each[1]).groupBy("a", "r")
    right = rows.withColumn("r", other).withColumn("a", each[0]).groupBy("a", "r")
    return left.cogroup(right).applyInArrow(search, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Find for every anchor and each of its positives the most similar rows of other labels.

    vectors: vec_id (unique), label, numbers (array of whole numbers); other columns are
    ignored. Rows with a null in any of these, also inside `numbers`, take no part; shorter
    vectors count as ending in zeros. Scores must fit in 64 bits. An anchor's positives are the
    `positives` other rows of its label with the highest scores; its negatives for one of them
    are the `negatives` best rows of other labels that score `percent` of that positive's score.
    Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score; an empty table gives none.

    Anchors meet all rows in blocks of bounded size, whatever their labels, so a frequent
    label or many equal vectors burden no single task.
    """
    known = vectors.where("vec_id is not null and label is not null and numbers is not null"
                          " and not exists(numbers, x -> x is null)").select(
        "vec_id", F.col("label").cast("long").alias("label"), is_anchor.alias("anchor"),
        F.col("numbers").cast("array<long>").alias("numbers"))
    size = known.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"),
                     F.max(F.size("numbers")).alias("width")).first()
    width = 64 * max(math.ceil((size.width or 0) / 64), 1)
    blocks = (max(math.ceil(size.anchors / ANCHORS), 1),
              max(math.ceil(size.rows / ROWS), vectors.sparkSession.sparkContext.defaultParallelism))
    stored = staged(_stored(known, width), "codes")
    anchors = stored.where("anchor").toDF(*stored.columns)  # columns of its own, to be told from all rows

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        near, found = Block.read(right, width), []
        own = Block.read(left, width)
        for anchor, label, numbers, turned in zip(own.ids, own.labels, own.numbers, own.numbers @ rotation(width),
                                                  strict=True):
            allowed = (near.labels == label) & (near.ids != anchor)
            found += [(anchor, *hit) for hit in zip(*near.best(near.intervals(turned), allowed, numbers, positives),
                                                    strict=True)]
        return _table(found, ["anchor_id", "vec_id", "score"])

    def ranked(found: DataFrame, key: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {most}")

    found = ranked(_in_units(anchors, stored, blocks, find_positives, "anchor_id long, vec_id long, score long"),
                   ["anchor_id"], positives)
    wanted = staged(found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("vec_id").alias("positive_ids"), F.collect_list("score").alias("scores")), "positives")

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        near, found = Block.read(right, width), []
        own = Block.read(left, width)
        for i, turned in enumerate(own.numbers @ rotation(width)):
            bounds, allowed = near.intervals(turned), near.labels != own.labels[i]
            for positive, score in zip(left.column("positive_ids")[i].as_py(), left.column("scores")[i].as_py(),
                                       strict=True):
                low, high = -(-percent[0] * score // 100), percent[1] * score // 100
                found += [(own.ids[i], positive, score, *hit) for hit in zip(
                    *near.best(bounds, allowed, own.numbers[i], negatives, low, high), strict=True)]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    found = _in_units(anchors.join(wanted, "vec_id"), stored, blocks, find_negatives,
                      "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return pa.table([pa.array(c) for c in columns], names=names)


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Add `numbers`, the components times `scale` rounded down, null if one is not finite."""
    return vectors.withColumn("numbers", F.expr(
        "if(exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity')), null, "
        f"transform(embedding, x -> floor({scale} * cast(x as double))))"))
