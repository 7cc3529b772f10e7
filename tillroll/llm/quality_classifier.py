"""Text quality from learnt vectors of words and of their parts.

Every word, pair of neighbouring words and sequence of 3 to 5 bytes inside a word is hashed
to a row of one table of vectors. A text is the mean of its rows; a softmax layer over that
mean gives the label. Table and layer are learnt together by stochastic gradient descent,
in shards of the labelled texts whose steps are averaged after each pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import byte_slices, staged
from tillroll.llm.words import ANY_CASE_BYTES, IS_SPACE, hash_words

BITS, WIDTH = 17, 8  # 2**17 vectors of 8 numbers, 4 MB
PART_SIZES = (3, 4, 5)
LABELLED_ROWS = 8_000  # most labelled documents that the model is fitted on
SHARD_ROWS, PASSES, RATE = 1_000, 5, 5.0
MOST_REPEATS = 10  # of each text within a pass; few labelled texts are read more often
_ROOM = np.uint32(32 - BITS)
_STEP = np.uint32(0x9E3779B1)
_BYTES = np.where(IS_SPACE, np.uint64(1), ANY_CASE_BYTES).astype(np.uint32)


@dataclass
class QualityModel:
    """vectors: one row per bucket; layer: a row of weights per label; bias: one per label."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls) -> QualityModel:
        start = np.random.default_rng(11).uniform(-1 / WIDTH, 1 / WIDTH, (1 << BITS, WIDTH))
        return cls(start.astype(np.float32), np.zeros((2, WIDTH)), np.zeros(2))


def feature_rows(texts: list[bytes | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Table rows of all texts by kind of feature, and where each text's rows start.

    Parts may take in the space before or after their word, which marks its edges. Letters
    beyond ASCII count as their bytes, A-Z as a-z. A text has the same rows whatever stands
    beside it.
    """
    data = b"\n" + b"\n".join(t or b"" for t in texts) + b"\n"
    sizes = np.cumsum([0] + [len(t or b"") + 1 for t in texts])  # from each text's leading newline
    raw = np.frombuffer(data, np.uint8)
    values, spaces = _BYTES[raw], np.concatenate(([0], np.cumsum(IS_SPACE[raw])))
    found, hashes = [], values
    for size in range(2, max(PART_SIZES) + 1):
        n = len(raw) - size + 1
        if n < 1:
            break
        hashes = hashes[:n] * _STEP + values[size - 1:]
        if size in PART_SIZES:
            at = np.flatnonzero(spaces[size - 1:size - 1 + n] == spaces[1:1 + n])  # no space inside
            mixed = (hashes[at] ^ (hashes[at] >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * size)
            found.append((mixed >> _ROOM, np.searchsorted(at, sizes)))
    words, starts, _ = hash_words(data)
    bounds = np.searchsorted(starts, sizes)
    found.append(((words >> np.uint64(64 - BITS)).astype(np.uint32), bounds))
    inside = np.ones(max(len(words) - 1, 0), bool)  # pairs do not cross texts
    inside[bounds[(bounds > 0) & (bounds < len(words))] - 1] = False
    at = np.flatnonzero(inside)
    pairs = np.where(words[at] == words[at + 1], np.uint64(0),  # any word said twice
                     words[at] * np.uint64(0x9E3779B97F4A7C15) + words[at + 1])
    found.append(((pairs >> np.uint64(64 - BITS)).astype(np.uint32), np.searchsorted(at, bounds)))
    return found


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def descend(model: QualityModel, texts: list[bytes | None], labels: list[int], rate: float) -> np.ndarray:
    """One step per text on `model`, in place; returns which table rows moved."""
    kinds, moved = feature_rows(texts), np.zeros(1 << BITS, bool)
    for i, label in enumerate(labels):
        rows, counts = np.unique(np.concatenate([f[b[i]:b[i + 1]] for f, b in kinds]), return_counts=True)
        share = (counts / max(counts.sum(), 1)).astype(np.float32)
        mean = share @ model.vectors[rows]
        error = _softmax(model.layer @ mean + model.bias)
        error[label] -= 1
        back = (error @ model.layer).astype(np.float32)
        model.layer -= rate * np.outer(error, mean)
        model.bias -= 0.1 * rate * error
        model.vectors[rows] -= rate * share[:, None] * back
        moved[rows] = True
    return moved


def _averaged(model: QualityModel, steps: list) -> QualityModel:
    """`model` moved by the mean step of each part, over the shards in which it moved."""
    total, times = np.zeros_like(model.vectors), np.zeros((1 << BITS, 1), np.float32)
    layer, bias = np.zeros_like(model.layer), np.zeros_like(model.bias)
    for step in steps:
        rows = np.frombuffer(step.rows, np.int32)
        total[rows] += np.frombuffer(step.vectors, np.float32).reshape(-1, WIDTH)
        times[rows] += 1
        layer += np.frombuffer(step.layer).reshape(layer.shape) / len(steps)
        bias += np.frombuffer(step.bias) / len(steps)
    return QualityModel(model.vectors + total / np.maximum(times, 1), model.layer + layer, model.bias + bias)


def _one_pass(known: DataFrame, model: QualityModel, rate: float, repeats: int) -> QualityModel:
    """Let every shard take its steps from the same model, and average them."""
    sent = known.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = sent.value
        own = QualityModel(start.vectors.copy(), start.layer.copy(), start.bias.copy())
        moved = np.zeros(1 << BITS, bool)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                for _ in range(repeats):
                    moved |= descend(own, part.column("text").to_pylist(), part.column("quality").to_pylist(), rate)
        rows = np.flatnonzero(moved).astype(np.int32)
        steps = {"rows": rows, "vectors": own.vectors[rows] - start.vectors[rows],
                 "layer": own.layer - start.layer, "bias": own.bias - start.bias}
        yield pa.RecordBatch.from_pydict({k: pa.array([v.tobytes()], pa.binary()) for k, v in steps.items()})

    steps = (known.repartition("shard").sortWithinPartitions("shard", "order").groupBy("shard")
             .applyInArrow(learn, "rows binary, vectors binary, layer binary, bias binary"))
    moved = _averaged(model, steps.collect())  # a row per shard, none larger than the model
    sent.destroy()
    return moved


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> QualityModel:
    """Learn from `labels` (doc_id, quality 0 or 1) to score the texts of `docs`.

    At most `max_rows` labelled documents, chosen by a hash of doc_id, are used, each with
    its whole text. Rows with a null doc_id or label are ignored; without labels every
    score is one half. No task and not the driver holds the texts together.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)")
              .select("doc_id", F.col("quality").cast("int").alias("quality"),
                      F.xxhash64("doc_id", F.lit(17)).alias("order"))
              .orderBy("order", "doc_id").limit(max_rows))
    known = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        F.broadcast(chosen), "doc_id")  # max_rows small rows
    known = staged(known.select("text", "quality", "order"), "labelled")
    rows = max(known.count(), 1)
    known = known.withColumn("shard", F.expr(f"pmod(order, {math.ceil(rows / SHARD_ROWS)})"))
    repeats = min(max(LABELLED_ROWS // rows, 1), MOST_REPEATS)
    model = QualityModel.untrained()
    for i in range(PASSES):
        model = _one_pass(known, model, RATE * (1 - i / PASSES), repeats)
    return model


def quality_of(texts: list[bytes | None], model: QualityModel) -> np.ndarray:
    """Probability of label 1 for each text.

    The layer is applied to the table once instead of to every text's mean, which gives
    the same scores.
    """
    table = model.vectors @ (model.layer[1] - model.layer[0]).astype(np.float32)
    total, count = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for rows, bounds in feature_rows(texts):
        own = np.diff(bounds)
        full = np.flatnonzero(own)
        if len(full):
            total[full] += np.add.reduceat(table[rows].astype(np.float64), bounds[:-1][full])
        count += own
    scores = total / np.maximum(count, 1) + model.bias[1] - model.bias[0]
    return 1 / (1 + np.exp(-np.clip(scores, -40, 40)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, quality from 0 to 1) of every row of `docs`, from its whole text.

    Null and empty texts get the score of the labels' shares alone; repeated rows get one
    row each; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(quality_of(part.column("text").to_pylist(), sent.value))],
                    names=["doc_id", "quality"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, quality double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labels, by crc32 of doc_id, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = "pmod(crc32(cast(cast(doc_id as string) as binary)), 4) = 2"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"not ({held_out})")
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", F.expr(held_out).alias("held_out"), F.col("quality").alias("score"),
        F.when(F.col("quality") >= 0.7, 1).otherwise(0).alias("predicted"))
