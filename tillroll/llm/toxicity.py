"""Toxicity scores of whole texts, read through their disguises."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import byte_slices
from tillroll.llm.deobfuscation import letter_model, plain_word
from tillroll.llm.words import EXACT_BYTES, hash_words, segment_hashes

BUCKETS = 1 << 20  # of hashed word parts
LABELLED_ROWS = 20_000  # most labelled documents that the classifier is fitted on
CACHED_WORDS = 800_000  # word scores a Python worker remembers, about 13 MB
CLEAR = 2.5  # log odds from which a word counts as toxic on its own
FEATURES = 6


def word_parts(words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed parts of words, as pairs (word positions, bucket of their next part).

    Parts are beginnings of 3 to 8 bytes, whole words, and any 5 bytes in a row.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    raw = np.frombuffer(b"".join(words), np.uint8)
    starts = np.cumsum(lengths) - lengths
    windows = np.maximum(lengths - 4, 0)
    inside = np.repeat(np.arange(len(words)), windows)
    skip = np.arange(len(inside)) - np.repeat(np.cumsum(windows) - windows, windows)
    ranges = [(np.flatnonzero(lengths), 0, None, 0), (inside, skip, 5, 9)]
    ranges += [(np.flatnonzero(lengths >= k), 0, k, k) for k in range(3, 9)]
    hashed = []
    for own, skip, size, kind in ranges:
        at = starts[own] + skip
        ends = at + (lengths[own] if size is None else size)
        hashed.append((own, segment_hashes(raw, at, ends, EXACT_BYTES) + np.uint64(kind)))
    return [(own, (h % np.uint64(BUCKETS)).astype(np.int64)) for own, h in hashed if len(own)]


@dataclass
class ToxicityModel:
    """letters: trigram model; parts: log odds per bucket; logistic: feature weights."""

    letters: np.ndarray
    parts: np.ndarray | None = None
    logistic: np.ndarray | None = None
    name: str = field(default_factory=lambda: uuid.uuid4().hex)


class _Reader:
    """Words of texts in plain form, each distinct one restored once while it is cached."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.known, self.values = np.zeros(0, np.uint64), np.zeros(0)

    def _apart(self, data: bytes, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray):
        """Words whose letters stand apart: runs of three or more one-letter words."""
        text = np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
        run = np.concatenate(([0], np.where(ends - starts == 1, text, 0), [0]))  # ends with its text
        edge = run[1:] != run[:-1]
        for a, b in zip(np.flatnonzero(edge & (run[1:] > 0)), np.flatnonzero(edge & (run[:-1] > 0)), strict=True):
            if b - a > 2:
                yield run[a + 1] - 1, data[starts[a]:ends[b - 1]].translate(None, b" \t\r\n")

    def read(self, texts: list[bytes | None]):
        """(distinct raw words, index per word, word bounds per text, extra (text, word))."""
        data = b"\n".join(t or b"" for t in texts)
        hashes, starts, ends = hash_words(data)
        sizes = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
        bounds = np.searchsorted(starts, sizes)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        words = [data[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        return distinct, words, which, bounds, list(self._apart(data, starts, ends, bounds))

    def scores(self, keys: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Greatest log odds among each word's parts; 0 if none speaks for toxicity.

        `keys` are the words' hashes in ascending order.
        """
        if len(self.known) > CACHED_WORDS:
            self.clear()
        at = np.searchsorted(self.known, keys)
        new = np.flatnonzero(np.append(self.known, keys[-1:] + np.uint64(1))[at] != keys)
        found = self.part_scores([plain_word(words[i], self.model.letters) for i in new.tolist()])
        self.known = np.insert(self.known, at[new], keys[new])
        self.values = np.insert(self.values, at[new], found)
        return self.values[np.searchsorted(self.known, keys)]

    def part_scores(self, words: list[bytes]) -> np.ndarray:
        best = np.zeros(len(words))
        for own, buckets in word_parts(words):
            np.maximum.at(best, own, self.model.parts[buckets])
        return best

    def features(self, texts: list[bytes | None]) -> np.ndarray:
        keys, words, which, bounds, apart = self.read(texts)
        each = self.scores(keys, words)[which]
        n = np.diff(bounds)
        out = np.zeros((len(texts), FEATURES))
        full = np.flatnonzero(n)
        if len(full):
            at = bounds[:-1][full]
            out[full, 0] = np.add.reduceat(each, at)
            out[full, 1] = np.maximum.reduceat(each, at)
            out[full, 2] = np.add.reduceat((each > CLEAR).astype(float), at)
        for (doc, _), score in zip(apart, self.part_scores(
                [plain_word(w, self.model.letters) for _, w in apart]), strict=True):
            out[doc, 0] += score
            out[doc, 1] = max(out[doc, 1], score)
            out[doc, 2] += score > CLEAR
        out[:, 3] = 10 * out[:, 0] / np.maximum(n, 10)
        out[:, 0], out[:, 2], out[:, 4] = np.log1p(out[:, 0]), np.log1p(out[:, 2]), np.log1p(n)
        out[:, 5] = 1
        return out


def _part_counts(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label each part occurs."""
    reader, counts = _Reader(model.value), np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for part in byte_slices(batch, "text"):
            _, words, which, bounds, apart = reader.read(part.column("text").to_pylist())
            plain = [plain_word(w, model.value.letters) for w in words + [w for _, w in apart]]
            parts = word_parts(plain)
            owner = np.concatenate([own for own, _ in parts] or [np.zeros(0, np.int64)])
            buckets = np.concatenate([b for _, b in parts] or [np.zeros(0, np.int64)])
            order = np.argsort(owner, kind="stable")
            owner, buckets = owner[order], buckets[order]
            span = np.searchsorted(owner, np.arange(len(plain) + 1))
            extra = {}
            for i, (doc, _) in enumerate(apart):
                extra.setdefault(doc, []).append(len(words) + i)
            for doc, toxic in enumerate(part.column("toxic").to_pylist()):
                own = np.unique(which[bounds[doc]:bounds[doc + 1]]).tolist() + extra.get(doc, [])
                if own:
                    counts[toxic, np.unique(np.concatenate(
                        [buckets[span[w]:span[w + 1]] for w in own]))] += 1
    at = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])],
                                     names=["part", "clean", "toxic"])


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last column is the constant."""
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 0.5
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (y - p) - ridge @ weights)
        weights = weights + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic) which restored words mark toxic texts of `docs`.

    The letter model counts every text. The classifier is fitted on at most `max_rows`
    labelled documents, chosen by a hash of doc_id: three quarters give the log odds of
    word parts, the rest calibrate the score. Rows with a null doc_id or label are ignored.
    Without labels every score is about one half.
    """
    context = docs.sparkSession.sparkContext
    model = ToxicityModel(letter_model(docs))
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"),
                      F.xxhash64("doc_id", F.lit(3)).alias("order"))
              .orderBy("order", "doc_id").limit(max_rows))
    known = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        F.broadcast(chosen), "doc_id")  # max_rows small rows
    letters = context.broadcast(model)

    counts = (known.where("pmod(order, 4) > 0").select("text", "toxic")
              .mapInArrow(lambda b: _part_counts(letters, b), "part long, clean long, toxic long"))
    sizes = dict(chosen.where("pmod(order, 4) > 0").groupBy("toxic").count().collect())
    # Log odds less one standard error, so that rare parts need a clear difference.
    odds = (f"ln((toxic + 0.5) / {sizes.get(1, 0) + 1.0}) - ln((clean + 0.5) / {sizes.get(0, 0) + 1.0})"
            " - sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))")
    model.parts = np.zeros(BUCKETS, np.float32)
    weighed = counts.groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    for part, weight in weighed.where("toxic > 2").select("part", F.expr(odds).alias("w")).where(
            "w > 0").collect():  # at most one row per bucket
        model.parts[part] = weight

    shared = context.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(shared.value)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                rows = reader.features(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.array(rows.tolist(), pa.list_(pa.float64()))],
                    names=["toxic", "features"])

    rows = (known.where("pmod(order, 4) = 0").select("text", "toxic")
            .mapInArrow(measure, "toxic int, features array<double>").collect())
    model.logistic = _logistic_fit(np.array([r.features for r in rows]).reshape(-1, FEATURES),
                                   np.array([r.toxic for r in rows], float))
    return model


_readers: dict[str, _Reader] = {}


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, from 0 to 1, to every row of `docs` (a column of that name is replaced).

    Null and empty texts get the score of a text without words. No shuffle; memory per
    task is bounded by the slice of texts at work and the cache of word scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = model.name
    kept = [c for c in docs.columns if c not in ("toxicity", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _readers:  # later tasks of this worker find the cache warm
            _readers.clear()
            _readers[name] = _Reader(shared.value)
        reader = _readers[name]
        for batch in batches:
            for part in byte_slices(batch, "text"):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                logits = reader.features(texts) @ shared.value.logistic
                scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), part.column("text"), pa.array(scores)],
                    names=[*kept, "text", "toxicity"])

    schema = docs.select(*kept, "text", F.expr("cast(null as double)").alias("toxicity")).schema
    return docs.select(*kept, "text").mapInArrow(run, schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels that may be learnt from: a fifth, by crc32 of doc_id, is held out."""
    return labels.where("pmod(crc32(cast(cast(doc_id as string) as binary)), 5) != 0")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.expr("pmod(crc32(cast(cast(doc_id as string) as binary)), 5) = 0").alias("held_out"),
        F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= 0.5, 1).otherwise(0).alias("predicted"))
