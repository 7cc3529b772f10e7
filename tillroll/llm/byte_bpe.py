"""Byte-level BPE: whole texts to token ids and back, merged on padded numpy matrices."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import byte_slices
from tillroll.llm.words import EXACT_BYTES, TokenCache, cached_tokens, mark_cuts

# How GPT-2-style vocabularies cut a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
NO_MERGE = np.iinfo(np.int32).max
CACHED_PARTS = 2_000_000  # encoded words a Python worker remembers, about 60 MB
# Bytes that cannot begin white space; letters that share a first byte with a wide space
# only make parts longer.
_NOT_SPACE = np.arange(256) > 0x20
_NOT_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_CELLS = 4_000_000  # matrix cells merged at a time
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged token's id."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(len(pairs) * 4 + 1))))
        size = 1 << self.bits
        self.keys = np.full(size, -1, np.int64)
        self.values = np.full(size, NO_MERGE, np.int32)
        slots = self._slots(pairs)
        while len(pairs):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = pairs[free]
            placed = self.keys[slots] == pairs
            self.values[slots[placed]] = merged[placed]
            pairs, merged = pairs[~placed], merged[~placed]
            slots = (slots[~placed] + 1) & (size - 1)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        scattered = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (scattered >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, or NO_MERGE; a negative id is padding and never merges."""
        pairs = left.astype(np.int64) << 32 | right
        slots = self._slots(pairs)
        keys = self.keys[slots]
        out = np.where(keys == pairs, self.values[slots], NO_MERGE)
        open_ = np.flatnonzero((keys != pairs) & (keys != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            keys = self.keys[slots[open_]]
            hit = keys == pairs[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (keys != -1)]
        out[(left < 0) | (right < 0)] = NO_MERGE
        return out


class ByteBpe:
    """Encoder and decoder for the ranks of one vocabulary (a token's id is its rank)."""

    def __init__(self, ranks_text: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, ranks_text.splitlines()) if token}
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        table = np.array(pairs, np.int64).reshape(-1, 2)
        self.pairs = PairTable(table[:, 0], table[:, 1].astype(np.int32))
        self.cache = TokenCache(CACHED_PARTS)

    def _merge(self, ids: np.ndarray, rows: np.ndarray, out: list[bytes]) -> None:
        """Merge every row's leftmost pair of least rank until no row has one.

        A merge shortens each row still at work by one cell, so dropping that cell from all
        of them keeps the matrix rectangular.
        """
        ranks = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(ids):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            each = np.arange(len(ids))
            least = ranks[each, at] if ranks.shape[1] else np.full(len(ids), NO_MERGE)
            done = least == NO_MERGE
            final = ids[done]
            raw, width = final.astype("<u4").tobytes(), 4 * ids.shape[1]
            ends = np.arange(len(final)) * width + 4 * (final >= 0).sum(axis=1)
            for i, (row, end) in enumerate(zip(rows[done].tolist(), ends.tolist(), strict=True)):
                out[row] = raw[i * width:end]
            ids, ranks, rows, at, least = (x[~done] for x in (ids, ranks, rows, at, least))
            if not len(ids):
                return
            each = np.arange(len(ids))
            ids[each, at] = least
            keep = np.ones(ids.shape, bool)
            keep[each, at + 1] = False
            ids = ids[keep].reshape(len(ids), -1)
            keep = np.ones(ranks.shape, bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(len(ids), -1)
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.pairs.find(ids[left, at[left] - 1], ids[left, at[left]])
            right = np.flatnonzero(at < ranks.shape[1])
            ranks[right, at[right]] = self.pairs.find(ids[right, at[right]], ids[right, at[right] + 1])

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as little-endian 32-bit integers; no merge crosses pieces."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        out: list[bytes] = [b""] * len(pieces)
        # Exact widths for short pieces; longer ones share a width a quarter apart at most.
        step = np.maximum(1, 1 << np.maximum(0, np.log2(np.maximum(lengths, 1)).astype(int) - 2))
        widths = -(-lengths // step) * step
        for width in np.unique(widths[lengths > 0]):
            bucket = np.flatnonzero(widths == width)
            for start in range(0, len(bucket), max(1, _CELLS // width)):
                rows = bucket[start:start + max(1, _CELLS // width)]
                raw = b"".join(pieces[r].ljust(width, b"\0") for r in rows)
                ids = self.byte_ids[np.frombuffer(raw, np.uint8)].reshape(len(rows), width)
                ids[np.arange(width) >= lengths[rows, None]] = -1
                self._merge(ids, rows, out)
        return out

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's ids start in it.

        Texts are cut before a space that a non-space follows, and between a letter and a
        mark: no piece of the split pattern crosses such a cut. A cut part that was met before, by its 64-bit hash, is
        taken from the cache.
        """
        raw = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = np.zeros(len(raw) + 1, bool)
        cut[:-2] = (raw[:-1] == 0x20) & _NOT_SPACE[raw[1:]]
        cut[bounds[1:][bounds[1:] > 0] - 1] = False  # what follows belongs to the next text
        cut[mark_cuts(raw)] = True
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        ids, starts = cached_tokens(raw, edges[:-1], edges[1:], self.cache, self._encode_parts,
                                    EXACT_BYTES)
        return ids, starts[np.searchsorted(edges, bounds)]

    def _encode_parts(self, parts: list[bytes]) -> list[bytes]:
        pieces = [SPLIT.findall(part.decode()) for part in parts]
        distinct = list(set().union(*pieces))
        ids = dict(zip(distinct, self.encode_pieces([p.encode() for p in distinct]), strict=True))
        return [b"".join([ids[p] for p in own]) if len(own) > 1 else ids[own[0]] for own in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the token ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


_codecs: dict[bytes, ByteBpe] = {}


def _codec(ranks_text: bytes) -> ByteBpe:
    """One codec per Python worker, so later tasks find its cache warm."""
    key = hashlib.sha256(ranks_text).digest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = ByteBpe(ranks_text)
    return _codecs[key]


def read_ranks(ranks_file: str | None = None) -> bytes:
    """The ranks file's text; without a path, the multilingual file in $TOKENIZER_DIR."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks_text: bytes, column: str = "text",
                     into: str = "token_ids") -> DataFrame:
    """Replace the text column by `into`, an array of token ids; other columns stay.

    Whole texts are encoded, without special tokens. A null or empty text gives an empty
    array. Work is per row without a shuffle; each distinct word is merged once per worker
    while it stays in a bounded cache.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(ranks_text)  # under 1 MB for 50,000 tokens
    others = [c for c in docs.columns if c not in (column, into)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for part in byte_slices(batch, column):
                ids, offsets = codec.encode([t or b"" for t in part.column(column).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others),
                     pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))], names=[*others, into])

    source = docs.select(*others, F.col(column).cast("binary").alias(column))
    schema = docs.select(*others, F.expr("array(0)").alias(into)).schema
    for field in schema:
        field.nullable = True
    return source.mapInArrow(run, schema)


def decode_documents(tokens: DataFrame, ranks_text: bytes, column: str = "token_ids",
                     into: str = "decoded") -> DataFrame:
    """Add `into`, the bytes that the token ids stand for; null arrays count as empty."""
    ranks = tokens.sparkSession.sparkContext.broadcast(ranks_text)
    kept = [c for c in tokens.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.select(kept).slice(start, 500)
                texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else b""
                         for ids in part.column(column)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=[*kept, into])

    schema = tokens.select(*kept, F.expr("cast(null as binary)").alias(into)).schema
    return tokens.select(*kept).mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks_text: bytes) -> DataFrame:
    """Encode whole texts and decode the ids again: doc_id, n_tokens, ids_sha256 (of the ids
    as little-endian 32-bit integers) and decoded_sha256 (of the bytes they stand for)."""
    ranks = docs.sparkSession.sparkContext.broadcast(ranks_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                ids, bounds = codec.encode([t or b"" for t in part.column("text").to_pylist()])
                each = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)),
                     pa.array([hashlib.sha256(x.astype("<u4")).hexdigest() for x in each], pa.string()),
                     pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in each], pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_ranks())
