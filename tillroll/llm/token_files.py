"""Token sequences of equal length in Arrow files, for memory-mapped random access.

A folder holds pairs of files. `<name>.arrow` has one row per sequence: `tokens`, a
fixed-size list of ids, and `mask`, true for ids and false for padding at the end of the file.
`<name>.docs.arrow` says where each document lies in that file (doc_id, start, length).
Documents follow each other in ascending doc_id order, across sequence bounds.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import byte_slices, shared_path, staged
from tillroll.llm.words import ANY_CASE_BYTES, IS_SPACE, TokenCache, cached_tokens, mark_cuts

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256  # sequences per record batch: 2 MB of ids at the default length
CACHED_WORDS = 2_000_000  # encoded words a Python worker remembers, about 60 MB
TOKENIZER_FILE = "word_bpe_49k.json"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def sequence_schema(length: int, largest_id: int) -> pa.Schema:
    """Ids take two bytes where the vocabulary allows it, masks one bit."""
    kind = pa.uint16() if largest_id < 1 << 16 else pa.int32()
    return pa.schema([("tokens", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Packs arrays of ids into the sequences of one file, a batch in memory at a time."""

    def __init__(self, sink, length: int, largest_id: int):
        self.length, self.schema = length, sequence_schema(length, largest_id)
        self.kind = self.schema.field("tokens").type.value_type.to_pandas_dtype()
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= self.length * BATCH_SEQUENCES:
            ids = np.concatenate(self.waiting)
            full = self.length * BATCH_SEQUENCES
            cut = len(ids) // full * full
            for at in range(0, cut, full):
                self._write(ids[at:at + full], full)
            self.waiting, self.size = [ids[cut:]], len(ids) - cut

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        self.writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(ids.astype(self.kind)), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.waiting)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()


class SequenceFile:
    """Random access to a file's sequences and to ranges of its ids, without copying batches."""

    def __init__(self, folder: str, name: str):
        system, root = open_folder(folder)
        path = f"{root}/{name}.arrow"
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self.length = self.reader.schema.field("tokens").type.list_size
        self.last = (-1, None)

    def _batch(self, i: int) -> np.ndarray:
        if self.last[0] != i:
            self.last = (i, self.reader.get_batch(i).column("tokens").flatten().to_numpy())
        return self.last[1]

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence i."""
        batch = self.reader.get_batch(i // BATCH_SEQUENCES)
        at = slice(i % BATCH_SEQUENCES * self.length, (i % BATCH_SEQUENCES + 1) * self.length)
        return (batch.column("tokens").flatten().to_numpy()[at],
                batch.column("mask").flatten().to_numpy(zero_copy_only=False)[at])

    def ids(self, start: int, length: int) -> np.ndarray:
        """Ids start to start + length of the file, across sequences and batches."""
        full, parts = self.length * BATCH_SEQUENCES, []
        while length:
            part = self._batch(start // full)[start % full:start % full + length]
            parts.append(part)
            start, length = start + len(part), length - len(part)
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


_encoders: dict[str, tuple] = {}


def _encode(texts: list[bytes | None], tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and where each text's ids start; words are encoded once while cached.

    The vocabulary ignores case and drops white space before merging, so no token crosses it.
    """
    if tokenizer not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer
        encoder = Tokenizer.from_str(tokenizer)
        encoder.encode_special_tokens = True
        _encoders.clear()
        _encoders[tokenizer] = (encoder, TokenCache(CACHED_WORDS))
    encoder, cache = _encoders[tokenizer]

    def encode_new(words: list[bytes]) -> list[bytes]:
        found = encoder.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    data = b"\n".join(t or b"" for t in texts) + b"\n"
    raw = np.frombuffer(data, np.uint8)
    space = np.concatenate(([True], IS_SPACE[raw]))
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    marks = mark_cuts(raw)
    starts, ends = (np.sort(np.concatenate((x, marks))) for x in (starts, ends))
    ids, at = cached_tokens(raw, starts, ends, cache, encode_new, ANY_CASE_BYTES)
    sizes = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    return ids, at[np.searchsorted(starts, sizes)]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode every text, end each document with `end_id`, and write the folder's files.

    docs needs a unique doc_id and text (null counts as empty); `tokenizer` is the JSON text
    of a tokenizer whose words are divided by white space. Returns the files written:
    name, first_id, n_tokens and start, the number of ids in files before it. Each task
    writes its own range of doc_id under a new name, and only files of tasks that ended
    well are listed, so lost or repeated tasks do no harm.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary file

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        writer, name, first, total = None, uuid.uuid4().hex, None, 0
        largest = max(end_id, max(json.loads(shared.value)["model"]["vocab"].values()),
                      *(t["id"] for t in json.loads(shared.value)["added_tokens"]), 0)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])
        for batch in batches:
            for part in byte_slices(batch, "text"):
                if writer is None:
                    system.create_dir(root, recursive=True)
                    sink = system.open_output_stream(f"{root}/{name}.arrow")
                    index_sink = system.open_output_stream(f"{root}/{name}.docs.arrow")
                    writer, index = SequenceWriter(sink, length, largest), pa.ipc.new_file(index_sink, schema)
                    first = part.column("doc_id")[0].as_py()
                ids, bounds = _encode(part.column("text").to_pylist(), shared.value)
                ended = np.insert(ids, bounds[1:], end_id)
                starts = bounds + np.arange(len(bounds)) + total
                writer.add(ended)
                index.write_batch(pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(starts[:-1]), pa.array(np.diff(starts))],
                    schema=schema))
                total += len(ended)
        if writer is not None:
            writer.close()
            index.close()
            sink.close()
            index_sink.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([first]), pa.array([total])],
                                             names=["name", "first_id", "n_tokens"])

    ordered = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = staged(ordered.mapInArrow(write, "name string, first_id long, n_tokens long"), "token-files")
    rows, start = [], 0
    for name, first, n in files.orderBy("first_id").collect():  # one row per file
        rows.append((name, first, n, start))
        start += n
    return docs.sparkSession.createDataFrame(rows, "name string, first_id long, n_tokens long, start long")


def _documents(folder: str, name: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of a file's documents: doc_id, start and length in the file, and their ids."""
    system, root = open_folder(folder)
    sequences = SequenceFile(folder, name)
    with system.open_input_file(f"{root}/{name}.docs.arrow") as source:
        index = pa.ipc.open_file(source)
        for i in range(index.num_record_batches):
            docs, starts, lengths = index.get_batch(i).columns
            lengths = lengths.to_numpy()
            yield docs, starts.to_numpy(), lengths, sequences.ids(starts[0].as_py(), int(lengths.sum()))


def _read_files(files: DataFrame, folder: str, make: Callable, schema: str) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offset in zip(*(batch.column(c).to_pylist() for c in ("name", "start")), strict=True):
                for docs, starts, lengths, ids in _documents(folder, name):
                    yield pa.RecordBatch.from_pydict({"doc_id": docs, "start": starts + offset,
                                                      **make(lengths, ids)})

    return files.select("name", "start").repartition("name").mapInArrow(read, schema)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Each document's ids from the files: doc_id, start (over all files) and token_ids."""
    def tokens(lengths: np.ndarray, ids: np.ndarray) -> dict:
        bounds = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        return {"token_ids": pa.ListArray.from_arrays(bounds, ids.astype(np.int32))}

    return _read_files(files, folder, tokens, "doc_id long, start long, token_ids array<int>")


def token_file_checksums(files: DataFrame, folder: str) -> DataFrame:
    """What the files hold of each document: doc_id, start, n_tokens and ids_crc32, the
    checksum of its ids as little-endian 32-bit integers."""
    def sums(lengths: np.ndarray, ids: np.ndarray) -> dict:
        ids, ends = ids.astype("<u4"), np.cumsum(lengths)
        return {"n_tokens": pa.array(lengths), "ids_crc32": pa.array(
            [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths, strict=True)], pa.int64())}

    return _read_files(files, folder, sums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files ended by id 1, and describe what the files hold."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    target = shared_path(spark, "token-sequences")
    files = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, target, end_id=1)
    return token_file_checksums(files, target)
