"""One JSON document read by many tasks.

Spark splits a text file into ranges of bytes at any one-character separator. Split at
double quotes, the parts of a JSON document are by turns outside and inside of strings, and
so are the ranges once it is known how many quotes stand before them. A first pass counts
quotes and brackets per range; a second cuts each range behind commas between table cells or
rows, which gives pieces that are JSON again. What lies between the outermost cuts of two
neighbouring ranges is put together at the end.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A quote ends a string, or begins one, unless an odd number of backslashes stands before it.
_ESCAPES = r"(^|[^\\])(\\\\)*\\$"
_STATE = "file string, start long, odd boolean, outside long, inside long, layout string"


def _parts(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("lineSep", '"').text(path)
            .select("value", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("start")))


def _by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Parts in order, cut where the file or the range changes."""
    for batch in batches:
        files, starts = batch.column("file").dictionary_encode(), batch.column("start").to_numpy()
        changes = np.flatnonzero((np.diff(files.indices.to_numpy()) != 0) | (np.diff(starts) != 0)) + 1
        for a, b in zip([0, *changes.tolist()], [*changes.tolist(), batch.num_rows], strict=True):
            if b > a:
                yield (files[a].as_py(), int(starts[a])), batch.column("value").slice(a, b - a)


def _read_parts(values: pa.Array, odd: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """For each part whether it is inside a string, by how many levels its brackets go deeper,
    and whether the next part is inside. `odd` tells whether the first one is.
    """
    real = ~np.asarray(pc.match_substring_regex(values, _ESCAPES))
    quotes = np.concatenate(([0], np.cumsum(real))) + odd
    deeper = sum(sign * np.asarray(pc.count_substring(values, mark)).astype(np.int64)
                 for mark, sign in (("{", 1), ("[", 1), ("}", -1), ("]", -1)))
    return quotes[:-1] % 2 == 1, deeper, bool(quotes[-1] % 2)


def _count_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per range: whether its quotes are odd in number, and how much deeper its brackets go if
    it starts outside and if it starts inside of a string.
    """
    found: dict[tuple, list] = {}
    for key, values in _by_range(batches):
        state = found.setdefault(key, [False, 0, 0, values[0].as_py().lstrip()[:1] if key[1] == 0 else None])
        inside, deeper, odd = _read_parts(values, state[0])
        state[0], state[1], state[2] = odd, state[1] + int(deeper[~inside].sum()), state[2] + int(deeper[inside].sum())
    rows = [(*key, *state) for key, state in found.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * 6, (
            pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.string()), strict=True)],
        names=["file", "start", "odd", "outside", "inside", "layout"])


def _range_states(rows: list) -> dict[tuple[str, int], tuple[bool, int, str]]:
    """(inside a string, depth, first character of the document) at the start of each range."""
    states, before = {}, None
    for row in sorted(rows, key=lambda r: (r.file, r.start)):
        if before != row.file:
            before, inside, depth, layout = row.file, False, 0, row.layout
        states[row.file, row.start] = (inside, depth, layout)
        depth += row.inside if inside else row.outside
        inside ^= row.odd
    return states


class _Cutter:
    """Cuts one range behind commas between cells or rows, as its parts come in."""

    def __init__(self, inside: bool, depth: int, layout: str):
        self.inside, self.depth = inside, depth
        self.wanted = 2 if layout == "{" else 1  # cells stand in a column in the table, rows in the table
        self.parts: list[str] = []  # what follows the last cut
        self.head: str | None = None  # what stands before the first cut
        self.column: str | None = None  # open at the last cut, as far as this range tells
        self.commas: dict[str, tuple[int, int]] = {}

    def _comma(self, part: str) -> tuple[int, int]:
        """Where the last comma of a part outside of strings is (-1: none), and how much deeper."""
        if part not in self.commas:
            at = part.rfind(",")
            deeper = sum(part.count(c, 0, max(at, 0)) * (1 if c in "{[" else -1) for c in "{[}]")
            if len(self.commas) > 10_000:
                self.commas.clear()
            self.commas[part] = at, deeper
        return self.commas[part]

    def feed(self, values: pa.Array) -> tuple[str | None, str] | None:
        """The column open at the start of the next complete piece, and the piece."""
        parts = self.parts + values.to_pylist()
        inside, deeper = _read_parts(pa.array(parts, pa.string()), self.inside)[:2]
        depth = self.depth + np.concatenate(([0], np.cumsum(np.where(inside, 0, deeper))))
        outer = np.flatnonzero(~inside).tolist()
        cuts = [i for i in outer if self._comma(parts[i])[0] >= 0 and depth[i] + self._comma(parts[i])[1] == self.wanted]
        self.parts = parts
        if not cuts:
            return None
        names = {}  # of columns, by the part that opens them
        for before, i in zip(outer[:-1], outer[1:], strict=True):
            if depth[i] == 1 and depth[i + 1] == 2 and self.wanted == 2:
                names[i] = '"'.join(parts[before + 1:i])

        def until(i: int, start: int = 0, skip: int = 0) -> str:
            return "".join(p + '"' for p in parts[start:i])[skip:] + parts[i][skip * (i == start):self._comma(parts[i])[0]]

        def opened(i: int) -> str | None:
            return next((names[o] for o in reversed(names) if o < i), self.column)

        first, last = cuts[0], cuts[-1]
        piece = None
        if self.head is None:
            self.head = until(first)
            if last > first:
                piece = opened(first), until(last, first, self._comma(parts[first])[0] + 1)
        else:
            piece = self.column, until(last)
        self.column = opened(last)
        self.parts = [parts[last][self._comma(parts[last])[0] + 1:], *parts[last + 1:]]
        self.inside, self.depth = False, self.wanted
        return piece

    def rest(self) -> str:
        return "".join(p + '"' for p in self.parts)


def _put_together(ranges: list, states: dict) -> tuple[list, list]:
    """Pieces (file, start, text) that reach over the ends of ranges, as whole JSON, and the column
    (file, start, column) that is open at each range's first cut.
    """
    pieces, columns = [], []
    ranges = sorted(ranges, key=lambda r: (r.file, r.start))
    for i, row in enumerate(ranges):
        layout = states[row.file, row.start][2]
        if not i or ranges[i - 1].file != row.file:
            open_text, text, column = "", "", None
        ends = i + 1 == len(ranges) or ranges[i + 1].file != row.file
        if row.head is not None:
            text = open_text + text + row.head + ("}}" if layout == "{" else "]")
            pieces.append((row.file, row.start, text))
            if layout == "{":
                column = json.dumps(list(json.loads(text))[-1])[1:-1]
            columns.append((row.file, row.start, column))
            text, column = "", column if row.column is None else row.column
            open_text = f'{{"{column}":{{' if layout == "{" else "["
        text += row.tail
        if ends:  # the last part has no quote behind it
            pieces.append((row.file, row.start + 1, open_text + text[:-1]))
    return pieces, columns


def read_json_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The document(s) at `path` as pieces that are JSON documents of the same layout.

    Returns document (a number, which takes less room beside each cell than a path), start and
    part, which order the pieces, and text. Documents are tables:
    {column: {row label: value}} or arrays of row objects. Every range of a document is read by
    a task of its own; one short row per range goes through the driver.
    """
    parts = _parts(spark, path)
    states = _range_states(parts.mapInArrow(_count_marks, _STATE).collect())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutters: dict[tuple, _Cutter] = {}
        count = 0
        for key, values in _by_range(batches):
            cutter = cutters.setdefault(key, _Cutter(*states[key]))
            piece = cutter.feed(values)
            if piece:
                count += 1
                yield _batch([(*key, count, *piece, None, None)])
        yield _batch([(*key, None, c.column, None, c.head, c.rest()) for key, c in cutters.items()])

    names = ["file", "start", "part", "column", "text", "head", "tail"]
    types = [pa.string(), pa.int64(), pa.int32(), *[pa.string()] * 4]

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)

    found = parts.mapInArrow(cut, "file string, start long, part int, column string, text string, head string, tail string")
    if spark.sparkContext.getCheckpointDir():
        found = found.checkpoint()  # read twice below
    between, columns = _put_together(found.where("part is null").collect(), states)
    layouts = {key: state[2] for key, state in states.items()}
    documents = {file: i for i, file in enumerate(sorted({file for file, _ in states}))}
    opened = spark.createDataFrame([(*c, layouts[c[:2]], documents[c[0]]) for c in columns],
                                   "file string, start long, first string, layout string, document int")
    whole = F.when(F.col("layout") == "{", F.concat(F.lit('{"'), F.coalesce("column", "first"), F.lit('":{'), "text", F.lit("}}"))
                   ).otherwise(F.concat(F.lit("["), "text", F.lit("]")))
    return found.where("part is not null").join(F.broadcast(opened), ["file", "start"]).select(
        "document", "start", "part", whole.alias("text")).union(
        spark.createDataFrame([(documents[f], s, 0, t) for f, s, t in between], "document int, start long, part int, text string"))
