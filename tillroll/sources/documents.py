"""Tables extracted from many documents (for example PDF files) in parallel.

Each task extracts the tables of its own documents; the rows are stacked by column name, a
column missing from a table being null. The extractor is a per-document function, run on the
executors: extractor(content: bytes) -> iterable of (page number, rows as {column: text}).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Extractor = Callable[[bytes], Iterable[tuple[int, list[dict[str, str | None]]]]]

CELLS_SCHEMA = "path string, page int, table int, row int, cells map<string,string>"

PDF_SIGNATURE = b"%PDF-"

_PAGE_CONTENT = re.compile(rb"/Length\s+(\d+)[^>]*>>\s*stream\r?\n")
_NUMBER = rb"([-+]?\d*\.?\d+)\s+"
# What a page draws: rectangles (x, y, width, height), text positions and texts.
_DRAWN = re.compile(4 * _NUMBER + rb"re\b|" + 2 * _NUMBER + rb"Td\b|\(((?:\\.|[^\\)])*)\)\s*Tj", re.S)
_TOUCHING = 0.5  # points between the edges of neighbouring cells, at most


def ruled_tables(content: bytes) -> Iterator[tuple[int, list[dict[str, str | None]]]]:
    """Tables of a PDF file whose cells are ruled rectangles, from uncompressed page content.

    Cells that touch form a table, and its first row names the columns. Empty cells are null;
    text outside cells is left out. Anything but a PDF file gives no tables.
    """
    if not content.startswith(PDF_SIGNATURE):
        return
    for page, found in enumerate(_PAGE_CONTENT.finditer(content), start=1):
        boxes, texts, place = [], [], (0.0, 0.0)
        for mark in _DRAWN.finditer(content[found.end():found.end() + int(found[1])]):
            if mark[1]:
                x, y, width, height = map(float, mark.group(1, 2, 3, 4))
                boxes.append((x, y, x + width, y + height))
            elif mark[5]:
                place = float(mark[5]), float(mark[6])
            else:
                texts.append((*place, re.sub(rb"\\(.)", rb"\1", mark[7], flags=re.S).decode("latin-1")))
        if boxes:
            for rows in _tables_of_page(np.array(boxes), texts):
                yield page, rows


def _tables_of_page(boxes: np.ndarray, texts: list[tuple[float, float, str]]
                    ) -> Iterator[list[dict[str, str | None]]]:
    left, low, right, high = boxes.T
    cell_text: dict[int, str] = {}
    for x, y, text in texts:
        around = np.flatnonzero((left <= x) & (x < right) & (low <= y) & (y < high))
        if len(around) and text:
            cell_text[int(around[0])] = text
    touch = ((left[:, None] <= right + _TOUCHING) & (left <= right[:, None] + _TOUCHING)
             & (low[:, None] <= high + _TOUCHING) & (low <= high[:, None] + _TOUCHING))
    # Each cell takes the least number among its neighbours until whole tables share one.
    table = np.arange(len(boxes))
    while True:
        least = np.where(touch, table, len(boxes)).min(axis=1)
        if (least == table).all():
            break
        table = least
    for number in np.unique(table):
        lines: dict[float, dict[float, str | None]] = {}
        for cell in np.flatnonzero(table == number):
            lines.setdefault(round(low[cell], 1), {})[round(left[cell], 1)] = cell_text.get(int(cell))
        header, *rows = [lines[y] for y in sorted(lines, reverse=True)]
        yield [{header[x]: text for x, text in row.items() if header.get(x)} for row in rows]


def extract_cells(documents: DataFrame, extractor: Extractor) -> DataFrame:
    """(path, page, table, row, cells) for every table row of every (path, content)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = [(path, page, table, row, cells)
                        for table, (page, records) in enumerate(extractor(bytes(content)))
                        for row, cells in enumerate(records)]
                yield pd.DataFrame(rows, columns=["path", "page", "table", "row", "cells"])

    return documents.select("path", "content").mapInPandas(run, CELLS_SCHEMA)


def stack_document_tables(documents: DataFrame, extractor: Extractor = ruled_tables,
                          columns: list[str] | None = None) -> DataFrame:
    """Every table of every document (path, content), stacked by column name.

    With `columns` given, the result is one lazy plan; without it, the extracted cells
    are checkpointed (when the session names a checkpoint folder) and the column names
    collected from them, in order of their average position in the tables.
    """
    cells = extract_cells(documents, extractor)
    if columns is None:
        # Finding the column names is a second pass over the cells; checkpoint them so
        # each document is extracted once (the extractor is the costly part).
        if documents.sparkSession.sparkContext.getCheckpointDir():
            cells = cells.checkpoint(eager=True)
        keys = (cells.select(F.posexplode(F.map_keys("cells")).alias("_pos", "_key"))
                     .groupBy("_key").agg(F.avg("_pos").alias("_pos"))
                     .orderBy("_pos", "_key").collect())
        columns = [k["_key"] for k in keys]
    return cells.select([F.col("cells").getItem(c).alias(c) for c in columns])


def read_document_tables(spark: SparkSession, path: str, extractor: Extractor = ruled_tables,
                         columns: list[str] | None = None) -> DataFrame:
    """The stacked tables of every document file matching `path`."""
    return stack_document_tables(spark.read.format("binaryFile").load(path), extractor, columns)
