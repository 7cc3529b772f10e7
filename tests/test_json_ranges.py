"""One JSON document read by many tasks gives the rows that a plain parser finds."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest

from tillroll.sources import json_table
from tillroll.sources.json_ranges import read_json_pieces
from tillroll.sources.json_table import read_json_table

# Made-up cells that hold everything the document's own marks are made of.
CELLS = ["plain", "", ",", '","', '"', "\\", '\\"', "a\\\\", "{", "}}", "[1,2],", "été", "x\ny", '},"b":{"0":"', None, "word " * 60]


def made_up_table(rows):
    rng = random.Random(3)
    return [{c: rng.choice(CELLS) for c in ("first", 'the "second"', "c,d")} for _ in range(rows)]


@pytest.fixture()
def small_ranges(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("indent", [None, 1])
@pytest.mark.parametrize("layout", ["columns", "rows"])
def test_ranges_give_every_row_once(spark, scratch_dir, small_ranges, layout, indent):
    rows = made_up_table(900)
    table = rows if layout == "rows" else {c: {str(i): r[c] for i, r in enumerate(rows)} for c in rows[0]}
    Path(f"{scratch_dir}/doc.json").write_text(json.dumps(table, indent=indent) + "\n", encoding="utf-8")
    assert read_json_pieces(spark, scratch_dir).select("start").distinct().count() > 20
    found = read_json_table(spark, scratch_dir)
    assert found.columns == list(rows[0])
    assert sorted(map(tuple, found.collect()), key=repr) == sorted((tuple(r.values()) for r in rows), key=repr)


def test_many_documents_of_both_layouts(spark, scratch_dir, small_ranges):
    for i in range(12):
        rows = [{"a": f"{i}-{j}", "b": str(j)} for j in range(i * 20)]
        table = rows if i % 2 else {c: {str(j): r[c] for j, r in enumerate(rows)} for c in "ab"}
        Path(f"{scratch_dir}/{i}.json").write_text(json.dumps(table))
    found = read_json_table(spark, scratch_dir)
    assert sorted(map(tuple, found.collect())) == sorted((f"{i}-{j}", str(j)) for i in range(12) for j in range(i * 20))


def test_rows_are_put_together_in_parts_that_grow_in_number(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(json_table, "TEXT_PER_TASK", 1000, raising=False)
    rows = made_up_table(900)
    text = json.dumps({c: {str(i): r[c] for i, r in enumerate(rows) if i % 9 or c == "first"} for c in rows[0]})
    Path(f"{scratch_dir}/doc.json").write_text(text)
    found = read_json_table(spark, scratch_dir)
    assert found.rdd.getNumPartitions() >= len(text) // 1000
    expected = [tuple(v if i % 9 or c == "first" else None for c, v in r.items()) for i, r in enumerate(rows)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_cells_carry_the_number_of_their_document(spark, scratch_dir, small_ranges):
    """Documents that use the same row labels keep their rows apart, null and missing cells included."""
    for name in ("one", "two", "three"):
        table = {"a": {str(i): f"{name} {i}" for i in range(200)}, "b": {str(i): None if i % 3 else name for i in range(150)}}
        Path(f"{scratch_dir}/{name}.json").write_text(json.dumps(table))
    pieces = read_json_pieces(spark, scratch_dir)
    assert {r.document for r in pieces.select("document").distinct().collect()} == {0, 1, 2}
    expected = [(f"{n} {i}", n if i < 150 and i % 3 == 0 else None) for n in ("one", "two", "three") for i in range(200)]
    assert sorted(map(tuple, read_json_table(spark, scratch_dir).collect()), key=repr) == sorted(expected, key=repr)
