"""Changes between table versions and histories of stores, on rows made up for the tests."""

from __future__ import annotations

import datetime
from collections import Counter

from tests.test_sources import body
from tillroll.plans.history import store_versions, version_changes
from tillroll.sinks.warehouse import Warehouse

COLUMNS = "id long, name string, n int"


def test_changes_respect_repeated_rows(spark, scratch_dir):
    old = [(1, "same", 1), (2, "gone", 1), (3, "a", 1), (4, "twice", 1), (4, "twice", 1), (5, None, None), (6, "x", 1), (6, "y", 1)]
    new = [(1, "same", 1), (3, "b", 1), (4, "twice", 1), (5, None, None), (6, "x", 1), (6, "z", 1), (7, "new", None), (7, "new", None)]
    warehouse = Warehouse(spark, scratch_dir)
    versions = [warehouse.replace("t", spark.createDataFrame(rows, COLUMNS)) for rows in (old, new)]
    warehouse.replace("t", spark.createDataFrame([], COLUMNS))  # a later version changes nothing
    found = {tuple(r)[:3]: tuple(r)[3:] for r in version_changes(warehouse, "t", "id", *versions).collect()}
    assert found == {(2, "gone", 1): ("removed", 1, 0), (3, "a", 1): ("changed", 1, 0), (3, "b", 1): ("changed", 0, 1),
                     (4, "twice", 1): ("changed", 2, 1), (6, "y", 1): ("changed", 1, 0), (6, "z", 1): ("changed", 0, 1),
                     (7, "new", None): ("added", 0, 2)}
    assert sum(a - b for _, b, a in found.values()) == len(new) - len(old) == sum(Counter(new).values()) - 8


def test_a_store_that_returns_to_an_earlier_state_gets_a_new_version(spark):
    day = lambda n: datetime.datetime(2023, 5, n, 12)
    rows = [(1, 200, body(1, "ST-1", "20"), day(1)), (1, 200, body(1, "ST-1", "20"), day(2)), (1, 500, None, day(3)),
            (1, 200, body(1, "ST-1", "21"), day(4)), (1, 200, body(1, "ST-1", "NULL"), day(5)),
            (1, 200, body(1, "ST-1", "20"), day(6)), (1, 200, body(1, "ST-1", "20"), day(6)), (2, 200, body(2, "ST-2", "7"), day(2))]
    table = spark.createDataFrame(rows[::-1], "store_number long, status_code int, body string, fetched_at timestamp")
    found = sorted((r.store_number, r.valid_from, r.valid_to, r.staff_numbers) for r in store_versions(table).collect())
    assert found == [(1, day(1), day(4), 20), (1, day(4), day(5), 21), (1, day(6), None, 20), (2, day(2), None, 7)]
