"""Reports over wide sales against plain-Python versions, on sales made up for the tests."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest

from tillroll.operators.in_time import instant_seconds, pairs_within, with_previous
from tillroll.plans import sales_reports

SALES = ("order_id long, user_uuid string, card_number string, store_code string, store_type string, "
         "store_country_code string, sale_date date, sale_time string, revenue double")
EPOCH = datetime.datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def rows():
    """One customer has a third of all sales; some sales lack a date, a store or a price."""
    rng = random.Random(7)
    start = datetime.datetime(1999, 12, 1)
    out = []
    for i in range(900):
        at = start + datetime.timedelta(seconds=rng.choice([rng.randrange(9_000_000), 3600 * rng.randrange(90)]))
        known = rng.random() > 0.05
        out.append((i, rng.choice(["hot", f"u{rng.randrange(40)}", f"u{rng.randrange(40)}"]), f"c{rng.randrange(30)}",
                    rng.choice(["WEB-1388012W", "A", "B", "C"]), "Local" if known else None,
                    rng.choice(["GB", "DE", "US"]) if known else None,
                    at.date() if rng.random() > 0.03 else None, at.strftime("%H:%M:%S"),
                    round(rng.random() * 100, 2) if rng.random() > 0.05 else None))
    return out


@pytest.fixture(scope="module")
def sales(spark, rows):
    return spark.createDataFrame(rows, SALES).cache()


def seconds(row):
    return int((datetime.datetime.combine(row[6], datetime.time.fromisoformat(row[7])) - EPOCH).total_seconds())


def test_every_sale_gets_the_customers_previous_one(spark, rows, sales):
    expected, last = set(), {}
    for at, i, user in sorted((seconds(r), r[0], r[1]) for r in rows if r[6]):
        before = last.get(user)
        expected.add((i, user, before and before[1], before and at - before[0]))
        last[user] = at, i
    found = [tuple(r) for r in sales_reports.purchase_gaps(sales).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert sales_reports.purchase_gaps(sales.limit(0)).isEmpty()


def test_previous_rows_do_not_depend_on_the_buckets(sales):
    timed = sales.where("sale_date is not null").select("order_id", "user_uuid", instant_seconds("sale_date", "sale_time").alias("at"))
    one, many = (with_previous(timed, "user_uuid", ["at", "order_id"], timed["at"] - timed["at"] % n) for n in (10**12, 60))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


@pytest.mark.parametrize("hours", [0, 1, 24])
def test_cards_in_two_countries(rows, sales, hours):
    shown = sorted((seconds(r), r[0], r[2], r[5]) for r in rows if r[6] and r[5] and r[3] != "WEB-1388012W")
    expected = {(card, i, a, j, b, later - at) for at, i, card, a in shown for later, j, other, b in shown
                if card == other and a != b and (at, i) < (later, j) and later - at <= hours * 3600}
    found = [tuple(r) for r in sales_reports.country_hops(sales, hours).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_pairs_meet_across_buckets(spark):
    df = spark.createDataFrame([(1, "k", 59), (2, "k", 61), (3, "k", 120), (4, "k", 122), (5, "x", 60), (6, None, 60)],
                               "id long, key string, at long")
    near = pairs_within(df, "key", "at", 60).where("first.id != second.id").select("first.id", "second.id")
    assert sorted(map(tuple, near.collect())) == [(1, 2), (2, 3), (3, 4)]


def test_cube_adds_up_at_every_level(rows, sales):
    expected = defaultdict(lambda: [0, 0])
    for r in rows:
        value = (r[6] and r[6].year, r[5], r[4])
        for level in range(8):
            total = tuple(bool(level >> i & 1) for i in range(3))
            group = expected[tuple(None if t else v for v, t in zip(value, total, strict=True)) + total]
            group[0] += 1
            group[1] += round((r[8] or 0) * 100)
    found = sales_reports.cube_revenue(sales).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:6]: [r.orders, round(r.revenue * 100)] for r in found} == expected


@pytest.mark.parametrize("days", [1, 28])
def test_rolling_revenue_covers_days_without_sales(rows, sales, days):
    dated = [r for r in rows if r[6]]
    last, expected = max(r[6] for r in dated), defaultdict(lambda: [0, 0])
    for r in dated:
        for i in range(days):
            day = r[6] + datetime.timedelta(days=i)
            if day <= last:
                expected[r[3], day][0] += 1
                expected[r[3], day][1] += round((r[8] or 0) * 100)
    found = sales_reports.rolling_revenue(sales, days).collect()
    assert len(found) == len(expected)
    assert {(r.store_code, r.day): [r.orders, round(r.revenue * 100)] for r in found} == expected


def test_customers_are_counted_from_daily_summaries(rows, sales):
    exact = defaultdict(lambda: [0, set()])
    for r in (r for r in rows if r[6]):
        for key in (("day", r[6]), ("month", r[6].replace(day=1)), ("year", r[6].replace(day=1, month=1))):
            exact[key][0] += 1
            exact[key][1].add(r[1])
    found = sales_reports.customers_of_periods(sales_reports.daily_customers(sales)).collect()
    assert {(r.period, r.start_date): r.sales for r in found} == {k: n for k, (n, _) in exact.items()}
    assert all(abs(r.customers - len(exact[r.period, r.start_date][1])) <= 0.05 * len(exact[r.period, r.start_date][1])
               for r in found)


def test_sketches_stay_close_for_many_customers(spark):
    many = spark.range(300_000).selectExpr("cast(id % 100000 as string) as user_uuid", "date'2001-01-01' + cast(id % 50 as int) as sale_date")
    year = sales_reports.customers_of_periods(sales_reports.daily_customers(many)).where("period = 'year'").first()
    assert year.sales == 300_000 and abs(year.customers - 100_000) < 5_000


def test_percentiles_are_values_of_the_right_rank(rows, sales):
    values = defaultdict(list)
    for r in rows:
        if r[6] and r[8] is not None:
            values[r[3], r[6].replace(day=1)].append(r[8])
    found = sales_reports.value_percentiles(sales).collect()
    assert {(r.store_code, r.month_start): r.sales for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        own = values[r.store_code, r.month_start]
        for q, value in ((0.5, r.median_value), (0.95, r.p95_value)):
            assert value in own
            assert sum(v < value for v in own) <= (q + 0.01) * len(own)
            assert sum(v <= value for v in own) >= (q - 0.01) * len(own)
