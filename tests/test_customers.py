"""Retention and bought-together reports against plain-Python counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

from tillroll.plans import customers, jobs

ORDERS = "user_uuid string, date_uuid string, product_code string"
DATES = "date_uuid string, year string"


def test_retention_of_made_up_customers(spark):
    orders = spark.createDataFrame([
        ("u1", "D1", "p"), ("u1", "d1", "p"), ("u1", "d3", "p"), ("u2", "d1", "p"), ("u3", "d2", "p"),
        ("u3", "none", "p"), ("u4", "bad", "p")], ORDERS)
    dates = spark.createDataFrame([("d1", "2001"), ("d1", "2001"), ("d2", "2002"), ("D3", "2003"),
                                   ("bad", "02")], DATES)
    got = customers.customer_retention(orders, dates)
    assert sorted(map(tuple, got.collect())) == [(2001, 0, 2, 1.0), (2001, 2, 1, 0.5), (2002, 0, 1, 1.0)]
    assert customers.customer_retention(orders.limit(0), dates).isEmpty()


def test_retention_counts_every_customer_once(spark, odd_folder):
    years = {r.date_uuid.lower(): int(r.year) for r in jobs.load_date_times(spark, odd_folder).collect()}
    bought = defaultdict(set)
    for r in jobs.load_orders(spark, odd_folder).collect():
        if r.date_uuid.lower() in years:
            bought[r.user_uuid].add(years[r.date_uuid.lower()])
    wanted = Counter((min(own), year - min(own)) for own in bought.values() for year in own)
    got = jobs.customer_retention(spark, odd_folder).collect()
    assert {(r.cohort_year, r.years_after): r.customers for r in got} == wanted
    assert all(r.retention == r.customers / wanted[r.cohort_year, 0] for r in got)


def test_products_bought_together(spark, odd_folder):
    baskets = defaultdict(set)
    for r in jobs.load_orders(spark, odd_folder).collect():
        baskets[r.user_uuid].add(r.product_code)
    shared = defaultdict(Counter)
    for basket in baskets.values():
        for a, b in permutations(basket, 2):
            shared[a][b] += 1
    wanted = sorted((a, i + 1, b, n) for a, others in shared.items()
                    for i, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:3]))
    assert sorted(map(tuple, jobs.customers_also_bought(spark, odd_folder, k=3).collect())) == wanted
