"""Results stay exact when one store, one user and one copy group hold a third of all rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

from tests.rows import CLEAN_PRODUCTS, ORDERS, UUID_A, UUID_B, order
from tillroll.operators.cleaners import clean_orders
from tillroll.plans import reports
from tillroll.plans.quality import quarantine_rejected_orders


def skewed_orders():
    # Made-up orders: a third from one hot store and user, a third exact copies of one row.
    rows = []
    for i in range(900):
        hot = i % 3 == 0
        rows.append(order(i, i, store="HOT" if hot else f"ST-{i % 17}",
                          product=f"P-{i % 5}", qty=i % 7 + 1,
                          uuid=UUID_A if hot else UUID_B.replace("9b2f", f"{i % 97:04x}")))
    rows += [order(5000, 5000, store="ST-1", product="P-1", qty=2)] * 450
    return rows


def products(spark):
    return spark.createDataFrame(
        [("x", 1.25 * (i + 1), 1.0, "c", "e", None, "u", True, f"P-{i}", "Light")
         for i in range(5)], CLEAN_PRODUCTS)


def test_store_totals_under_skew(spark):
    raw = skewed_orders()
    o = clean_orders(spark.createDataFrame(raw, ORDERS).repartition(7))
    got = {r.store_code: (r.orders, r.units, r.revenue)
           for r in reports.store_revenue_totals(o, products(spark)).collect()}
    seen, expected = set(), defaultdict(lambda: [0, 0, Decimal(0)])
    for r in raw:
        key = (r[0], r[1], r[2], r[5], r[6], r[7], r[8], r[10])
        if key in seen:
            continue
        seen.add(key)
        e = expected[r[7]]
        e[0] += 1
        e[1] += r[10]
        e[2] += Decimal(str(1.25 * (int(r[8][2:]) + 1))) * r[10]
    assert got == {k: (v[0], v[1], float(v[2])) for k, v in expected.items()}


def test_top_customer_under_skew(spark):
    o = clean_orders(spark.createDataFrame(skewed_orders(), ORDERS).repartition(5))
    top = reports.top_customers_by_revenue(o, products(spark), k=1).first()
    # 300 hot orders plus the one kept copy of the repeated row, which is also theirs.
    assert top.user_uuid == UUID_A and top.orders == 301


def test_quarantine_under_skew(spark):
    raw = skewed_orders()
    got = Counter(r.reason for r in
                  quarantine_rejected_orders(spark.createDataFrame(raw, ORDERS).repartition(9))
                  .collect())
    assert got == Counter({"duplicate": 449})
