"""Column functions against plain-Python statements of the same rules, on random text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import (
    first_integer, parse_price, strip_leading_marks, weights_to_kg, weights_to_kg_legacy)

NUMBER = re.compile(r"[0-9]+(?:\.[0-9]+)?")


def first_number(text):
    m = NUMBER.search(text)
    return float(m.group()) if m else None


def amount(weight):
    if "x" in weight:
        parts = weight.split("x")
        a, b = first_number(parts[0]), first_number(parts[1])
        return (a * b, parts[1]) if a is not None and b is not None else (None, parts[1])
    return first_number(weight), weight


def kg(weight):
    if weight is None:
        return None
    value, source = amount(weight)
    if value is None:
        return None
    unit = re.search(r"([0-9]+(?:\.[0-9]+)?)\s*([A-Za-z]*)", source).group(2).lower()
    factor = {"kg": 1, "": 1, "g": 1 / 1000, "ml": 1 / 1000, "oz": 0.028349523125}.get(unit)
    if factor is None:
        return None
    value = value / 1000 if unit in ("g", "ml") else value * factor
    return float(Decimal(repr(value)).quantize(Decimal("0.00001"), ROUND_HALF_EVEN))


def kg_legacy(weight):
    if weight is None:
        return None
    value, _ = amount(weight)
    if value is None:
        return None
    if "g" in weight or "ml" in weight:
        value = value / 1000
    return float(Decimal(repr(value)).quantize(Decimal("0.00001"), ROUND_HALF_EVEN))


def price(text):
    if text is None:
        return None
    rest = text.replace("£", "").strip()
    if not re.fullmatch(r"[+-]?[0-9]+(?:\.[0-9]+)?", rest):
        return None
    try:
        return float(Decimal(rest).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
    except InvalidOperation:
        return None


def first_int(text):
    m = re.search(r"[0-9]+", text) if text is not None else None
    return int(m.group()) if m and int(m.group()) < 2 ** 63 else None


WEIGHT_TEXT = st.one_of(st.none(), st.text(alphabet="0123456789.xXgGkKmMlLoOzZ ab", max_size=12))
PRICE_TEXT = st.one_of(st.none(), st.text(alphabet="£0123456789.,+- d\t", max_size=10))
MARK_TEXT = st.one_of(st.none(), st.text(alphabet="?0123456789a", max_size=8))


def run(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@settings(max_examples=8, deadline=None)
@given(st.lists(WEIGHT_TEXT, min_size=1, max_size=60))
def test_weights_match_the_rule(spark, values):
    got = run(spark, weights_to_kg, values)
    for v, g in zip(values, got):
        e = kg(v)
        assert (g is None and e is None) or (g is not None and e is not None and abs(g - e) < 1e-9), v


@settings(max_examples=8, deadline=None)
@given(st.lists(WEIGHT_TEXT, min_size=1, max_size=60))
def test_legacy_weights_match_the_rule(spark, values):
    got = run(spark, weights_to_kg_legacy, values)
    for v, g in zip(values, got):
        e = kg_legacy(v)
        assert (g is None and e is None) or (g is not None and e is not None and abs(g - e) < 1e-9), v


@settings(max_examples=8, deadline=None)
@given(st.lists(PRICE_TEXT, min_size=1, max_size=60))
def test_prices_match_the_rule(spark, values):
    assert run(spark, parse_price, values) == [price(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(MARK_TEXT, min_size=1, max_size=60))
def test_repairs_match_the_rule(spark, values):
    assert run(spark, strip_leading_marks, values) == [
        None if v is None else v.lstrip("?") for v in values]
    assert run(spark, first_integer, values) == [first_int(v) for v in values]
    once = run(spark, strip_leading_marks, values)
    assert run(spark, strip_leading_marks, once) == once


PY_FORMATS = ["%Y-%m-%d", "%Y/%m/%d", "%Y %B %d", "%B %Y %d", "%d %B %Y", "%B %d, %Y",
              "%Y %b %d", "%b %Y %d", "%d %b %Y", "%b %d, %Y", "%m/%d/%Y", "%d/%m/%Y",
              "%Y%m%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"]


def python_mixed_date(text):
    import datetime
    if text is None:
        return None
    for fmt in PY_FORMATS:
        try:
            return datetime.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    return None


MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]


@st.composite
def date_text(draw):
    year = draw(st.integers(1000, 2999))
    month = draw(st.integers(0, 13))
    day = draw(st.integers(0, 32))
    name = MONTHS[(month - 1) % 12]
    short = name[:3]
    pad = draw(st.booleans())
    m = f"{month:02d}" if pad else str(month)
    d = f"{day:02d}" if pad else str(day)
    layouts = [f"{year}-{m}-{d}", f"{year}/{m}/{d}", f"{year} {name} {d}", f"{name} {year} {d}",
               f"{d} {name} {year}", f"{name} {d}, {year}", f"{year} {short} {d}",
               f"{short} {year} {d}", f"{d} {short} {year}", f"{short} {d}, {year}",
               f"{m}/{d}/{year}", f"{year}{month:02d}{day:02d}", f"{year}-{m}-{d} 10:11:12",
               f"{year}-{m}-{d}T1:2:3", f" {year}-{m}-{d}", "NULL"]
    return draw(st.sampled_from(layouts))


@settings(max_examples=10, deadline=None)
@given(st.lists(date_text(), min_size=1, max_size=80))
def test_mixed_dates_match_the_ordered_formats(spark, values):
    from tillroll.functions import parse_mixed_date
    assert run(spark, parse_mixed_date, values) == [python_mixed_date(v) for v in values]
