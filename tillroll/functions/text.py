"""Repairs of corrupted identifiers and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_leading_marks(col: Column, mark: str = "?") -> Column:
    """Remove the run of `mark` at the very start; later marks stay, null stays null."""
    return F.regexp_replace(col, F.lit(r"\A(?:" + _quote(mark) + r")+"), F.lit(""))


def first_integer(col: Column) -> Column:
    """The first run of decimal digits as a long ('4k2' gives 4); null when there is none."""
    return F.regexp_substr(col, F.lit("[0-9]+")).try_cast("long")


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
