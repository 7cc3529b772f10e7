"""Date parsing for text dates written in one or many formats."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats tried in order for columns whose dates were typed by hand in many ways. The
# first format that reads the whole value as a real calendar date wins, so month-first
# beats day-first for values like 03/09/2004. Any time part is dropped.
MIXED_DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy MMMM d",
    "MMMM yyyy d",
    "d MMMM yyyy",
    "MMMM d, yyyy",
    "yyyy MMM d",
    "MMM yyyy d",
    "d MMM yyyy",
    "MMM d, yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyyMMdd",
    "yyyy-M-d H:m:s",
    "yyyy-M-d'T'H:m:s",
)

ISO_DATE = "yyyy-M-d"


# How wide each part of a format is in the text. Spark's own parsing also takes signs, more
# digits and leading zeros.
PART_WIDTHS = (("yyyy", r"\d{4}"), ("MMMM", r"\p{L}+"), ("MMM", r"\p{L}+"), ("MM", r"\d{2}"),
               ("dd", r"\d{2}"), ("'T'", "T"), ("M", r"\d{1,2}"), ("d", r"\d{1,2}"),
               ("H", r"\d{1,2}"), ("m", r"\d{1,2}"), ("s", r"\d{1,2}"))


def _shape(fmt: str) -> str:
    """Regular expression of the texts that `fmt` may read."""
    widths = dict(PART_WIDTHS)
    parts = re.split("(" + "|".join(part for part, _ in PART_WIDTHS) + ")", fmt)
    return r"\A" + "".join(widths.get(p, re.escape(p)) for p in parts) + r"\z"


def parse_mixed_date(col: Column, formats: Sequence[str] = MIXED_DATE_FORMATS) -> Column:
    """The date of the first format in `formats` that fits the whole value, else null."""
    return F.coalesce(*[parse_date(col, fmt) for fmt in formats])


def parse_date(col: Column, fmt: str = ISO_DATE) -> Column:
    """The date when the whole value is a valid date in `fmt`, else null."""
    return F.when(col.rlike(_shape(fmt)), F.try_to_date(col, fmt))
