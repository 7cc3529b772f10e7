"""Missing-value markers used by the sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The operational database and the JSON documents mark a missing value with this text.
NULL_TEXT = ("NULL",)

# Whole-field texts a CSV export writes for a missing value (the default NA list of
# pandas' CSV reader), compared case-sensitively.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def null_if_sentinel(col: Column, tokens: Iterable[str] = NULL_TEXT) -> Column:
    """Null where the text equals one of `tokens` exactly; otherwise the value unchanged."""
    return F.when(~col.isin(list(tokens)), col)
