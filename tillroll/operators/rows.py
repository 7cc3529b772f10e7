"""Row-level table operators shared by the cleaners."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.nulls import NULL_TEXT, null_if_sentinel


def null_sentinels(df: DataFrame, tokens: Iterable[str] = NULL_TEXT) -> DataFrame:
    """Null every text cell exactly equal to one of `tokens`; other columns untouched."""
    tokens = list(tokens)
    return df.select([
        null_if_sentinel(F.col(f.name), tokens).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; nulls compare equal.

    Copies are merged by the map-side partial aggregate before the shuffle, so a row
    repeated millions of times costs one row per partition on the wire.
    """
    return df.dropDuplicates()


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep only rows with no null in any column, pass-through columns included."""
    return df.dropna(how="any")


def all_present(columns: Sequence[str]) -> Column:
    """True when none of `columns` is null."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def drop_incomplete_except(df: DataFrame, exempt: Column, exempt_nullable: Sequence[str]
                           ) -> DataFrame:
    """Drop rows with a null, except that rows matching `exempt` may be null in
    `exempt_nullable` (and nowhere else)."""
    required = [c for c in df.columns if c not in set(exempt_nullable)]
    return df.filter(all_present(df.columns) | (exempt & all_present(required)))
