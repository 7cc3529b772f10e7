"""Identifier checks."""

from __future__ import annotations

from pyspark.sql import Column


def is_canonical_uuid(col: Column, version: int = 4) -> Column:
    """True for a lower-case, hyphenated UUID of `version` with an RFC 4122 variant digit.

    This is the only spelling a UUID parser prints back unchanged, so upper case, braces,
    missing hyphens and padding all fail. Null input gives null, which filters drop.
    """
    if not 1 <= version <= 15:
        raise ValueError(f"UUID version must be 1-15, got {version}")
    v = format(version, "x")
    return col.rlike(
        rf"\A[0-9a-f]{{8}}-[0-9a-f]{{4}}-{v}[0-9a-f]{{3}}-[89ab][0-9a-f]{{3}}-[0-9a-f]{{12}}\z"
    )


def has_uuid_shape(col: Column) -> Column:
    """True for 8-4-4-4-12 hexadecimal digits of any case, version and variant."""
    return col.rlike(
        r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
    )
