"""Column expressions: each takes and returns a Spark Column and runs inside whole-stage codegen."""

from tillroll.functions.dates import MIXED_DATE_FORMATS, parse_date, parse_mixed_date
from tillroll.functions.ids import has_uuid_shape, is_canonical_uuid
from tillroll.functions.nulls import CSV_NULL_TOKENS, NULL_TEXT, null_if_sentinel
from tillroll.functions.phones import phone_is_valid
from tillroll.functions.products import (
    is_still_available,
    normalize_text,
    parse_price,
    weight_class,
    weights_to_kg,
    weights_to_kg_legacy,
)
from tillroll.functions.text import first_integer, strip_leading_marks

__all__ = [
    "CSV_NULL_TOKENS", "MIXED_DATE_FORMATS", "NULL_TEXT", "first_integer", "has_uuid_shape",
    "is_canonical_uuid", "is_still_available", "normalize_text", "null_if_sentinel",
    "parse_date", "parse_mixed_date", "parse_price", "phone_is_valid", "strip_leading_marks",
    "weight_class", "weights_to_kg", "weights_to_kg_legacy",
]
