"""Catalogue fields: weights, prices, names and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in a weight: digits with an optional fraction; no sign, leading point or
# thousands separator.
_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
# A number, optional spaces, then the run of letters naming its unit.
_NUMBER_AND_UNIT = _NUMBER + r"\s*(\p{L}*)"

# Kilograms per unit when the unit is read from the text.
OUNCE_KG = 0.028349523125

# The catalogue's text for a product still on sale, misspelt as the source writes it.
STILL_AVAILABLE_TEXT = "Still_avaliable"

# Weight classes by kilograms: upper bounds (exclusive) and names, then the class for
# weights at or above the last bound and the class for a missing weight.
WEIGHT_CLASSES = ((2, "Light"), (40, "Mid_Sized"), (140, "Heavy"))
HEAVIEST_CLASS = "Truck_Required"
UNKNOWN_CLASS = "Unknown"


def _first_number(text: Column) -> Column:
    return F.regexp_substr(text, F.lit(_NUMBER)).try_cast("double")


def _pack_parts(weight: Column):
    """(is multipack, first part, second part) of a weight split at each lower-case x."""
    is_pack = weight.contains("x")
    first = F.split_part(weight, F.lit("x"), F.lit(1))
    second = F.split_part(weight, F.lit("x"), F.lit(2))
    return is_pack, first, second


def _amount(weight: Column) -> Column:
    """Pack count times unit amount for 'N x M', else the first number; null if missing."""
    is_pack, first, second = _pack_parts(weight)
    return F.when(is_pack, _first_number(first) * _first_number(second)).otherwise(
        _first_number(weight))


def weights_to_kg(weight: Column) -> Column:
    """Kilograms from free text, reading the unit written after the number used last.

    kg or no unit count as kilograms, g and ml as thousandths, oz as ounces; any other
    unit gives null. Rounded to 5 places, halves to even.
    """
    is_pack, _, second = _pack_parts(weight)
    unit_source = F.when(is_pack, second).otherwise(weight)
    unit = F.lower(F.regexp_extract(unit_source, _NUMBER_AND_UNIT, 2))
    amount = _amount(weight)
    kg = (
        F.when(unit.isin("kg", ""), amount)
        .when(unit.isin("g", "ml"), amount / 1000)
        .when(unit == "oz", amount * OUNCE_KG)
    )
    return F.bround(kg, 5)


def weights_to_kg_legacy(weight: Column) -> Column:
    """Kilograms as the original cleaning computed them.

    The amount is divided by 1000 whenever the text contains a lower-case g or ml
    anywhere, so '1.6kg' gives 0.0016 and '16oz' gives 16. Rounded to 5 places.
    """
    amount = _amount(weight)
    grams = weight.contains("g") | weight.contains("ml")
    return F.bround(F.when(grams, amount / 1000).otherwise(amount), 5)


def weight_class(weight_kg: Column) -> Column:
    """Light below 2 kg, Mid_Sized below 40, Heavy below 140, else Truck_Required."""
    result = F.when(weight_kg.isNull() | F.isnan(weight_kg), F.lit(UNKNOWN_CLASS))
    for bound, name in WEIGHT_CLASSES:
        result = result.when(weight_kg < bound, F.lit(name))
    return result.otherwise(F.lit(HEAVIEST_CLASS))


def parse_price(price: Column) -> Column:
    """Pounds from text such as '£ 9.99', rounded to pence with halves to even.

    Every pound sign is removed and the outer white space stripped; what is left must
    be a plain decimal number, otherwise the result is null.
    """
    text = F.regexp_replace(F.replace(price, F.lit("£"), F.lit("")),
                            F.lit(r"(?U)\A\s+|\s+\z"), F.lit(""))
    number = F.when(text.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"),
                    text.try_cast("decimal(38,16)"))
    return F.bround(number, 2).cast("double")


def normalize_text(text: Column) -> Column:
    """Outer white space (Unicode, control separators included) removed, then lower case."""
    stripped = F.regexp_replace(text, F.lit(r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"),
                                F.lit(""))
    return F.lower(stripped)


def is_still_available(removed: Column) -> Column:
    """True exactly for the catalogue's on-sale text; false for anything else, null included."""
    return removed.eqNullSafe(F.lit(STILL_AVAILABLE_TEXT))
