"""The six source cleaners.

Each takes the raw table as its source delivers it (text columns, source-specific
missing markers) and returns the cleaned rows with the source's own value types,
before conversion to warehouse types (see `tillroll.plans.loads`). Steps run in the
order the warehouse defines, since the order changes the result: de-duplication sees
the row label, so copies under different labels both survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.dates import ISO_DATE, parse_date, parse_mixed_date
from tillroll.functions.ids import has_uuid_shape, is_canonical_uuid
from tillroll.functions.nulls import CSV_NULL_TOKENS, NULL_TEXT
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
from tillroll.operators.rows import (
    all_present,
    distinct_rows,
    drop_incomplete,
    drop_incomplete_except,
    null_sentinels,
)

# The chain trades in these countries; other store country codes are errors.
CHAIN_COUNTRIES = ("GB", "DE", "US")

# Known continent typos of the store system and their repairs.
CONTINENT_TYPOS = {"eeEurope": "Europe", "eeAmerica": "America"}

# The four periods of the day a sale time may carry.
TIME_PERIODS = ("Late_Hours", "Morning", "Midday", "Evening")

# The user country whose country code is forced, and the code it gets.
UK_COUNTRY, UK_CODE = "United Kingdom", "GB"

# The web store has no address, coordinates or locality; it is the store row with this label.
WEB_STORE_INDEX = 0
WEB_STORE_NULLABLE = ("address", "longitude", "locality", "latitude")

# Columns of the order source that hold nothing the warehouse keeps.
ORDER_JUNK_COLUMNS = ("first_name", "last_name", "column_1")


def _drop_label(df: DataFrame, label: str | None) -> DataFrame:
    return df.drop(label) if label and label in df.columns else df


def complete_rows(df: DataFrame, sentinels: Sequence[str] = NULL_TEXT) -> DataFrame:
    """Rows with no null and no missing marker in any column, values unchanged.

    Plain comparisons on the raw columns (not null, not a marker), which the Parquet
    scan applies itself. Since the rows kept hold no marker, nothing is left to null.
    """
    keep = all_present(df.columns)
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            keep = keep & ~F.col(f.name).isin(*sentinels)
    return df.filter(keep)


def _copies_removed(df: DataFrame, unique: bool) -> DataFrame:
    """Distinct rows; rows known to have no copies are not moved to be compared."""
    return df if unique else distinct_rows(df)


def base_clean(df: DataFrame, sentinels: Sequence[str] = NULL_TEXT,
               label: str | None = None, unique: bool = False) -> DataFrame:
    """Missing markers to null, repeated rows removed, incomplete rows dropped, label removed.

    Dropping a row that holds a null or a marker commutes with removing repeated rows,
    so the drop (`complete_rows`) comes first and reaches the scan.
    """
    return _drop_label(_copies_removed(complete_rows(df, sentinels), unique), label)


def repair_uk_country_code(df: DataFrame) -> DataFrame:
    """Country code GB wherever the country is exactly the United Kingdom."""
    return df.withColumn(
        "country_code",
        F.when(F.col("country") == UK_COUNTRY, F.lit(UK_CODE)).otherwise(F.col("country_code")))


def null_invalid_phones(df: DataFrame) -> DataFrame:
    """Null each phone number that fails its country's rule."""
    return df.withColumn(
        "phone_number",
        F.when(phone_is_valid(F.col("phone_number"), F.col("country_code")),
               F.col("phone_number")))


def clean_users(raw: DataFrame, keep_invalid_phone: bool = False, uuid_version: int = 4,
                unique: bool = False) -> DataFrame:
    """Users: dates parsed, UK codes repaired, bad phones nulled, bad ids and codes dropped.

    A user whose phone fails the rule is dropped by the final null check (their orders
    stay and show up in the foreign-key report); `keep_invalid_phone` keeps them with a
    null phone instead.
    """
    df = base_clean(raw, NULL_TEXT, label="index", unique=unique)
    df = df.withColumns({
        "date_of_birth": parse_mixed_date(F.col("date_of_birth")),
        "join_date": parse_mixed_date(F.col("join_date")),
    })
    df = null_invalid_phones(repair_uk_country_code(df))
    df = df.filter(is_canonical_uuid(F.col("user_uuid"), uuid_version)
                   & (F.length("country_code") == 2))
    if keep_invalid_phone:
        return drop_incomplete_except(df, F.lit(True), ["phone_number"])
    return drop_incomplete(df)


def clean_cards(raw: DataFrame, label: str | None = "unnamed_0", unique: bool = False) -> DataFrame:
    """Cards: payment dates parsed and the leading '?' run removed from numbers.

    De-duplication runs before the repair, so '??N' and 'N' both survive; no check of
    length, digits, checksum or expiry is made here.
    """
    df = base_clean(raw, NULL_TEXT, label=label, unique=unique)
    df = df.withColumns({
        "date_payment_confirmed": parse_mixed_date(F.col("date_payment_confirmed")),
        "card_number": strip_leading_marks(F.col("card_number")),
    })
    return drop_incomplete(df)


def fix_continent(continent: Column) -> Column:
    """The continent with its known typos repaired; every other value unchanged."""
    fixed = continent
    for typo, repair in CONTINENT_TYPOS.items():
        fixed = F.when(continent == typo, F.lit(repair)).otherwise(fixed)
    return fixed


def repair_stores(df: DataFrame) -> DataFrame:
    """Country codes outside the chain nulled, continent typos fixed, staff and dates read."""
    return df.withColumns({
        "country_code": F.when(F.col("country_code").isin(*CHAIN_COUNTRIES),
                               F.col("country_code")),
        "continent": fix_continent(F.col("continent")),
        "staff_numbers": first_integer(F.col("staff_numbers")),
        "opening_date": parse_mixed_date(F.col("opening_date")),
    })


def web_store_exemption(df: DataFrame, web_store_index: int = WEB_STORE_INDEX) -> DataFrame:
    """Drop incomplete store rows, letting the web store miss its location fields."""
    return drop_incomplete_except(df, F.col("index") == web_store_index, WEB_STORE_NULLABLE)


def clean_stores(raw: DataFrame, sentinels: Sequence[str] = CSV_NULL_TOKENS,
                 web_store_index: int = WEB_STORE_INDEX, unique: bool = False) -> DataFrame:
    """Stores: repairs applied, incomplete rows dropped except the web store's location."""
    df = _copies_removed(null_sentinels(raw.drop("lat"), sentinels), unique)
    df = web_store_exemption(repair_stores(df), web_store_index)
    return df.drop("index")


def clean_products(raw: DataFrame, sentinels: Sequence[str] = CSV_NULL_TOKENS,
                   legacy_weights: bool = False, date_format: str = ISO_DATE,
                   unique: bool = False) -> DataFrame:
    """Products: weights in kg, names normalised, prices in pounds, flags, dates, classes.

    A weight that cannot be read drops the product (the null check follows it); an
    unreadable price or date leaves a null, since no null check follows those.
    """
    to_kg = weights_to_kg_legacy if legacy_weights else weights_to_kg
    weight = F.col("weight")
    # Converting the raw text and nulling the result for a missing marker equals
    # converting the nulled text, and keeps the marker test out of every sub-expression.
    df = raw.withColumn("weight", F.when(~weight.isin(*sentinels), to_kg(weight)))
    df = null_sentinels(df, sentinels).withColumnRenamed("weight", "weight_kg")
    df = drop_incomplete(_copies_removed(df, unique))
    df = _drop_label(df, "unnamed_0")
    if "EAN" in df.columns:
        df = df.withColumnRenamed("EAN", "ean")
    df = df.withColumns({
        "product_name": normalize_text(F.col("product_name")),
        "product_price": parse_price(F.col("product_price")),
        "removed": is_still_available(F.col("removed")),
        "date_added": parse_date(F.col("date_added"), date_format),
    }).withColumnsRenamed({"product_price": "product_price_pounds",
                           "removed": "still_available"})
    df = df.withColumn("weight_class", weight_class(F.col("weight_kg")))
    return (df.filter(has_uuid_shape(F.col("uuid")))
              .withColumn("uuid", F.lower(F.col("uuid"))))


def clean_orders(raw: DataFrame, uuid_version: int = 4, unique: bool = False) -> DataFrame:
    """Orders: junk columns dropped first, then base cleaning, bad user ids dropped, id renamed.

    Foreign keys are not enforced here; orders whose dimension rows are missing stay.
    """
    df = base_clean(raw.drop(*ORDER_JUNK_COLUMNS), NULL_TEXT, label="index", unique=unique)
    return (df.filter(is_canonical_uuid(F.col("user_uuid"), uuid_version))
              .withColumnRenamed("level_0", "order_id"))


def clean_date_times(raw: DataFrame, periods: Sequence[str] = TIME_PERIODS,
                     unique: bool = False) -> DataFrame:
    """Sale times: base cleaning, then only the known periods of the day."""
    return base_clean(raw, NULL_TEXT, unique=unique).filter(F.col("time_period").isin(*periods))
