"""Type conformance, primary-key and foreign-key checks over cleaned warehouse rows.

Each check is a Spark job that returns the violating rows or counts; nothing is
collected. A null foreign key is not a violation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
)

from tillroll.functions.ids import has_uuid_shape
from tillroll.schemas import FOREIGN_KEYS, WarehouseTable

INTEGER_RANGES = {"smallint": (-32768, 32767), "bigint": (-(2 ** 63), 2 ** 63 - 1)}
SPARK_TYPES = {"smallint": "short", "bigint": "long", "float": "double"}

_FLOAT_TEXT = r"(?i)\A\s*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|[+-]?inf(?:inity)?|nan)\s*\z"
_TIME_TEXT = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_DECIMAL_TEXT = r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*\z"


def _fails(col: Column, dtype: DataType, target: str) -> Column:
    """True when a non-null value of type `dtype` cannot be stored as `target`."""
    varchar = re.fullmatch(r"varchar\((\d+)\)", target)
    is_text = isinstance(dtype, StringType)
    if varchar:
        return F.length(col.cast("string")) > int(varchar.group(1))
    if target == "uuid":
        return ~has_uuid_shape(col.cast("string"))
    if target in INTEGER_RANGES:
        low, high = INTEGER_RANGES[target]
        if is_text:
            number = F.when(col.rlike(_DECIMAL_TEXT), F.trim(col).try_cast("decimal(38,6)"))
        elif isinstance(dtype, NumericType):
            number = col.cast("decimal(38,6)")
        else:
            return F.lit(True)
        rounded = F.round(number, 0)
        return rounded.isNull() | (rounded < low) | (rounded > high)
    if target == "float":
        return ~col.rlike(_FLOAT_TEXT) if is_text else F.lit(not isinstance(dtype, NumericType))
    if target == "date":
        if isinstance(dtype, DateType):
            return F.lit(False)
        return F.try_to_date(col.cast("string"), "yyyy-M-d").isNull()
    if target == "bool":
        if isinstance(dtype, BooleanType):
            return F.lit(False)
        return ~F.lower(F.trim(col.cast("string"))).isin("t", "f", "true", "false", "yes", "no",
                                                          "y", "n", "on", "off", "1", "0")
    if target == "time":
        return ~col.cast("string").rlike(_TIME_TEXT)
    raise ValueError(f"unknown warehouse type {target}")


def type_violation(col: Column, dtype: DataType, target: str) -> Column:
    """True for a non-null value that does not convert to `target`."""
    return col.isNotNull() & _fails(col, dtype, target)


def conform(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Convert the typed columns of cleaned rows to their warehouse types in one projection.

    Integers are rounded halves away from zero first; a value out of range becomes null
    (the type check reports it). Text that is not a number becomes a null float.
    """
    types = dict(table.types)
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        col, target = F.col(name), types.get(name)
        if target in INTEGER_RANGES:
            source = F.trim(col) if isinstance(fields[name], StringType) else col
            col = F.round(source.try_cast("decimal(38,6)"), 0).try_cast(SPARK_TYPES[target])
        elif target == "float" and isinstance(fields[name], StringType):
            col = F.when(col.rlike(_FLOAT_TEXT), F.trim(col).try_cast("double"))
        out.append(col.alias(name))
    return df.select(out)


def type_check_counts(cleaned: DataFrame, table: WarehouseTable, *totals: Column) -> DataFrame:
    """One row per typed column: table_name, column_name, target_type, violations.

    `totals` are further aggregates of the table, taken in the same pass and added to each row.
    """
    fields = {f.name: f.dataType for f in cleaned.schema.fields}
    entries = [
        F.struct(F.lit(table.name).alias("table_name"), F.lit(name).alias("column_name"),
                 F.lit(target).alias("target_type"),
                 F.count_if(type_violation(F.col(name), fields[name], target))
                 .cast("long").alias("violations"))
        for name, target in table.types
    ]
    counted = cleaned.agg(F.array(*entries).alias("checks"), *totals)
    return counted.select(F.inline("checks"), *counted.columns[1:])


def type_violation_rows(cleaned: DataFrame, table: WarehouseTable) -> Column:
    """True for a cleaned row with at least one column failing its type."""
    fields = {f.name: f.dataType for f in cleaned.schema.fields}
    cond = F.lit(False)
    for name, target in table.types:
        cond = cond | F.coalesce(type_violation(F.col(name), fields[name], target), F.lit(False))
    return cond


def conform_types(cleaned: Mapping[str, DataFrame], tables: tuple[WarehouseTable, ...]
                  ) -> DataFrame:
    """Type-check every warehouse column; `cleaned` maps table name to cleaned rows."""
    result = None
    for table in tables:
        part = type_check_counts(cleaned[table.name], table)
        result = part if result is None else result.unionByName(part)
    return result


def duplicate_keys(rows: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values that are null or held by more than one row, with their row counts.

    The count is a partial aggregate, so a key held by a third of all rows is merged
    on the map side before the shuffle.
    """
    return (rows.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
                .filter((F.col("occurrences") > 1) | F.col(key).isNull())
                .select(F.lit(table_name).alias("table_name"),
                        F.col(key).cast("string").alias("key_value"),
                        F.col("occurrences")))


def primary_key_check(loaded: Mapping[str, DataFrame], tables: tuple[WarehouseTable, ...]
                      ) -> DataFrame:
    """Null and repeated primary keys of each warehouse table."""
    result = None
    for table in tables:
        part = duplicate_keys(loaded[table.name], table.name, table.key)
        result = part if result is None else result.unionByName(part)
    return result


def missing_references(orders: DataFrame, dimension: DataFrame, column: str,
                       ignore_case: bool = False) -> DataFrame:
    """Orders whose non-null `column` matches no row of `dimension`: order_id, column.

    An anti join against the dimension's keys, which adaptive execution broadcasts if
    their measured size allows it.
    """
    def key(c: Column) -> Column:
        return F.lower(c) if ignore_case else c

    facts = (orders.filter(F.col(column).isNotNull())
                   .select("order_id", column, key(F.col(column)).alias("_ref")))
    keys = dimension.select(key(F.col(column)).alias("_ref")).filter(F.col("_ref").isNotNull())
    return facts.join(keys, "_ref", "left_anti").select("order_id", column)


def foreign_key_violations(orders: DataFrame, loaded: Mapping[str, DataFrame],
                           column: str) -> DataFrame:
    """The orders breaking the foreign key on `column`."""
    for fk_column, dim_name, ignore_case in FOREIGN_KEYS:
        if fk_column == column:
            return missing_references(orders, loaded[dim_name], column, ignore_case)
    raise ValueError(f"no foreign key on {column}")


ORPHAN_FLAGS = (("date_uuid", "missing_date"), ("user_uuid", "missing_user"),
                ("card_number", "missing_card"), ("store_code", "missing_store"),
                ("product_code", "missing_product"))


def orphan_orders(orders: DataFrame, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Each order breaking at least one foreign key, with one flag per key.

    One pass over the cleaned orders: each dimension's distinct keys are left-joined
    with a marker (unique keys, so no order is repeated), and an order misses a key
    when its value is not null and the marker is. Orders that share an order id keep a
    row each. Adaptive execution broadcasts small dimensions and splits a key that holds
    many orders.
    """
    flagged = orders.select("order_id", *[c for c, _ in ORPHAN_FLAGS])
    # Short dimensions come last in the list and first here: each join sheds a column of the orders.
    for (column, dim_name, ignore_case), (_, flag) in reversed(list(zip(FOREIGN_KEYS, ORPHAN_FLAGS))):
        def key(c: Column) -> Column:
            return F.lower(c) if ignore_case else c
        keys = (loaded[dim_name].select(key(F.col(column)).alias("_ref"))
                .filter(F.col("_ref").isNotNull()).distinct()
                .withColumn("_hit", F.lit(True)))
        flagged = (flagged.join(keys, key(flagged[column]) == keys["_ref"], "left")
                          .withColumn(flag, F.col(column).isNotNull() & F.col("_hit").isNull())
                          .drop("_ref", "_hit"))
    flags = [name for _, name in ORPHAN_FLAGS]
    any_missing = F.lit(False)
    for name in flags:
        any_missing = any_missing | F.col(name)
    return flagged.filter(any_missing).select("order_id", *flags)
