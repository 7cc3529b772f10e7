"""Report results as quoted CSV files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def report_text(df: DataFrame, money_columns: Iterable[str] = ()) -> DataFrame:
    """Every column as text; money columns with exactly two decimals."""
    money = set(money_columns)
    cols = []
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        if f.name in money:
            col = col.cast("decimal(38,2)")
        cols.append(col.cast("string").alias(f.name))
    return df.select(cols)


def _quoted(text: Column) -> Column:
    """The field in double quotes with inner quotes doubled; a null is an empty field."""
    return F.when(text.isNotNull(),
                  F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(F.lit(""))


def csv_lines(df: DataFrame, money_columns: Iterable[str] = ()) -> DataFrame:
    """The header line, then one line per row in the report's order, in one partition.

    Rows are numbered where the report's order holds (its sorted partitions, in
    sequence) and re-sorted by that number after being gathered, so the order survives
    the move to a single partition. Reports are small, bounded results.
    """
    text = report_text(df, money_columns)
    header = df.sparkSession.createDataFrame(
        [(",".join('"' + c.replace('"', '""') + '"' for c in text.columns), -1)],
        "value string, _line long")
    body = text.select(
        F.concat_ws(",", *[_quoted(F.col(f"`{c}`")) for c in text.columns]).alias("value"),
        F.monotonically_increasing_id().alias("_line"))
    return (header.unionByName(body).repartition(1).sortWithinPartitions("_line")
                  .select("value"))


def write_report_csv(df: DataFrame, path: str, money_columns: Iterable[str] = ()) -> None:
    """Write a report as one CSV file with a header, every field quoted."""
    csv_lines(df, money_columns).write.mode("errorifexists").text(path)
