"""CSV files with a header line, read as text columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.nulls import CSV_NULL_TOKENS
from tillroll.operators.rows import null_sentinels


def read_csv_table(spark: SparkSession, path: str,
                   null_tokens: Sequence[str] = CSV_NULL_TOKENS, multiline: bool = True
                   ) -> DataFrame:
    """Rows of the CSV file(s) at `path`, every value text, null tokens nulled.

    Columns are named by the header; a blank header at position i is named unnamed_i.
    Quoted fields may hold commas, doubled quotes and, with `multiline`, line breaks;
    a multi-line file is read by one task, so large inputs should be many files.
    """
    df = (spark.read.option("header", True).option("multiLine", multiline)
          .option("escape", '"').option("inferSchema", False).csv(path))
    renamed = {name: f"unnamed_{i}" for i, name in enumerate(df.columns)
               if re.fullmatch(rf"_c{i}", name)}
    return null_sentinels(df.withColumnsRenamed(renamed), null_tokens)
