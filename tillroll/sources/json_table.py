"""JSON documents holding one table each.

Two layouts are read: column-oriented, {column: {row label: value}}, and an array of
row objects. Values come back as text; a JSON null or a key missing for a row is null.
A large document is read in ranges by many tasks; cells of one row are brought together by a
shuffle, in as many parts as the length of the text asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.json_ranges import read_json_pieces

RECORDS = "array<map<string,string>>"
COLUMNS = "map<string,map<string,string>>"

# Characters of column-oriented text whose cells one task puts into rows, some 400,000 short cells.
TEXT_PER_TASK = 8_000_000


def read_json_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None
                    ) -> DataFrame:
    """One row per row label (or array element) of the document(s) at `path`.

    Without `columns`, the columns are the keys found, in the order of the document; keys of row
    objects by their average position, so a row missing a key does not reorder the others.
    A document of neither layout raises ValueError.
    """
    docs = read_json_pieces(spark, path)
    text = F.ltrim(F.col("text"))
    docs = docs.select(
        F.col("document").alias("_doc"), F.struct("start", "part").alias("_piece"),
        F.when(text.startswith("["), F.from_json("text", RECORDS)).alias("_records"),
        F.when(text.startswith("{"), F.from_json("text", COLUMNS)).alias("_columns"),
        F.length("text").alias("_length"))
    # The layout check, the column names and the rows all read the parsed pieces;
    # checkpoint the parse so each piece is parsed once.
    if spark.sparkContext.getCheckpointDir():
        docs = docs.checkpoint(eager=True)
    bad, length = docs.agg(F.count_if(F.col("_records").isNull() & F.col("_columns").isNull()),
                           F.sum(F.when(F.col("_columns").isNotNull(), F.col("_length")))).first()
    if bad:
        raise ValueError(f"{path}: a document is neither column-oriented nor an array of rows")

    from_records = docs.select(F.explode("_records").alias("_cells"))
    cells = (docs.select("_doc", F.explode("_columns").alias("_col", "_rows"))
                 .select("_doc", "_col", F.explode("_rows").alias("_row", "_value")))
    # The cells of a row stand far apart, so collecting them before the shuffle would only sort
    # them once more.
    together = cells.repartition(1 + (length or 0) // TEXT_PER_TASK, "_doc", "_row")
    from_columns = together.groupBy("_doc", "_row").agg(
        F.map_from_entries(F.collect_list(F.struct("_col", "_value"))).alias("_cells"))

    if columns is None:
        # A column stands in one place of its document, a key of a row object in every row.
        first = (docs.select("_piece", F.posexplode("_columns").alias("_pos", "_key", "_rows"))
                     .groupBy("_key").agg(F.min(F.struct("_piece", "_pos")).alias("_at")).orderBy("_at"))
        mean = (from_records.select(F.posexplode(F.map_keys("_cells")).alias("_pos", "_key"))
                            .groupBy("_key").agg(F.avg("_pos").alias("_at")).orderBy("_at", "_key"))
        columns = list(dict.fromkeys(k["_key"] for k in [*first.collect(), *mean.collect()]))
    return from_records.union(from_columns.select("_cells")).select(
        [F.col("_cells").getItem(c).alias(c) for c in columns])
