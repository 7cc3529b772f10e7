"""The warehouse build: six loads, their checks, the writes, then the foreign keys.

Each table's cleaned rows are materialised once on shared storage (see `stage`), so
the checks, the conversion and the write all read that copy instead of re-running the
cleaning (and its de-duplication shuffle), and a lost executor does not restart the
whole lineage. A table is replaced only when it has no key and no type violations;
otherwise its previous content stays.

A build has a run id. Re-running a build with the same id resumes it: tables that
run already committed are not redone, and a table whose write stopped midway is
written again as a new version, which the earlier partial version never disturbs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.constraints import (
    conform,
    duplicate_keys,
    orphan_orders,
    type_check_counts,
    type_violation_rows,
)
from tillroll.plans.loads import clean_source, landed_sources, source_key_hash
from tillroll.schemas import WAREHOUSE_TABLES, WarehouseTable
from tillroll.session import scratch_path
from tillroll.sinks.warehouse import Warehouse, content_fingerprint
from tillroll.sources.landing import read_landed

# Lists of up to so many numbers (16 MB) are sent to the rows instead of the rows to them.
MOST_SENT_KEYS = 2_000_000

REPORT_SCHEMA = ("table_name string, rows long, key_violations long, type_violations long, "
                 "written boolean, fk_violations long")


def _type_checks(cleaned: DataFrame, table: WarehouseTable) -> DataFrame:
    """`type_check_counts` with the table's rows and its rows that fail a type (bad), in one pass."""
    return type_check_counts(cleaned, table, F.count("*").alias("rows"),
                             F.count_if(type_violation_rows(cleaned, table)).alias("bad"))


def _table_stats(checks: DataFrame, duplicates: DataFrame) -> dict:
    """rows, key_violations and type_violations, given a table's `_type_checks` and `duplicate_keys`."""
    stats = checks.select("rows", "bad").first()
    return {"rows": stats["rows"], "key_violations": duplicates.agg(F.coalesce(F.sum("occurrences"), F.lit(0))).first()[0],
            "type_violations": stats["bad"]}


def stage(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """`df` written once to shared storage and read back, with its lineage cut.

    Below spark.checkpoint.dir where the session names it; otherwise in the warehouse's own
    `_staging` folder, which is shared too. Later passes read only the columns they need.
    """
    spark = warehouse.spark
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        path = scratch_path(spark, name)
    else:
        path = f"{warehouse.root}/_staging/{name}-{Warehouse.new_version()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_by_key(warehouse: Warehouse, table: WarehouseTable, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw rows of `table` that have a primary key to themselves, and those that share one.

    Only the second can hold copies and repeated keys. Finding them moves one number per row,
    so the first, mostly nearly all, need not be moved or written to be compared.
    """
    key = source_key_hash(table)
    shared = stage(warehouse, f"{table.name}-shared", raw.groupBy(key.alias("_shared")).count()
                   .where("count > 1").select("_shared"))
    if shared.count() <= MOST_SENT_KEYS:
        shared = F.broadcast(shared)
    return tuple(raw.join(shared, key == F.col("_shared"), how) for how in ("left_anti", "left_semi"))


def stage_cleaned(warehouse: Warehouse, table: WarehouseTable, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows of `table`, written once: those with a key to themselves, and the others."""
    alone, sharing = split_by_key(warehouse, table, raw)
    return (stage(warehouse, table.name, clean_source(table, alone, unique=True)),
            stage(warehouse, f"{table.name}-sharing", clean_source(table, sharing)))


def load_table(warehouse: Warehouse, table: WarehouseTable, raw: DataFrame, run_id: str,
               clean: Callable[[DataFrame], DataFrame] | None = None) -> tuple[dict, DataFrame]:
    """Clean, check and (when clean) replace one table; returns its report and rows.

    A table this run already committed is not redone: its report comes from the
    commit record and its rows from the committed version. `clean` stands in for the
    table's usual cleaning where its rows come from another source.
    """
    done = warehouse.commit_of_run(table.name, run_id)
    if done is not None:
        report = {"table_name": table.name, "rows": done.rows,
                  "key_violations": done.key_violations,
                  "type_violations": done.type_violations, "written": True}
        return report, warehouse.read_version(table.name, done)

    if clean:
        cleaned = suspects = stage(warehouse, table.name, clean(raw))
    else:
        alone, sharing = stage_cleaned(warehouse, table, raw)
        cleaned, suspects = alone.union(sharing), sharing.union(alone.where(F.col(table.key).isNull()))
    duplicates = stage(warehouse, f"{table.name}-duplicates", duplicate_keys(suspects, table.name, table.key))
    checks = stage(warehouse, f"{table.name}-types", _type_checks(cleaned, table))
    stats = _table_stats(checks, duplicates)
    record_violations(warehouse, table, checks, duplicates, run_id)
    rows = conform(cleaned, table)
    written = stats["key_violations"] == 0 and stats["type_violations"] == 0
    if written:
        fingerprint = content_fingerprint(rows).first()["hash"]
        current = warehouse.current(table.name)
        if current is not None and current.fingerprint == fingerprint \
                and current.rows == stats["rows"]:
            version = current.version
        else:
            version = warehouse.write_version(table.name, rows)
        warehouse.commit(table.name, version, run_id, stats["rows"], 0, 0, fingerprint)
    return {"table_name": table.name, **stats, "written": written}, rows


def violations_table(table_name: str, check: str) -> str:
    """Name of the audit table holding `check` violations of `table_name`."""
    return f"{table_name}__{check}_violations"


def record_violations(warehouse: Warehouse, table: WarehouseTable, checks: DataFrame,
                      duplicates: DataFrame, run_id: str) -> None:
    """Write the violating keys and the per-column type violations of one table."""
    warehouse.replace_if_changed(violations_table(table.name, "key"), duplicates, run_id)
    counts = checks.filter(F.col("violations") > 0).drop("rows", "bad")
    warehouse.replace_if_changed(violations_table(table.name, "type"), counts, run_id)


def build_warehouse(spark: SparkSession, sources: Mapping[str, DataFrame],
                    warehouse: Warehouse, run_id: str | None = None,
                    tables: Sequence[WarehouseTable] = WAREHOUSE_TABLES) -> DataFrame:
    """Run the loads, then the foreign-key checks over their returned rows.

    The violating keys of each check are written as audit tables beside the warehouse
    tables (`<table>__key_violations`, `<table>__type_violations` and
    `orders_table__foreign_key_violations`). Returns one row per table: table_name, rows, key_violations, type_violations,
    written and fk_violations (orders breaking at least one foreign key, on the
    orders_table row; 0 elsewhere).
    """
    run_id = run_id or uuid.uuid4().hex
    reports, loaded = [], {}
    for table in tables:
        report, rows = load_table(warehouse, table, sources[table.source], run_id)
        reports.append(report)
        loaded[table.name] = rows
    fk_violations = 0
    if len(loaded) == len(WAREHOUSE_TABLES):
        orphans = violations_table("orders_table", "foreign_key")
        found = stage(warehouse, "orphans", orphan_orders(loaded["orders_table"], loaded))  # read twice
        warehouse.replace_if_changed(orphans, found, run_id)
        fk_violations = warehouse.current(orphans).rows
    out = [(r["table_name"], r["rows"], r["key_violations"], r["type_violations"],
            r["written"], fk_violations if r["table_name"] == "orders_table" else 0)
           for r in reports]
    return spark.createDataFrame(out, REPORT_SCHEMA)


def replace_from_source(table: WarehouseTable) -> Callable[..., DataFrame]:
    """A job that loads one table: clean, check types and keys, and replace it if both pass.

    The job takes (spark, folder, warehouse_root) and returns the cleaned rows either way;
    what broke a check is in the audit tables beside the table.
    """
    def load(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
        _report, rows = load_table(Warehouse.of_session(spark, warehouse_root), table,
                                   read_landed(spark, folder, table.source), uuid.uuid4().hex)
        return rows
    load.__name__ = f"replace_{table.name}"
    return load


def build_warehouse_job(spark: SparkSession, folder: str, warehouse_root: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Build the warehouse from the landed sources under `folder`."""
    return build_warehouse(spark, landed_sources(spark, folder),
                           Warehouse.of_session(spark, warehouse_root), run_id)


def resume_warehouse_build(spark: SparkSession, folder: str, run_id: str,
                           warehouse_root: str | None = None) -> DataFrame:
    """Finish the build `run_id`: tables it committed are kept, the rest are (re)done.

    Ends exactly as one uninterrupted build with that id would.
    """
    return build_warehouse(spark, landed_sources(spark, folder),
                           Warehouse.of_session(spark, warehouse_root), run_id)
