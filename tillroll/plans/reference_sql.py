"""Reference SQL for the jobs, in DuckDB's dialect, over the raw source tables.

Each `sql/<job>.sql` is a plain SELECT; the cleaned warehouse rows it may use are the
CTEs of `sql/warehouse_rows.sql`, prefixed here. `{{other_job}}` in a file stands for
the SELECT of another job, for statements composed from several. The SQL is an independent statement
of what each job returns, used to test the Spark plans on small data.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_CTES = "warehouse_rows"


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != _CTES)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job `name`."""
    ctes = (SQL_DIR / f"{_CTES}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    body = re.sub(r"\{\{(\w+)\}\}", lambda m: (SQL_DIR / f"{m.group(1)}.sql").read_text(), body)
    return f"WITH\n{ctes}\n{body}"
