"""Named queries. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding ``position_reports.parquet``,
``report_lines.parquet`` and ``text_lines.parquet``. Queries whose job
writes files put them in a fresh folder under the session's
``spark.checkpoint.dir`` and return the rows read back from what they wrote.

Queries that a SQL statement can define have it in a ``.sql`` file beside
this module, named after the query; ``reference_sql(name)`` returns it. The
statements read views named after the tables.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The SQL statement defining query ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have a defining SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
