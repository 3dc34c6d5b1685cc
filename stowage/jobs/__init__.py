"""Built-in jobs that run on a directory of Parquet tables.

Each job takes a SparkSession and the data directory, and returns a DataFrame. Output tables are
written to the ``into`` warehouse, or to shared scratch space by default. If a result can be
expressed in plain SQL, tests compare it against the DuckDB reference query in ``sql/<job>.sql``.
"""

from __future__ import annotations

from importlib import resources


def get_expected_sql(job_name: str) -> str | None:
    """Return the job's reference SQL query, or None if it has none."""
    sql_file = resources.files(__name__) / "sql" / f"{job_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
