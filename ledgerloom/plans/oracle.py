"""DuckDB statements of what several jobs return, used to test them.

Each statement reads the input tables as views named after them
(``raw_sales``, ``inbox_files``, ``etl_stats``, ``dim_customer``,
``dim_product``, ``fact_sales``, ``ingest_runs``).  The ``.sql`` files live beside the
plans that run the jobs, one per job, named after it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
