"""Checking SQL for the catalog report, written for DuckDB."""

from __future__ import annotations

from contrail.schemas import INPUT_SCHEMAS

# Row count of every registered input table.
CATALOG_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}"
    for name in INPUT_SCHEMAS)
