"""Unoptimized DuckDB reference queries for some jobs. Tests compare their results with the job output."""

from pathlib import Path


def render_statement(name: str, **tables: str) -> str:
    """Load the named SQL statement. `tables` maps each non-input table it reads to a query, prepended as a CTE."""
    sql = (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    ctes = ", ".join(f"{table} AS (\n{query})" for table, query in tables.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if tables else sql
