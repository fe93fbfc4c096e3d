"""Jobs: each reads a folder of tables, runs operators and returns a DataFrame."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Plain SQL (DuckDB dialect) stating what the job ``name`` returns, for tests."""
    return (_SQL_DIR / f"{name}.sql").read_text()
