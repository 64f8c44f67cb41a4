"""Jobs: the operators wired to tables. Each ``run_*`` function takes a session and the folder
holding the input tables, runs the job, and returns its result as a DataFrame."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what a job returns, over its input tables registered as views."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
