"""Jobs that read a folder of event tables and run whole flows."""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns, from its .sql file."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
