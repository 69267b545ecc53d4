"""DuckDB statements that state what some warehouse tables contain.

Each ``sql/<name>.sql`` file is one SELECT over the input tables registered
as views under their own names. The test suite runs them in DuckDB over the
same Parquet files and compares the rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the tables that have a reference statement."""
    folder = resources.files("admart.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference statement for table ``name``."""
    return (resources.files("admart.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
