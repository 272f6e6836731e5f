"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named for the job it describes and reads the tables as views
under their stored names. The test suite runs them beside the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
