"""Reference SQL of the jobs whose result can be stated exactly.

Each `.sql` file beside the jobs (in `plans/sql` and `streaming/sql`) is
written for DuckDB over the raw tables registered as views under their
names, with the sample salt, seed 42 and each job's default parameters.
The test suite runs every file against the job of the same name.
"""

from __future__ import annotations

from pathlib import Path

_DIRS = (Path(__file__).parent / "sql", Path(__file__).parent.parent / "streaming" / "sql")


def reference_sql(name: str) -> str | None:
    for d in _DIRS:
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for d in _DIRS:
        for path in sorted(d.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
