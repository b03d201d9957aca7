"""Reference SQL (DuckDB dialect) stating what a job returns, used to test it.

Each `<job name>.sql` file beside the job modules is a query over the job's
input tables, registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """{job name: SQL text} for every job with reference SQL."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
