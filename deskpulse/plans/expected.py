"""Expected-result SQL (DuckDB dialect) stating what a job returns, one ``<query>.sql`` file per job.

The ``.sql`` files sit beside the job modules in this package.  The test
suite runs them over the same Parquet tables (each registered as a view named
like the table) and compares their rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every ``.sql`` file of this package."""
    out = {}
    for entry in resources.files("deskpulse.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
