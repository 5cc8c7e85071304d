"""Expected-result SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``<job>.sql`` file beside this module computes what the job of the same
name returns, over the tables registered as views under their names. Tests
compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def expected_queries() -> dict[str, str]:
    """Map of job name to the SQL stating its result."""
    folder = resources.files("spillway.plans") / "sql"
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
