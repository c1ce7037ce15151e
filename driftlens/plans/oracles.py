"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each ``.sql`` file beside the jobs computes one job's result over the
tables registered as views under their own names.  The test suite runs
them with DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``driftlens/plans/<name>.sql``."""
    return resources.files("driftlens.plans").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.name[:-4] for p in resources.files("driftlens.plans").iterdir()
                  if p.name.endswith(".sql"))
