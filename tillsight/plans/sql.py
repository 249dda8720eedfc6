"""Access to the reference SQL kept beside each job.

Each ``<query>.sql`` file states in plain SQL (DuckDB dialect, tables named
as the retail tables) what the job of the same name returns. The test suite
runs it as an independent check of the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in the given jobs package."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_queries(package: str) -> dict[str, str]:
    """All reference SQL files of a jobs package, by query name."""
    out = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
