"""Reference SQL for the reports, in DuckDB's dialect.

Each ``<name>.sql`` states what the Spark job of the same name returns,
over the tables registered as views under their file names
(``wh_fact_snapshot``, ``staff_snapshot`` ...).  The test suite runs both and
compares the results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
