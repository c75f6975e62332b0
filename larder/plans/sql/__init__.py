"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each file is named after the job it describes and runs over views named like
the extracts.  Tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
