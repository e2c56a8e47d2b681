"""DuckDB statements that state what the jobs of this package return.

Each ``<job>.sql`` file beside the job code is one SELECT over the input tables,
registered as views under their table names. The tests run it next to the Spark job
and compare the rows; it is never used to compute a result.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))


def sql_for(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
