"""DuckDB SQL that states what a query returns, over the tables registered as views under their names.

Each ``NAME.sql`` here restates one job from its definition alone (no HTML is
involved), so tests can compare the Spark job with an independent result.
Stored-table row order is the scan order of the view (``row_number() OVER ()``).
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_DIR, name + ".sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
