"""Reference SQL for the reports whose result plain SQL states exactly.

Each ``sql/<name>.sql`` file computes report ``name`` over the input tables registered as
views under their own names, in DuckDB's dialect.  Tests run both and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text, for every file in the sql folder."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
