"""DuckDB statements that state what a query returns, one ``sql/<query>.sql`` file per query.

They read the input tables as views named after the tables and serve as
independent checks of the Spark jobs on small data.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as fh:
                out[name[:-4]] = fh.read()
    return out


SQL_STATEMENTS = load()
