"""Reference SQL for the analyses whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes analysis ``<name>`` in DuckDB over the raw
tables, registered as views under their export names (``customers``,
``store_orders``, ``order_items``, ``products``, ``campaigns``,
``order_changes``) with the export's column names. The tests run both sides on
the same tables and compare the rows. Rounding half away from zero is written
as integer arithmetic so that both sides agree to the cent.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of analysis ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every analysis that has one, keyed by analysis name."""
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        if fname.endswith(".sql"):
            out[fname[:-4]] = reference_sql(fname[:-4])
    return out
