"""Paths of the test tables and comparison helpers."""

from __future__ import annotations

import os

# Holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``; it has no default.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def rows_by(df, key):
    """Collect a DataFrame into {key: row dict}."""
    out = {}
    for r in df.collect():
        d = r.asDict()
        k = tuple(d[c] for c in key) if isinstance(key, (list, tuple)) else d[key]
        out[k] = d
    return out
