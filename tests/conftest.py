"""Shared fixtures: one local Spark session, the table folder, and a DuckDB
connection with the same Parquet tables registered as views.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from featureline.session import build_session

SCALE = os.environ.get("TEST_SCALE", "sf0.01")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app="featureline-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="featureline-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return os.path.join(data_root(), SCALE)


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and type(v).__name__ == "Decimal":
        return int(v) if v == int(v) else float(v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda t: repr(t))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, duck_con, sql: str, ordered: bool = False):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    got_rows = [tuple(r) for r in df.collect()]
    cur = duck_con.execute(sql)
    want_rows = cur.fetchall()
    want_cols = [d[0] for d in cur.description]
    assert list(df.columns) == want_cols, (df.columns, want_cols)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    if ordered:
        got, want = [tuple(_norm(x) for x in r) for r in got_rows], [tuple(_norm(x) for x in r) for r in want_rows]
    else:
        got, want = _rows(got_rows), _rows(want_rows)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:5]


@pytest.fixture(scope="session")
def matches():
    return assert_matches_sql
