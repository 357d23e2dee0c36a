from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from courtcast.session import local_session
from courtcast.sources import RELATIONS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="courtcast-test-", dir="/tmp")
    session = local_session(cores=8, app_name="courtcast-tests", checkpoint_dir=f"{work}/shared")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RELATIONS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _close(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b)
        )
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _sort_key(v):
    v = _norm(v)
    if v is None:
        return (0, 0)
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, list):
        return (2, str([_sort_key(x) for x in v]))
    return (1, v)


def _records(df: pd.DataFrame) -> list[list]:
    return [[_norm(v) for v in row] for row in df.itertuples(index=False, name=None)]


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None, tol: float = 1e-9):
    """Same columns, same row count, and the same values row by row after sorting."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    a = sorted(_records(actual), key=lambda r: [_sort_key(r[i]) for i in idx])
    e = sorted(_records(expected), key=lambda r: [_sort_key(r[i]) for i in idx])
    bad = []
    for j, col in enumerate(cols):
        for ra, re_ in zip(a, e):
            if not _close(ra[j], re_[j], tol):
                bad.append((col, [ra[i] for i in idx], ra[j], re_[j]))
                break
    assert not bad, bad[:5]


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)
