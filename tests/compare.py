"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import json

import duckdb
import numpy as np
import pandas as pd

from chainlens.session import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm_time(s: pd.Series) -> pd.Series:
    return pd.to_datetime(s, utc=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9) -> None:
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = actual.sort_values(key).reset_index(drop=True)
    b = expected.sort_values(key).reset_index(drop=True)[list(a.columns)]
    for c in a.columns:
        x, y = a[c], b[c]
        if c == "payload":
            bad = pd.Series([json.loads(p) != json.loads(q) for p, q in zip(x, y)])
        elif str(x.dtype).startswith("datetime") or str(y.dtype).startswith("datetime"):
            x, y = _norm_time(x), _norm_time(y)
            bad = ~((x == y) | (x.isna() & y.isna()))
        elif x.dtype.kind == "f" or y.dtype.kind == "f":
            bad = ~np.isclose(x.astype(float), y.astype(float), rtol=rtol, atol=1e-12, equal_nan=True)
        else:
            bad = ~((x.astype(str) == y.astype(str)) | (x.isna() & y.isna()))
        assert not bad.any(), f"column {c}: {int(bad.sum())} differ, e.g. {a[bad].head(2).to_dict('records')} vs {b[bad].head(2).to_dict('records')}"
