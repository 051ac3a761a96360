"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["train_leads", "test_leads", "lead_events", "score_requests", "lead_scores", "tuning_trials"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, sql: str, data_dir: str, key: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Spark and DuckDB give the same columns and the same multiset of rows."""
    expected = duckdb_result(sql, data_dir)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    sort_cols = key or cols

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[cols.index(c)] for c in sort_cols))

    g = sorted(rows_of(got, cols), key=sort_key)
    e = sorted(rows_of(expected, cols), key=sort_key)
    for rg, re_ in zip(g, e):
        for c, x, y in zip(cols, rg, re_):
            assert _same(x, y, rel, abs_tol), (c, rg, re_)
