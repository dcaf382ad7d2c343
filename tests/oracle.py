"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["survey_responses", "survey_csv_lines", "health_messages", "prediction_messages",
          "model_bundles", "bundle_features", "holdout_scores"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 9)) for x in r)
    return sorted(out, key=key)


def assert_same(spark_df, con, sql: str, rel=1e-9, abs_tol=1e-9):
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, b)
            elif hasattr(x, "timestamp") and hasattr(y, "timestamp"):
                assert abs(x.timestamp() - y.timestamp()) < 1e-6, (a, b)
            else:
                assert x == y, (a, b)
    return got
