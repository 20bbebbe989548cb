"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "ratings", "rating_lines", "movies", "viewers", "feature_records", "rec_requests",
    "recall_lists", "ranked_lists", "model_replies", "train_log", "movie_vectors",
    "documents", "embeddings", "pages", "labels",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (np.floating, float, np.integer, int)):
        f = float(v)
        return None if math.isnan(f) else round(f, digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, cols, digits) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, sql: str, folder: str, digits: int = 6) -> tuple[bool, str]:
    """True when both results hold the same rows (floats rounded to ``digits``)."""
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return False, f"DuckDB result lacks columns {missing}"
    a, b = rows(got, cols, digits), rows(want, cols, digits)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    return False, (f"spark {len(a)} rows, duckdb {len(b)} rows; "
                   f"only spark: {list(sa - sb)[:3]}; only duckdb: {list(sb - sa)[:3]}")
