"""Compare a Spark result with oracle SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["click_events", "log_lines", "articles", "corpus_lines", "count_lines", "shingle_sets", "training_points"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isinf(v):
            return v
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    pdf = df.toPandas() if hasattr(df, "toPandas") else df
    cols = columns or list(pdf.columns)
    return sorted((tuple(_norm(_py(v)) for v in rec) for rec in pdf[cols].itertuples(index=False)), key=repr)


def _py(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist"):
        return v.tolist()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def assert_matches_sql(spark_df, data_dir: str, sql: str, columns=None):
    columns = columns or spark_df.columns
    expected = duck(data_dir).execute(sql).df()
    got = rows_of(spark_df.select(*columns).toPandas(), columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
