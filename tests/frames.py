"""Helpers that compare Spark results with DuckDB statements or Python rows."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def tables_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as _dt

        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def normalized(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns]
    rows = []
    for rec in frame.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in row) for row in df.collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame | list[tuple]) -> None:
    got = spark_rows(spark_df)
    if isinstance(expected, pd.DataFrame):
        want = normalized(expected, spark_df.columns)
    else:
        want = sorted((tuple(_norm_value(v) for v in r) for r in expected), key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in result {sorted(gs - ws, key=str)[:5]}; "
            f"only expected {sorted(ws - gs, key=str)[:5]}"
        )
