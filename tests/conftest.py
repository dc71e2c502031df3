"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from errorscope.session import local_session

TABLES = ("car_features", "car_targets", "prediction_log", "csv_uploads", "model_registry",
          "linear_terms", "feature_roles")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck_db(data_dir):
    return duck(data_dir)


def _plain_times(df: pd.DataFrame) -> pd.DataFrame:
    """Time-zone-aware columns as naive UTC, as Spark returns them in a UTC session."""
    import datetime

    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            first = next((v for v in df[c] if v is not None and not (isinstance(v, float) and np.isnan(v))), None)
            if isinstance(first, datetime.date):
                df[c] = pd.to_datetime(df[c])
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if df[c].dtype.kind == "M":
            df[c] = df[c].astype("datetime64[us]")
    return df


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key, rtol: float = 1e-9):
    """Same rows and columns; doubles equal within rtol; nulls match nulls."""
    key = [key] if isinstance(key, str) else list(key)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    actual, expected = _plain_times(actual), _plain_times(expected)
    a = actual.sort_values(key).reset_index(drop=True)
    b = expected.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b), (len(a), len(b))
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            xx = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yy = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            same = (np.isnan(xx) & np.isnan(yy)) | (np.abs(xx - yy) <= rtol * np.maximum(1.0, np.abs(yy)))
            same |= (xx == yy)
            assert same.all(), f"{c}: {xx[~same][:5]} vs {yy[~same][:5]}"
        else:
            xs = [None if pd.isna(v) else str(v) for v in x]
            ys = [None if pd.isna(v) else str(v) for v in y]
            assert xs == ys, f"{c} differs"


def check_against_sql(spark, data_dir, duck_db, job, sql, key, rtol=1e-9):
    actual = job(spark, data_dir).toPandas()
    expected = duck_db.sql(sql).df()
    assert_frames_match(actual, expected[list(actual.columns)] if set(actual.columns) <= set(expected.columns)
                        else expected, key, rtol)
    return actual
