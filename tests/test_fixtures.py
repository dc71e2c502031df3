"""Hand-checkable values: small tables built here, expected values worked out
from the definitions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from errorscope.operators.residuals import regression_residuals
from errorscope.plans.features import flag_rows

REG = [(1, 10.0, 12.0), (2, 20.0, 18.0), (3, 40.0, 30.0), (4, 50.0, 55.0)]
CLS = [(1, 1, 0.9), (2, 1, 0.4), (3, 0, 0.6), (4, 0, 0.4), (5, 0, 0.2), (6, 0, 0.1)]


@pytest.fixture
def reg(spark):
    df = spark.createDataFrame(REG, "row_id long, y double, prediction double")
    return regression_residuals(df).withColumn("g", F.lit("m"))


@pytest.fixture
def cls(spark):
    return spark.createDataFrame(CLS, "row_id long, y int, score double").withColumn("g", F.lit("m"))


def test_zero_target_gives_null_mape(spark):
    df = regression_residuals(spark.createDataFrame([(1, 0.0, 1.0)], "row_id long, y double, prediction double"))
    assert df.first().mape is None


def test_high_error_flag(reg):
    rows = flag_rows(reg).orderBy("row_id").collect()
    assert rows[0].p90 == pytest.approx(8.5)
    assert [r.is_high for r in rows] == [False, False, True, False]
