"""Odd inputs: uploaded files with broken lines, empty and constant columns."""

from __future__ import annotations

import pytest
from errorscope.plans.uploads import upload_scored_metrics
from errorscope.sources.uploads import cell_problems, parse_uploads

# Made-up uploaded files for the test: file 1 has the usual column order with
# Windows line ends, a blank line, a short line, a bad key, a sentinel and a
# repeated key; file 2 orders columns differently and has no model_pred.
LINES = [
    (1, 1, ";cylinders;displacement;horsepower;weight;acceleration;model year;origin;mpg;model_pred\r"),
    (1, 2, "10;4;111.0;61;1777;19.5;73;2;33.0;31.5\r"),
    (1, 3, "\r"),
    (1, 4, "11;4;111.0\r"),
    (1, 5, "x1;4;111.0;61;1777;19.5;73;2;33.0;31.5\r"),
    (1, 6, "12;6;200.0;?;3000;15.0;75;1;20.0;21.0\r"),
    (1, 7, "10;4;112.0;62;1788;19.0;73;2;32.0;30.0\r"),
    (2, 1, ";mpg;origin;model year;acceleration;weight;horsepower;displacement;cylinders"),
    (2, 2, " 7 ; 30.5;2;80;16.0;2000; 70 ;90.0;4"),
    (2, 3, "8;n/a;2;80;16.0;2000;70;90.0;4.0"),
]


@pytest.fixture
def uploads(spark):
    return spark.createDataFrame(LINES, "upload_id long, line_no int, line string")


def test_upload_rows_bind_columns_by_name(uploads):
    rows, quarantine, _ = parse_uploads(uploads)
    got = {(r.upload_id, r.line_no): r for r in rows.collect()}
    assert sorted(got) == [(1, 2), (1, 6), (1, 7), (2, 2), (2, 3)]
    r = got[(1, 2)]
    assert (r.row_key, r.cylinders, r.weight, r.model_year, r.mpg, r.model_pred) == (10, 4, 1777, 73, 33.0, 31.5)
    assert got[(1, 6)].horsepower is None
    r = got[(2, 2)]
    assert (r.row_key, r.mpg, r.horsepower, r.cylinders, r.model_pred) == (7, 30.5, 70.0, 4, None)
    assert got[(2, 3)].mpg is None and got[(2, 3)].cylinders == 4
    reasons = {(r.upload_id, r.line_no): r.reason for r in quarantine.collect()}
    assert reasons == {(1, 4): "field count", (1, 5): "bad key"}


def test_upload_cell_counts(uploads):
    counts = {r.upload_id: r for r in cell_problems(uploads).collect()}
    assert counts[1].n_sentinel == 1
    assert counts[2].n_non_numeric == 1


def test_upload_cells_that_are_not_numbers(spark):
    # An uploaded file made up for this test.
    lines = [(1, 1, ";cylinders;displacement"), (1, 2, "1;99999999999;NaN"), (1, 3, "2;5d;5d"),
             (1, 4, "99999999999999999999;4;1.5"), (1, 5, "3;4;-1.5e2")]
    rows, quarantine, _ = parse_uploads(spark.createDataFrame(lines, "upload_id long, line_no int, line string"))
    assert {(r.row_key, r.cylinders, r.displacement) for r in rows.collect()} == {(1, None, None), (2, None, None), (3, 4, -150.0)}
    assert [(r.line_no, r.reason) for r in quarantine.collect()] == [(4, "bad key")]


def test_upload_with_a_header_only(spark, tmp_path):
    spark.createDataFrame([(5, 1, ";mpg;model_pred")], "upload_id long, line_no int, line string").write.parquet(
        str(tmp_path / "csv_uploads.parquet"))
    (row,) = upload_scored_metrics(spark, str(tmp_path)).collect()
    assert (row.upload_id, row.n_lines, row.n_parsed, row.n_usable, row.mae) == (5, 0, 0, 0, None)
