"""Folders of delimited scored files. The files are made up for the test."""

from __future__ import annotations

import random

import pytest
from errorscope.plans.uploads import audit_scored_files
from errorscope.sources.uploads import UPLOAD_COLUMNS, read_scored_files

NAMES = ["cylinders", "displacement", "horsepower", "weight", "acceleration", "model year", "origin", "mpg", "model_pred"]


def scored_rows(n, seed):
    draw = random.Random(seed)
    return [dict(zip(NAMES, (4, 100.5, 90 + k % 7, 2000 + k, 15.5, 76, 1, draw.randint(10, 40), draw.randint(10, 40)), strict=True))
            for k in range(n)]


def write(path, names, rows, end="\n", extra=()):
    lines = [";" + ";".join(names)] + [f"{k};" + ";".join(str(r[c]) for c in names) for k, r in enumerate(rows)] + list(extra)
    path.write_bytes((end.join(lines) + end).encode())


def statements(spark, folder, **more):
    found = {}
    for r in audit_scored_files(spark, str(folder), **more).collect():
        found.setdefault(r["file"].rsplit("/", 1)[1], {})[r["threshold"]] = tuple(r)[2:]
    return found


def test_a_large_file_has_one_header(spark, tmp_path):
    write(tmp_path / "large.csv", NAMES[::-1], scored_rows(3000, 3))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # splits the file
    try:
        assert statements(spark, tmp_path)["large.csv"][0.5][0] == 3000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_files_without_usable_rows_and_broken_lines(spark, tmp_path):
    folder, kept = tmp_path / "files", str(tmp_path / "quarantine")
    folder.mkdir()
    (folder / "empty.csv").write_bytes(b"")
    write(folder / "header.csv", NAMES, [])
    write(folder / "unscored.csv", NAMES[:-1], scored_rows(5, 4))
    write(folder / "broken.csv", NAMES, scored_rows(2, 5), extra=["", "7;4", "x;4;1;1;1;1;1;1;1;1", "9;4;?;1;1;1;76;1;10;11"])
    found = statements(spark, folder, quarantine_dir=kept)
    assert "empty.csv" not in found
    for file in "header.csv", "unscored.csv":
        assert list(found[file].values()) == [(0, None, None, None)] * 4
    assert {r[0] for r in found["broken.csv"].values()} == {2}
    lines = {(r["file"].rsplit("/", 1)[1], r["line"], r["reason"]) for r in spark.read.parquet(kept).collect()}
    assert lines == {("broken.csv", "7;4", "field count"), ("broken.csv", "x;4;1;1;1;1;1;1;1;1", "bad key")}


def test_each_cell_is_read_once(spark, tmp_path):
    """Rows with a null cell or without consumption don't count, and finding them takes no second reading."""
    write(tmp_path / "odd.csv", NAMES, scored_rows(3, 6), extra=["3;4;1;1;1;1;76;1;0;11", "4;;1;1;1;1;76;1;10;11", "5;4.5;1;1;1;1;76;1;10;11",
                                                                "0;4;1;1;1;1;76;1;10;40", "0;4;1;1;1;1;76;1;10;40"])
    found = audit_scored_files(spark, str(tmp_path))
    assert {(r.n, r.max_error) for r in found.collect()} == {(5, 3.0)}
    assert "RLIKE" not in found._jdf.queryExecution().optimizedPlan().toString()
    _, rows, _ = read_scored_files(spark, str(tmp_path))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == len(UPLOAD_COLUMNS) + 1  # and the key
