"""Reports that have reference SQL, over whole test tables and over the odd ones."""

import os

import duckdb
import pytest

from errorscope.llm import exact_dedup, licenses, line_dedup
from tests.llm.helpers import BASE, documents


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
@pytest.mark.parametrize(("report", "sql"), [
    (line_dedup.repeated_line_report, line_dedup.REPEATED_LINES_SQL),
    (exact_dedup.exact_copy_report, exact_dedup.EXACT_COPIES_SQL),
    (licenses.license_report, licenses.LICENSE_PHRASES_SQL)])
def test_report_equals_sql(spark, report, sql, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    expected = con.sql(sql)
    got = report(spark, folder).select(*expected.columns).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected.fetchall(), key=str)


def test_repeated_lines_stay_in_the_last_document(spark):
    docs = documents(spark)
    kept = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert (kept[11], kept[12], kept[13]) == ("first", "second", "third\n a shared line of some length")
    assert (kept[0], kept[3], kept[4], kept[5]) == (None, "", "", BASE.upper())
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns


def test_copies_found_with_and_without_given_hashes(spark):
    docs = documents(spark)
    own = {tuple(r) for r in exact_dedup.copy_groups(docs).collect()}
    assert own == {tuple(r) for r in exact_dedup.copy_groups(docs, exact_dedup.content_hashes(docs)).collect()}
    assert own == {(0, 2, 3), (1, 2, 3), (2, 2, 3), (3, 3, 2), (4, 3, 2), (8, 9, 2), (9, 9, 2)}


def test_notice_in_other_words_and_order(spark):
    texts = ["x Released under an MIT license y", "the mit is under released", "under the MIT\nlicense, under the mit license", None]
    rows = licenses.find_licenses(documents(spark, texts)).where("label IS NOT NULL").collect()
    assert {(r["doc_id"], r["label"], r["in_order"]) for r in rows} == {
        (0, "mit", False), (1, "mit", False), (2, "mit", True), (2, "mit", False)}
    assert sorted(r["start"] for r in rows if r["in_order"]) == [0, 4]


def test_notices_of_other_licences_are_told_apart(spark):
    expected = {
        "Licensed under CC BY-SA 4.0": set(), "Licensed under CC BY-NC 4.0": {"cc-by-nc"},
        "Released under the BSD license": set(), "Released under the Apache license": set(), "Released under an MIT license": {"mit"},
        "Licensed under the GNU General Public License version 2": set(), "GNU General Public License version 2": set(),
        "licensed under the GNU General Public License v3": {"gpl-3"}, "Licensed under the GNU General Public License, version 3": {"gpl-3"},
        "Licensed under the GNU Lesser General Public License version 3": set(),
        "Licensed under the Apache License, Version 1.0": set(), "Licensed under the Apache License, Version 2.0": {"apache-2"},
        "subject to the terms of the Eclipse Public License v. 2.0": set(), "subject to the terms of the Mozilla Public License, v. 2.0": {"mpl-2"},
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": set(),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {"mit"}}
    found = {text: set() for text in expected}
    for r in licenses.find_licenses(documents(spark, list(expected))).where("label IS NOT NULL").collect():
        found[list(expected)[r["doc_id"]]].add(r["label"])
    assert found == expected


@pytest.mark.parametrize("run", [line_dedup.drop_repeated_lines, exact_dedup.copy_groups, licenses.find_licenses])
def test_empty_table(spark, run):
    assert run(documents(spark).limit(0)).count() == 0
