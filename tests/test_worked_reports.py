"""Reports over small hand-made tables, with results worked out by hand."""

from __future__ import annotations

import tempfile

import pytest

from rosterflow.plans import  quality
from tests import fixtures

FILE = fixtures.ASSOC_FILE
AT = fixtures.TS(2020, 3, 6, 13, 0)
TEACHERS = ["0000000001", "0000000003", "0000000003", " 0000000001", "tba", "TBA", "", None, "0000000009",
            "0000000002", "0000000007"]


def save(tables, folder):
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def worked_dir(spark):
    tables = {**fixtures.live_tables(spark), **fixtures.staged_tables(spark)}
    rehired = fixtures.frame(spark, "employee", [(8, "000000001", "Ada", None, "Stone", None, None)])
    tables["employee"] = tables["employee"].unionByName(rehired)
    tables["assoc_xml"] = fixtures.associations(spark, TEACHERS)
    return save(tables, tempfile.mkdtemp(prefix="rosterflow-worked-"))


def test_field_validation_names_bad_values(spark, scratch):
    # made-up raw values, some of them wrong on purpose
    years = ["999.5", "1e2", "255.4", "255.5", " 12 ", None, "-3", "N/A"]
    empuser = [(n, 32001, "x", value) for n, value in enumerate(years, 1)] + [(9, 32000, "x", "junk")]
    staged = ["200", "1200", "2.5", "", " 7", None]
    dates = ["13011990", "02301990", "02281990", "", None]
    save({
        "empuser": fixtures.frame(spark, "empuser", empuser),
        "pem_040": fixtures.frame(spark, "pem_040", [
            (n, f"s{n}", None, None, None, None, None, None, value) for n, value in enumerate(staged, 1)]),
        "pem_043": fixtures.frame(spark, "pem_043", [
            (f"d{n}", None, value, *[None] * 6) for n, value in enumerate(dates, 1)]),
    }, scratch)
    got = {tuple(row) for row in quality.staff_field_validation(spark, scratch).collect()}
    assert got == {
        ("empuser.tcode3", "1", "999.5", "out_of_range"), ("empuser.tcode3", "2", "1e2", "not_a_number"),
        ("empuser.tcode3", "4", "255.5", "out_of_range"), ("empuser.tcode3", "7", "-3", "out_of_range"),
        ("empuser.tcode3", "8", "N/A", "not_a_number"),
        ("pem_040.t_years", "2", "1200", "out_of_range"), ("pem_040.t_years", "3", "2.5", "not_a_number"),
        ("pem_043.dob", "d1", "13011990", "bad_date"), ("pem_043.dob", "d2", "02301990", "bad_date")}
