"""Extract files are read by header names, whatever their case."""

from __future__ import annotations

from rosterflow.sources.tsv import read_tsv


def test_header_names_in_any_case(spark, scratch):
    with open(f"{scratch}/extract.txt", "w", encoding="utf-8") as file:
        file.write("LASTNAME\tuniquestateid\nDoe\t0000000001\n")
    rows = read_tsv(spark, f"{scratch}/extract.txt", ["UniqueStateId", "LastName"])
    assert rows.columns == ["UniqueStateId", "LastName"]
    assert [tuple(r) for r in rows.collect()] == [("0000000001", "Doe")]
