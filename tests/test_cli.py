"""The command line builds an extract file from a table folder."""

from __future__ import annotations

import glob

from rosterflow import cli


def test_live_extract_command(spark, tiny_dir, scratch):
    assert cli.main(["live-extract", "--tables", tiny_dir, "--out", f"{scratch}/x", "--single-file"]) == 0
    parts = glob.glob(f"{scratch}/x/part-*.csv")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as handle:
        header = handle.readline().rstrip("\n").split("\t")
    assert header[0] == "Employee" and header[-1] == "StaffTypeCode"
