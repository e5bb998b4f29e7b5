"""CSV files read from storage number their lines like the line table."""

from __future__ import annotations

import os

from aerotally.sources import csv_files
from helpers import sorted_rows

# Made-up files: a byte-order mark, carriage returns, quoted commas, blank
# lines, and enough lines that a small split size cuts each file in pieces.
FILES = {
    "flightData/a.csv": ["﻿passengerId,flightId,from,to,date\r"]
    + [f'{i},F{i % 7},"U,K",FR,2023-1-{1 + i % 28}\r' for i in range(300)]
    + ["", "9,F9,UK,DE,2023-02-30"],
    "flightData/sub/b.csv": ["date,flightId,passengerId,to,from"]
    + [f"2024-02-{1 + i % 29},G{i % 5},{i},ES,IT" for i in range(200)],
    "passengers/p.csv": ["passengerId,firstName,lastName", '7,"Ana, María",Núñez', "8,,x"],
}


def _write(root):
    rows = []
    for name, lines in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            for no, line in enumerate(lines, start=1):
                fh.write(line + "\n")
                rows.append((name, no, line))
    return rows


def test_lines_numbered_across_splits(spark, scratch):
    expected = _write(scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = csv_files.read_text_lines(spark, scratch)
        assert got.rdd.getNumPartitions() > 3
        # The text reader drops a byte-order mark at the start of a file.
        expected = [(f, n, t.removeprefix("\ufeff") if n == 1 else t) for f, n, t in expected]
        assert sorted_rows(got) == sorted_rows(spark.createDataFrame(expected, got.schema))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_names_with_special_characters(spark, tmp_path):
    """Spaces, signs and accents in folder and file names, all made up."""
    from aerotally.sources.csv_files import read_text_lines

    names = ["flightData/a b.csv", "flightData/c+d%20é.csv"]
    root = tmp_path / "my data+é"
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("x\ny\n")
    got = read_text_lines(spark, str(root)).collect()
    assert sorted((r.fileName, r.lineNo) for r in got) == [(n, k) for n in sorted(names) for k in (1, 2)]


def test_country_code_before_a_line_end_is_listed(spark):
    from aerotally.operators.quality import country_code_audit

    rows = spark.createDataFrame([("1", "1", "UK\n", "FR", None)], "passengerId string, flightId string, from string, to string, date date")
    assert [r.value for r in country_code_audit(rows).collect()] == ["UK\n"]
