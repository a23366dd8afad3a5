"""Landing extracts that arrive as CSV files."""

from __future__ import annotations

from ledgerlake.functions.numbers import parse_decimal, parse_int
from ledgerlake.sources.extracts import csv_ingest


def test_every_csv_line_is_landed_or_rejected(spark, tmp_path):
    # Made-up lines: quoted, short, long, unclosed, and one with empty fields.
    lines = ["branch_id,branch_name,city,region,opening_date", 'B1,"North, Main",Leeds,North,2001-02-03', "B2,Short", "B3,a,b,c,d,e", 'B4,"open,c,d,e', "B5,,,,"]
    (tmp_path / "branches.csv").write_text("\n".join(lines) + "\n")
    rows, rejected = csv_ingest(spark, str(tmp_path / "branches.csv"), "branches")
    landed = {r.branch_id: tuple(r) for r in rows.collect()}
    assert landed == {"B1": ("B1", "North, Main", "Leeds", "North", "2001-02-03"), "B5": ("B5", None, None, None, None)}
    assert {r.line[:2]: r.reason for r in rejected.collect()} == {
        "B2": "expected 5 fields, found 2",
        "B3": "expected 5 fields, found 6",
        "B4": "malformed quoting",
    }


def test_numbers_ending_in_a_line_break_are_null(spark):
    df = spark.createDataFrame([("12.50\r",), ("12\n",), ("12",)], "v string")
    assert [tuple(r) for r in df.select(parse_decimal("v").cast("string"), parse_int("v")).collect()] == [(None, None), (None, None), ("12.00", 12)]


def test_a_line_that_repeats_the_header_is_kept(spark, tmp_path):
    header = "branch_id,branch_name,city,region,opening_date"
    folder = tmp_path / "branches.csv"
    folder.mkdir()
    # Made-up parts: the header alone, and one that a faulty export repeats below it.
    (folder / "1.csv").write_text(f"{header}\nB1,,,,\n{header}\n{header}\n\n")
    (folder / "2.csv").write_text(f"{header}\n")
    rows, rejected = csv_ingest(spark, str(folder), "branches")
    assert sorted(r.branch_id for r in rows.collect()) == ["B1", "branch_id", "branch_id"]
    assert [tuple(r)[1:] for r in rejected.collect()] == [("", "expected 5 fields, found 1")]
