"""Tests for parsing delivered files, using synthetic lines that are mostly malformed by design."""

import csv

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mulescope.schemas import DELIVERED_LINES
from mulescope.sources.deliveries import validate_lines, read_lines, rejected_lines
from tests.tables import (
    HEADER,
    format_csv_line,
    make_file_lines,
    make_df,
    make_transfer,
)


def collect_validated_lines(spark, *lines: str) -> list:
    rows = validate_lines(
        make_df(spark, DELIVERED_LINES, make_file_lines("file", *lines))
    ).collect()
    return sorted(rows, key=lambda row: row.line_no)[1:]


def test_line_status_uses_first_matching_rule(spark):
    statuses = {
        "a,01,b,01,5,3,1:2:3,01": "accepted",
        ",,,,,,,": "accepted",
        "": "empty",
        " ": "shape",
        "a,01,b,01,5,x,1:2:3": "shape",
        "a,01,b,01,5,3,1:2:3,01,": "shape",
        '"a,01,b,01,5,3,1:2:3,01': "shape",
        '"a"x,01,b,01,5,3,1:2:3,01': "shape",
        'a"x,01,b,01,5,3,1:2:3,01': "shape",
        '"a\\",01,b,01,5,3,1:2:3,01': "accepted",
        HEADER: "day",
    }
    assert [
        row.status for row in collect_validated_lines(spark, HEADER, *statuses)
    ] == list(statuses.values())


@pytest.mark.parametrize(
    "header", [HEADER + ",txn_amt", HEADER.upper(), " " + HEADER, HEADER + ',"']
)
def test_header_must_contain_each_column_exactly_once(spark, header):
    assert [
        row.status for row in collect_validated_lines(spark, header, "anything", "")
    ] == ["header", "empty"]


def test_txn_date_must_be_int32_or_empty(spark):
    valid_days = {
        "+7": 7,
        "-0": 0,
        "0" * 30 + "12": 12,
        "-2147483648": -(2**31),
        "": None,
    }
    invalid_days = ["2147483648", "1.0", " 1", "1e2", "１", "D1", "+"]
    lines = [
        format_csv_line(make_transfer("a", "b", day=day))
        for day in [*valid_days, *invalid_days]
    ]
    rows = collect_validated_lines(spark, HEADER, *lines)
    assert [row.txn_date for row in rows if row.status == "accepted"] == list(
        valid_days.values()
    )
    assert [row.status for row in rows[len(valid_days) :]] == ["day"] * len(
        invalid_days
    )


def test_txn_amt_parses_as_finite_decimal_or_null(spark):
    amounts = {"1.5e3": 1500.0, "-.5": -0.5, "+5.": 5.0, "1E-2": 0.01}
    amounts |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1,200", " 5", "5d", "0x10", ".", ""]
    )
    rows = collect_validated_lines(
        spark,
        HEADER,
        *[format_csv_line(make_transfer("a", "b", text)) for text in amounts],
    )
    assert [row.txn_amt for row in rows if row.status == "accepted"] == list(
        amounts.values()
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(st.text('ab ,"\\\t#é帳\U0001f3e6', max_size=6), min_size=40, max_size=60)
)
def test_text_round_trips_through_csv_quoting(spark, ids):
    quoting_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    lines = [
        format_csv_line(make_transfer(text, "b"), mode)
        for mode in quoting_modes
        for text in ids
    ]
    assert [
        row.from_acct for row in collect_validated_lines(spark, HEADER, *lines)
    ] == [i or None for i in ids] * 2


def test_long_lines_are_not_truncated(spark):
    long_text = 'a "quoted", word ' * 50_000
    extra_columns = ",x" * 20_000
    [row] = collect_validated_lines(
        spark,
        HEADER + extra_columns,
        format_csv_line(make_transfer(long_text, "b")) + extra_columns,
    )
    assert row.from_acct == long_text


def test_rejected_lines_include_raw_text_and_reason(spark):
    lines_df = make_df(
        spark, DELIVERED_LINES, make_file_lines("file", HEADER, "", "too,short")
    )
    assert rejected_lines(validate_lines(lines_df)).collect() == [
        ("file", 3, "too,short", "shape")
    ]


def test_line_numbers_are_correct_across_input_splits(spark, configure, tmp_path):
    files = {
        "long.csv": [f"line {i}" if i % 50 else "" for i in range(1, 900)],
        "short.csv": ["x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    configure("spark.sql.files.maxPartitionBytes", "1000")
    rows = read_lines(spark, str(tmp_path)).collect()
    assert sorted(rows) == [
        row for name in files for row in make_file_lines(name, *files[name])
    ]
