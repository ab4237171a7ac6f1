"""Tests for landed provider responses. All response bodies, including the malformed ones, are synthetic."""

import datetime as dt
import json
import re
from decimal import Decimal

import pytest

from barlake.jobs.ingest import ingest_responses
from barlake.plans.files import file_outcomes, scan_csv_files, scan_json_files
from barlake.plans.folder import TableFolder
from barlake.schemas import FEED_FILES, REJECTED_FILES, WATCHLIST
from tests.rows import response_row, watchlist_rows, make_df, values

FIELDS = ["Date", "Open", "High", "Low", "Close", "Volume"]
HEADER = ",".join(FIELDS)
LINE = "2023-01-02,1,2,0.5,1.5,10"
RECORD = '{"Date":"2023-01-02","Open":1,"High":2,"Low":0.5,"Close":1.5,"Volume":10}'

CSV_OUTCOMES = {
    f"{HEADER}\n{LINE}": "ok",
    f"\r\n{HEADER}\r\n\r\n{LINE}\r\n": "ok",
    f"{HEADER},Note\n{LINE},n/a": "ok",
    f"{HEADER}\n2023-01-02,,NaN,null,-1e-3,12.0": "ok",
    HEADER: "empty",
    "\n\r\n": "empty",
    "": "empty",
    None: "empty",
    "Date,Open,High,Low,Close": "bad",
    f"{HEADER.lower()}\n{LINE}": "bad",
    f"{HEADER}\n{LINE},": "bad",
    f"{HEADER}\n{LINE}\n2023-01-03,1,2": "bad",
    f"{HEADER}\n{LINE}\n ": "bad",
    f"{HEADER}\n{LINE}.5": "bad",
    f"{HEADER}\n{LINE}000000000000000000": "bad",
    f"{HEADER}\n,1,2,0.5,1.5,10": "bad",
    f"{HEADER}\n2023-01-02,1d,2,0.5,1.5,10": "bad",
    f"{HEADER}\n2023-01-02,inf,2,0.5,1.5,10": "bad",
    f"{HEADER},Adj Close\n{LINE},n/a": "bad",
}

JSON_OUTCOMES = {
    RECORD: "ok",
    f" {RECORD} \r\n\n{RECORD}": "ok",
    RECORD.replace("1.5", "NaN").replace("10", "1.0e1"): "ok",
    RECORD.replace("}", ',"Note":{"Open":["}"]}}'): "ok",
    "\n": "empty",
    RECORD[:-1]: "bad",
    RECORD + RECORD: "bad",
    f"{RECORD},{RECORD}": "bad",
    f"{RECORD} x": "bad",
    f"{RECORD}]": "bad",
    f"[{RECORD}]": "bad",
    "null": "bad",
    "{}": "bad",
    RECORD.replace('"', "'"): "bad",
    RECORD.replace("Open", "open"): "bad",
    RECORD.replace("1.5", '"1.5"'): "bad",
    RECORD.replace("1.5", '"NaN"'): "bad",
    RECORD.replace("1.5", '""'): "bad",
    RECORD.replace("1.5", "true"): "bad",
    RECORD.replace("1.5", "Infinity"): "bad",
    RECORD.replace("10", "10.5"): "bad",
    RECORD.replace('"2023-01-02"', "20230102"): "bad",
    RECORD.replace("}", ',"Adj Close":"n/a"}'): "bad",
    RECORD.replace("}", ',"Note":oops}'): "bad",
    RECORD.replace("}", ",}"): "bad",
}


def reference_outcome(row) -> tuple[str, int]:
    """Return a response's expected outcome and bar count by parsing it line by line in plain Python."""
    lines = [line for line in re.split("\r?\n", row.body or "") if line]
    if row.fetch_error is not None or not lines:
        return ("empty" if row.fetch_error is None else "failed"), 0
    try:
        if row.file_format == "csv":
            header = lines[0].split(",")
            assert set(FIELDS) <= set(header)
            records = [
                dict(zip(header, line.split(","), strict=True)) for line in lines[1:]
            ]
        else:
            records = [
                {name: json.dumps(value) for name, value in json.loads(line).items()}
                for line in lines
            ]
        for record in records:
            dt.date.fromisoformat(
                re.match(r'"?(\d{4}-\d\d-\d\d)|', record["Date"])[1] or ""
            )
            raw_values = [
                record.get("Adj Close", ""),
                *(record[field] for field in FIELDS[1:]),
            ]
            assert [
                0 if text in ("", "NaN", "null") else Decimal(text)
                for text in raw_values
            ][-1] % 1 == 0
    except (AssertionError, ArithmeticError, KeyError, ValueError):
        return "bad", 0
    return ("ok" if records else "empty"), len(records)


def test_outcomes_match_reference_parser(spark, odd_tables, data_root):
    for data_dir in (odd_tables, str(data_root / "sf0.01")):
        expected = {
            row.file_id: reference_outcome(row)
            for row in TableFolder(spark, data_dir).answers().collect()
        }
        actual = file_outcomes(spark, data_dir).collect()
        assert {row.file_id: (row.outcome, row.bar_count) for row in actual} == expected
        assert len(actual) == len(expected)


def test_scans_csv_and_json_from_landing_directory(spark, tmp_path):
    files = {
        "007/1.csv": f"{HEADER}\r\n{LINE}\r\n",
        "007/2.csv": "<html>",
        "a.XN /monday.json": RECORD,
    }
    for name, body in files.items():
        path = tmp_path / f"stock_symbol={name}"
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(body.encode())
    csv_df, json_df = (
        scan(spark, "", landing_dir=str(tmp_path))
        for scan in (scan_csv_files, scan_json_files)
    )
    assert values(csv_df, "stock_symbol", "bar_no", "volume") == [("007", 1, 10)]
    assert values(json_df, "stock_symbol", "close_price") == [("a.XN ", 1.5)]


def test_ingest_quarantines_bad_responses_and_keeps_last_line_of_latest_response(
    spark, warehouse
):
    body_with_duplicates = f"{HEADER}\n{LINE}1\n{LINE}2"
    rows = [
        response_row(1, body_with_duplicates, hours=1),
        response_row(2, f"{HEADER}\n{LINE}"),
    ]
    rows += [response_row(3, "<html>"), response_row(4, None, fetch_error="timeout")]
    for _ in range(2):
        ingest_responses(
            warehouse,
            make_df(spark, FEED_FILES, rows),
            make_df(spark, WATCHLIST, watchlist_rows("A")),
        )
    assert values(warehouse.bronze.read(), "volume") == [102]
    quarantined = values(
        warehouse.table(REJECTED_FILES).read(), "file_id", "outcome", "body"
    )
    assert quarantined == [(3, "bad", "<html>"), (4, "failed", None)]
