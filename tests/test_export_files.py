"""Export-file parsing: hand-made lines checked against Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal

from basketry.sources import export_files as X

# Made up for the test: two small export files, one per header style, with
# quoted commas, doubled quotes, empty fields and broken lines.
CURRENT = [
    X.CURRENT_HEADER,
    '536365,85123A,"WHITE HANGING HEART, T-LIGHT",6,2023-11-01 08:26:00,2.5500,10100265.0,United Kingdom',
    '536366,22633,"HAND WARMER ""UNION JACK""",6,2023-11-01 08:28:00,1.85,,France',
    'C536367,22632,,-2,2023-11-02 09:00:00,1.85,10100300.0,Germany',
    '536368,22633,HAND WARMER,6,not a date,1.85,10100265.0,United Kingdom',
    '536369,22633,HAND WARMER,6',
    '536370,22633,HAND WARMER,six,2023-11-01 08:28:00,1.85,10100265.0,United Kingdom',
    '',
]
LEGACY = [
    X.LEGACY_HEADER,
    '540001,21730,"GLASS STAR, FROSTED",12,11/3/2023 9:05,4.25,10100400,Spain',
    ',POST,POSTAGE,1,1/15/2023 14:30,18,,Spain',
]


def _lines(spark):
    rows = []
    for name, lines in [("feed/retail_export_20231101.csv", CURRENT), ("feed/retail_export_20231103.csv", LEGACY)]:
        for no, line in enumerate(lines):
            rows.append((dt.date(2023, 11, 3), name, no, line))
    return spark.createDataFrame(rows, "drop_date date, file_name string, line_no int, line string")


def _expected_fields(line: str) -> list[str | None] | None:
    fields = next(csv.reader([line]))
    if len(fields) != 8:
        return None
    return [f if f != "" else None for f in fields]


def test_fields_match_python_csv(spark):
    classified = X.classify_lines(_lines(spark)).orderBy("file_name", "line_no").collect()
    by_key = {(r.file_name, r.line_no): r for r in classified}
    for no, line in enumerate(CURRENT[1:], start=1):
        row = by_key[("feed/retail_export_20231101.csv", no)]
        if line == "":
            assert row.status == "empty"
            continue
        fields = _expected_fields(line)
        if fields is None:
            assert row.status == "field_count"
            continue
        assert row.invoice == fields[0]
        assert row.stock_code == fields[1]
        assert row.description == fields[2]
        assert row.country == fields[7]


def test_types_reasons_and_both_date_styles(spark):
    parsed, rejected = X.read_export_lines(_lines(spark))
    got = {(r.file_name[-12:-4], r.line_no): r for r in parsed.collect()}
    first = got[("20231101", 1)]
    assert first.quantity == 6 and first.price == Decimal("2.5500") and first.customer_id == 10100265
    assert first.invoice_date == dt.datetime(2023, 11, 1, 8, 26)
    assert got[("20231101", 2)].description == 'HAND WARMER "UNION JACK"'
    assert got[("20231101", 2)].customer_id is None
    legacy = got[("20231103", 1)]
    assert legacy.invoice_date == dt.datetime(2023, 11, 3, 9, 5) and legacy.customer_id == 10100400
    assert got[("20231103", 2)].invoice is None
    reasons = {r.line_no: r.reason for r in rejected.where("file_name LIKE '%1101%'").collect()}
    assert reasons == {4: "bad_date", 5: "field_count", 6: "bad_number"}
    assert parsed.count() + rejected.count() == len(CURRENT) + len(LEGACY) - 3


def test_audit_counts_every_line(spark):
    audit = {r.file_name[-12:-4]: r for r in X.file_audit(X.classify_lines(_lines(spark))).collect()}
    a = audit["20231101"]
    assert (a.data_lines, a.empty_lines, a.parsed, a.rejected) == (7, 1, 3, 3)
    assert audit["20231103"].header_style != a.header_style
    assert audit["20231103"].late_lines == 1
