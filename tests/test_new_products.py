"""Companions, new products, follow-up of recommendations, and history files."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal

import pytest
from basketry.operators import baskets
from basketry.plans import marts, serving
from basketry.plans.sales import sales_history
from basketry.sources import export_files

from helpers import assert_same_rows, sql_frame


def test_companions_match_reference_sql(spark, small_dir):
    assert_same_rows(marts.bought_together(spark, small_dir), sql_frame(small_dir, baskets.BOUGHT_TOGETHER_SQL))


def test_orders_cut_into_chunks_give_the_same_companions(spark, small_dir):
    cut = baskets.bought_together(sales_history(spark, small_dir), chunk=3)
    assert_same_rows(cut, sql_frame(small_dir, baskets.BOUGHT_TOGETHER_SQL))


def test_uptake_counts_each_customer_once(spark):
    served = spark.createDataFrame([(1, "A"), (1, "B"), (2, "A"), (3, "A")], "customer_id long, stock_code string")
    bought = [(1, "A", Decimal(5)), (1, "B", Decimal(2)), (2, "C", Decimal(9)), (7, "A", Decimal(1))]
    later = spark.createDataFrame(bought, "customer_id long, stock_code string, total_price decimal(38,4)")
    segments = spark.createDataFrame([(1, "Loyal"), (2, "Loyal"), (3, "Lost")], "customer_id long, segment_name string")
    rows = {tuple(r) for r in serving.uptake(served, later, segments).collect()}
    assert rows == {("Loyal", 2, 2, 1, 0.5, Decimal("7.0000")), ("Lost", 1, 0, 0, 0.0, Decimal("0.0000"))}


def _write(path, header, rows):
    with open(path, "w", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows([header.split(","), *rows])


def test_history_files_keep_every_value(spark, tmp_path):
    # Made up for the test: texts that are awkward in CSV.
    text = ' a "b",\\ c\r\nd\ne '
    _write(tmp_path / "a.csv", export_files.CURRENT_HEADER, [["1", "A", text, "2", "2010-12-01 08:26:00.25", "1.2345", "17850", "EIRE"]])
    _write(tmp_path / "b.csv", export_files.LEGACY_HEADER, [["C2", "é", "", "-1", "12/1/2010 8:26", "3", "", "\\"]])
    got = {tuple(r) for r in export_files.read_csv_folder(spark, str(tmp_path)).collect()}
    assert got == {
        ("1", "A", text, 2, dt.datetime(2010, 12, 1, 8, 26, 0, 250000), Decimal("1.2345"), 17850, "EIRE"),
        ("C2", "é", None, -1, dt.datetime(2010, 12, 1, 8, 26), Decimal("3.0000"), None, "\\"),
    }


def test_a_file_under_another_header_stops_the_load(spark, tmp_path):
    _write(tmp_path / "a.csv", "Customer ID," + export_files.CURRENT_HEADER.replace(",Customer ID", ""), [["1"] * 8])
    with pytest.raises(Exception, match="can't be read"):
        export_files.read_csv_folder(spark, str(tmp_path)).collect()
