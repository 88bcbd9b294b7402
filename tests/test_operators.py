"""Small operators on hand-built rows, odd rows included (nulls, repeats, ties)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.testing import assertDataFrameEqual

from basketry.operators import cleaning, interactions, splits
from basketry.plans import marts as mart_jobs
from basketry.plans.sales import staged_sales
from basketry.schema import RAW_SALES, SALES_COLUMNS
from basketry.sources import sinks


def test_drop_cold_start_keeps_known_users_and_items(spark):
    train = spark.createDataFrame([(1, "A"), (2, "B")], "customer_id long, stock_code string")
    test = spark.createDataFrame([(1, "B"), (1, "C"), (3, "A"), (2, "A"), (2, "A")],
                                 "customer_id long, stock_code string")
    kept = splits.drop_cold_start(test, train).select("customer_id", "stock_code")
    got = sorted(tuple(r) for r in kept.collect())
    assert got == [(1, "B"), (2, "A"), (2, "A")]


def test_parse_invoice_date_both_styles_and_strict(spark):
    df = spark.createDataFrame([("2023-11-01 08:26:00",), ("11/3/2023 9:05",), ("not a date",), (None,)],
                               "invoice_date string")
    got = [r[0] for r in cleaning.parse_invoice_date(df).collect()]
    assert got == [dt.datetime(2023, 11, 1, 8, 26), dt.datetime(2023, 11, 3, 9, 5), None, None]
    good = spark.createDataFrame([("2023-11-01 08:26:00",)], "invoice_date string")
    strict = cleaning.parse_invoice_date(good, fmt="yyyy-MM-dd HH:mm:ss").collect()
    assert strict[0][0] == dt.datetime(2023, 11, 1, 8, 26)
    bad = spark.createDataFrame([("not a date",)], "invoice_date string")
    with pytest.raises(Exception):
        cleaning.parse_invoice_date(bad, fmt="yyyy-MM-dd HH:mm:ss").collect()


def test_register_views_exposes_marts_to_sql(spark, small_dir):
    stg = staged_sales(spark, small_dir)
    frames = mart_jobs.register_views(stg)
    assert "rfm" in frames and "stg_sales" in frames
    assert spark.sql("SELECT count(*) FROM rfm").first()[0] == frames["rfm"].count()


def test_copy_index_numbers_every_copy_across_chunks(spark, monkeypatch):
    from collections import Counter

    from basketry.functions import hashing

    monkeypatch.setattr(hashing, "COPY_CHUNK", 3)
    rows = [("a", 1)] * 10 + [("b", 2)] * 3 + [("c", None)]
    df = spark.createDataFrame(rows, "x string, y int")
    got = Counter((r.x, r._copy) for r in hashing.with_copy_index(df, ["x", "y"]).collect())
    want = Counter([("a", i) for i in range(1, 11)] + [("b", i) for i in range(1, 4)] + [("c", 1)])
    assert got == want


def test_repeats_are_compared_after_rows_are_dealt_out(spark):
    """Comparing lines while they are read would hold a whole input split in memory."""
    line = ("1", "A", None, 1, dt.datetime(2023, 1, 1), None, 7, "UK")
    clean = cleaning.clean_sales(spark.createDataFrame([line, line], RAW_SALES))
    assert clean.count() == 1
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Aggregate" not in plan.split("Exchange")[-1]


def test_numbered_copies_are_counted_once(spark, tmp_path):
    from basketry.functions import hashing

    spark.range(5).write.parquet(f"{tmp_path}/rows")
    numbered = hashing.with_copy_index(spark.read.parquet(f"{tmp_path}/rows"), ["id"])
    assert numbered.count() == 5 and not [f for f in numbered.inputFiles() if f"{tmp_path}" in f]


@pytest.mark.parametrize("job", ["top_customers", "mart_data_tests"])
def test_jobs_that_read_the_staging_relation_often_clean_it_once(spark, small_dir, job):
    files = getattr(mart_jobs, job)(spark, small_dir).inputFiles()
    assert not [f for f in files if "retail_lines" in f]


def test_many_lines_are_compared_by_more_tasks_than_shuffle_partitions(spark):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert cleaning.comparing_tasks(spark.range(100 * partitions), 10) == [10 * partitions]
    assert cleaning.comparing_tasks(spark.range(100), 100) == []


def test_lines_cleaned_by_month_are_not_shuffled_again_for_writing(spark, tmp_path):
    rows = [(f"{i}", "A", None, 1, dt.datetime(2023, 1 + i % 3, 1), Decimal(2), 7, "France") for i in range(30)]
    raw = spark.createDataFrame(rows + rows[:5], RAW_SALES)
    clean = cleaning.clean_sales(sinks.with_month(raw), sinks.MONTH_COLUMN)
    assert "Rebalance" not in sinks.by_month(clean)._jdf.queryExecution().optimizedPlan().toString()
    sinks.write_clean_parquet(clean, str(tmp_path / "sales"))
    written = sinks.read_clean_parquet(spark, str(tmp_path / "sales"))
    assertDataFrameEqual(written.select(*SALES_COLUMNS), cleaning.clean_sales(raw).select(*SALES_COLUMNS))
    assert len(list((tmp_path / "sales").glob("*/*.parquet"))) == 3
