"""Loads that meet a stop, a stray quote, an empty file or a filled table."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import cleaning
from basketry.plans import etl, marts, serving
from basketry.plans.sales import staged_sales
from basketry.schema import SALES_COLUMNS
from basketry.session import scratch_dir
from basketry.sources import export_files as X
from basketry.sources import sinks, tables

DAY = dt.date(2023, 11, 1)


def _lines(spark, *lines):
    rows = [(DAY, "a.csv", k, line) for k, line in enumerate([X.CURRENT_HEADER, *lines])]
    return spark.createDataFrame([*rows, (DAY, "header-only.csv", 0, X.LEGACY_HEADER)], "drop_date date, file_name string, line_no int, line string")


def test_stray_quotes_and_header_only_files(spark):
    # lines made up for the test
    tail = "2,2023-11-01 10:00:00,1.5,7.0,France"
    lines = _lines(spark, f'1,A,12" RULER,{tail}', f'1,A,"12"" RULER, RED",{tail}', f'1,A,"open,{tail}', f",A,,{tail}")
    classified = X.classify_lines(lines)
    parsed = {r.line_no: (r.invoice, r.description) for r in X.parsed_lines(classified).collect()}
    assert parsed == {1: ("1", '12" RULER'), 2: ("1", '12" RULER, RED'), 4: (None, None)}
    assert [r.reason for r in X.rejected_lines(classified).collect()] == ["field_count"]
    audit = X.file_audit(classified.unionByName(X.header_lines(lines), allowMissingColumns=True))
    assert {r.file_name: (r.header_style, r.data_lines, r.rejected) for r in audit.collect()} == {
        "a.csv": ("current", 4, 1),
        "header-only.csv": ("legacy", 0, 0),
    }


def test_half_written_history_is_loaded_again(spark, small_dir):
    target = scratch_dir(spark, "stopped")
    history = cleaning.clean_sales(tables.retail_lines(spark, small_dir))
    sinks.write_clean_parquet(history.select(*SALES_COLUMNS).limit(50), f"{target}/data/load=load-stopped")
    loaded = etl.incremental_sales_load(spark, small_dir, target).count()
    assert loaded == etl.incremental_sales_load(spark, small_dir).count() > 50


def test_filled_table_leaves_the_export_alone(spark, small_dir):
    base = scratch_dir(spark, "served")
    name = f"served_{base.rsplit('-', 1)[-1]}"
    serving.serve_hybrid_recommendations(spark, small_dir, base, name)
    spark.range(3).write.mode("overwrite").csv(f"{base}/recommendations_csv")
    with pytest.raises(RuntimeError):
        serving.serve_hybrid_recommendations(spark, small_dir, base, name)
    assert spark.read.csv(f"{base}/recommendations_csv").count() == 3


def test_views_do_not_hide_built_marts(spark, small_dir):
    spark.range(1).createOrReplaceTempView("customer_lifetime_value")
    rows = {r.relation: r.row_count for r in marts.build_marts(spark, small_dir).collect()}
    spark.catalog.dropTempView("customer_lifetime_value")
    assert rows["customer_lifetime_value"] == staged_sales(spark, small_dir).select("customer_id").distinct().count()


def test_unknown_customers_are_reported(spark, small_dir):
    model = serving.saved_model(spark, small_dir)
    known = model.users.first().customer_id
    asked = spark.createDataFrame([(known,), (known,), (-5,)], "customer_id long")
    rows = serving.recommend_for(model.users, model.items, asked).collect()
    assert [(r.known, r.rank) for r in rows if r.customer_id == -5] == [(False, 0)]
    assert sorted(r.rank for r in rows if r.customer_id == known) == list(range(1, 11))
