"""Loading jobs: resumable incremental loads, repeatable full loads, guarded sinks, model round trips."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.models.store import FactorModel
from basketry.operators import cleaning
from basketry.plans import etl, marts
from basketry.plans.sales import rfm_segments, sales_history
from basketry.schema import RAW_COLUMNS, SALES_COLUMNS
from basketry.sources import sinks, tables, versions
from basketry.sources.export_files import CURRENT_HEADER
from basketry.sources.sales_store import SalesStore


def _rows(df):
    return Counter(tuple(r) for r in df.select(*SALES_COLUMNS).collect())


def _expected(spark, folder):
    parsed, _ = etl.parse_drops(spark, folder)
    drops = cleaning.clean_sales(parsed.select(*RAW_COLUMNS))
    return sales_history(spark, folder).unionByName(drops).dropDuplicates(SALES_COLUMNS)


def test_incremental_load_resumes_and_reruns_add_nothing(spark, small_dir, tmp_path):
    target = str(tmp_path / "sales")
    lines = tables.csv_drops(spark, small_dir)
    history = sales_history(spark, small_dir)
    etl.incremental_load(spark, lines, target, history, days_per_run=7, max_runs=2)
    first = _rows(SalesStore(spark, target).rows())
    done = etl.incremental_load(spark, lines, target, history, days_per_run=7)
    want = _rows(_expected(spark, small_dir))
    assert _rows(done) == want
    assert not (first - want)
    again = etl.incremental_load(spark, lines, target, history)
    assert _rows(again) == want


def test_rows_of_a_stopped_load_do_not_count(spark, small_dir, tmp_path):
    target = str(tmp_path / "sales")
    lines = tables.csv_drops(spark, small_dir)
    history = sales_history(spark, small_dir)
    etl.incremental_load(spark, lines, target, history, days_per_run=5, max_runs=1)
    sinks.write_clean_parquet(history.limit(50), f"{target}/data/load=load-stopped")
    assert _rows(etl.incremental_load(spark, lines, target, history)) == _rows(_expected(spark, small_dir))


def _file(day, name, *lines):
    return [(dt.date(2023, 11, day), name, k, line) for k, line in enumerate([CURRENT_HEADER, *lines])]


def test_files_of_one_day_keep_their_rejected_lines(spark, tmp_path):
    """Two loads of made-up files with one delivery day, into a table that starts empty."""
    schema, target = "drop_date date, file_name string, line_no int, line string", str(tmp_path / "sales")
    good, late = (f"{n},A,cup,2,2023-11-01 10:00:00,1.5,7.0,France" for n in (1, 2))
    one, two = _file(1, "a.csv", good, "too,few"), _file(1, "b.csv", late, good, "1,A,cup,2,2023-11-01 10:00:60,1.5,7.0,France")
    assert etl.incremental_load(spark, spark.createDataFrame([], schema), target).count() == 0
    assert etl.incremental_load(spark, spark.createDataFrame(one, schema), target).count() == 1
    assert etl.incremental_load(spark, spark.createDataFrame(one + two, schema), target).count() == 2
    rejected = SalesStore(spark, target).rejected().select("file_name", "line_no", "reason").collect()
    assert sorted(map(tuple, rejected)) == [("a.csv", 2, "field_count"), ("b.csv", 3, "bad_date")]


def test_a_withdrawn_delivery_leaves_what_others_brought(spark, small_dir, tmp_path):
    target, lines = str(tmp_path / "sales"), tables.csv_drops(spark, small_dir)
    history, day = sales_history(spark, small_dir), dt.date(2023, 11, 15)
    whole = _rows(etl.incremental_load(spark, lines, target, history, days_per_run=10))
    want = _rows(etl.incremental_load(spark, lines.where(F.col("drop_date") != F.lit(day)), str(tmp_path / "without"), history))
    assert want != whole
    for _ in range(2):
        assert _rows(etl.withdraw(spark, lines, target, day)) == want
    assert not SalesStore(spark, target).rejected().where(F.col("drop_date") == F.lit(day)).count()
    assert _rows(etl.withdraw(spark, lines, target, dt.date(2000, 1, 1))) == want
    assert _rows(etl.incremental_load(spark, lines, target)) == whole


def test_a_stopped_write_leaves_the_old_version(spark, tmp_path):
    folder = str(tmp_path / "rows")
    with pytest.raises(FileNotFoundError):
        versions.newest(spark, folder)
    for n in (3, 4):
        assert spark.read.parquet(versions.write_version(spark.range(n), folder)).count() == n
    spark.range(9).write.parquet(f"{folder}/version-stopped")
    assert spark.read.parquet(versions.newest(spark, folder)).count() == 4


def test_full_load_twice_gives_the_same_rows(spark, small_dir, tmp_path):
    out = str(tmp_path / "etl")
    first = _rows(etl.etl_daily_full_load(spark, small_dir, out=out, table="sales_full_a"))
    second = _rows(etl.etl_daily_full_load(spark, small_dir, out=out, table="sales_full_a"))
    assert first == second
    parsed, _ = etl.parse_drops(spark, small_dir)
    assert first == _rows(cleaning.clean_sales(parsed.select(*RAW_COLUMNS)))


def test_write_if_empty_refuses_a_table_with_rows(spark, tmp_path):
    df = spark.createDataFrame([("1", "A", 1.0, 1)], "customer_id string, stock_code string, score double, rank long")
    sinks.write_if_empty(df, "recs_guarded", str(tmp_path / "recs"))
    with pytest.raises(RuntimeError):
        sinks.write_if_empty(df, "recs_guarded", str(tmp_path / "recs"))
    assert spark.table("recs_guarded").count() == 1
    spark.sql("DROP TABLE recs_guarded")


def test_model_save_and_load_round_trip(spark, small_dir, tmp_path):
    users = tables.user_factors(spark, small_dir)
    items = tables.item_factors(spark, small_dir)
    model = FactorModel.from_tables(FactorModel(users, items, params={"factors": 32}))
    path = model.save(str(tmp_path / "model"))
    loaded = FactorModel.load(spark, path)
    assert loaded.params == {"factors": 32}
    for a, b in [(model.users, loaded.users), (model.items, loaded.items)]:
        assert Counter(map(lambda r: (r[0], tuple(r[1]), r[2]), a.collect())) == Counter(
            map(lambda r: (r[0], tuple(r[1]), r[2]), b.collect())
        )
    assert {r.part: r.rows for r in loaded.summary().collect()}["item_index"] == items.count()


@pytest.mark.parametrize("job", [etl.segment_migration, marts.marts_after_daily_load])
def test_history_is_cleaned_once_for_a_comparison_with_it(spark, small_dir, tmp_path, monkeypatch, job):
    cleaned = []
    whole = cleaning.clean_sales
    monkeypatch.setattr(cleaning, "clean_sales", lambda raw, *more: cleaned.append(raw) or whole(raw, *more))
    job(spark, small_dir, str(tmp_path / "out"))
    assert len(cleaned) == 2  # the history and the new files


def test_segments_before_a_load_are_those_of_the_history(spark, small_dir):
    got = {r.customer_id: r.segment_before for r in etl.segment_migration(spark, small_dir).collect()}
    want = {r.customer_id: r.segment_name for r in rfm_segments(spark, small_dir).collect()}
    assert {customer: name for customer, name in got.items() if name} == want
