"""Marts, RFM and dashboard queries against their reference SQL, run in DuckDB."""

from __future__ import annotations

import os

import pytest

from basketry.operators import cleaning, marts, reports, rfm
from basketry.plans import marts as mart_jobs
from basketry.plans import recsys_data
from basketry.plans import sales as sales_jobs

from helpers import assert_same_rows, sql_frame

CASES = [
    (sales_jobs.clean_sales, cleaning.CLEAN_SALES_SQL, False),
    (sales_jobs.stg_sales, cleaning.STG_SALES_SQL, False),
    (sales_jobs.rfm_metrics, rfm.RFM_METRICS_SQL, False),
    (sales_jobs.rfm, rfm.RFM_SQL, False),
    (sales_jobs.rfm_segments, rfm.RFM_SEGMENTS_SQL, False),
    (mart_jobs.customer_lifetime_value, marts.CUSTOMER_LIFETIME_VALUE_SQL, False),
    (mart_jobs.repeat_purchase_rate, marts.REPEAT_PURCHASE_RATE_SQL, False),
    (mart_jobs.customer_country, marts.CUSTOMER_COUNTRY_SQL, False),
    (mart_jobs.product_performance, marts.PRODUCT_PERFORMANCE_SQL, True),
    (mart_jobs.monthly_trend, marts.MONTHLY_TREND_SQL, True),
    (mart_jobs.net_monthly_revenue, marts.NET_MONTHLY_REVENUE_SQL, False),
    (mart_jobs.kpi_summary, reports.KPI_SUMMARY_SQL, False),
    (mart_jobs.product_volume_share, reports.PRODUCT_VOLUME_SHARE_SQL, False),
    (mart_jobs.country_summary, reports.COUNTRY_SUMMARY_SQL, False),
    (mart_jobs.segment_summary, reports.SEGMENT_SUMMARY_SQL, False),
    (mart_jobs.rfm_heatmap, reports.RFM_HEATMAP_SQL, False),
    (mart_jobs.top_customers, reports.TOP_CUSTOMERS_SQL, False),
    (mart_jobs.aov_vs_frequency, reports.AOV_VS_FREQUENCY_SQL, False),
    (mart_jobs.peak_month, reports.PEAK_MONTH_SQL, False),
    (mart_jobs.repeat_rate_by_month, reports.REPEAT_RATE_BY_MONTH_SQL, False),
    (mart_jobs.product_order_frequency, reports.PRODUCT_ORDER_FREQUENCY_SQL, False),
    (mart_jobs.product_monthly_trend, reports.PRODUCT_MONTHLY_TREND_SQL, False),
    (mart_jobs.mart_data_tests, mart_jobs.MART_DATA_TESTS_SQL, False),
    (mart_jobs.build_marts, mart_jobs.BUILD_MARTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql, ordered):
    assert_same_rows(job(spark, small_dir), sql_frame(small_dir, sql), ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, job, sql, ordered):
    odd = os.path.join(os.environ.get("TEST_DATA_DIR", ""), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_same_rows(job(spark, odd), sql_frame(odd, sql), ordered=ordered)


def test_changes_after_a_load_follow_the_new_lines(spark, small_dir):
    rows = {r.relation: r for r in mart_jobs.marts_after_daily_load(spark, small_dir).collect()}
    before = {r.relation: r for r in mart_jobs.build_marts(spark, small_dir).collect()}
    assert set(rows) == set(before) and all(0 < r.changed_rows <= r.row_count for r in rows.values())
    assert rows["stg_sales"].changed_rows == rows["stg_sales"].row_count - before["stg_sales"].row_count


def test_every_indexed_product_has_features(spark, small_dir):
    rows = recsys_data.item_feature_matrix(spark, small_dir).collect()
    weights = {(r.stock_code, r.weight) for r in recsys_data.tfidf_ngrams(spark, small_dir).collect()}
    items = {r.stock_code: r.idx for r in recsys_data.item_index(spark, small_dir).collect()}
    assert {r.stock_code: r.item_idx for r in rows} == items
    assert {(r.stock_code, r.weight) for r in rows if r.weight} == {w for w in weights if w[0] in items}
    assert all((r.feature_idx is None) == (r.weight == 0) for r in rows)
