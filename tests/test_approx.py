"""Approximate variants against their exact counterparts, within the stated error."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators import approx as A
from basketry.operators import interactions as I
from basketry.operators import rfm as rfm_ops
from basketry.operators.marts import year_month
from basketry.plans.sales import sales_history, staged_sales


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def test_monthly_distinct_counts_within_two_percent(spark, folder):
    stg = staged_sales(spark, folder)
    got = {r.year_month: r for r in A.approx_monthly_distinct_counts(stg).collect()}
    exact = stg.groupBy(year_month().alias("year_month")).agg(
        F.count_distinct("invoice").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("stock_code").alias("products"),
    ).collect()
    assert set(got) == {r.year_month for r in exact}
    for r in exact:
        for col in ["orders", "customers", "products"]:
            assert abs(got[r.year_month][col] - r[col]) <= 0.02 * r[col]


def test_time_cutoff_share_and_counts(spark, folder):
    events = I.interactions(sales_history(spark, folder))
    row = A.approx_time_cutoff(events).first()
    n = events.count()
    before = events.where(F.col("invoice_date") < F.lit(row.cutoff)).count()
    assert (row.train_lines, row.test_lines) == (before, n - before)
    # Achievable shares: the fraction of lines strictly before each distinct timestamp.
    counts = sorted((r[0], r[1]) for r in events.groupBy("invoice_date").count().collect())
    shares, acc = [], 0
    for _, c in counts:
        shares.append(acc / n)
        acc += c
    best = min(abs(s - 0.8) for s in shares)
    assert abs(before / n - 0.8) <= max(0.001, best) + 1e-12


def test_rfm_scores_off_only_near_boundaries(spark, folder):
    stg = staged_sales(spark, folder)
    metrics = rfm_ops.rfm_metrics(stg).cache()
    n = metrics.count()
    exact = rfm_ops.rfm(stg)
    approx = A.approx_rfm_scores(metrics)
    orders = {
        "recency_score": [F.col("recency").desc(), F.col("customer_id")],
        "frequency_score": [F.col("frequency"), F.col("customer_id")],
        "monetary_score": [F.col("monetary"), F.col("customer_id")],
    }
    for score, order in orders.items():
        pos = exact.withColumn("_p", F.row_number().over(Window.orderBy(*order)))
        # Exact group boundaries: the first position of each score after the first.
        starts = [r[0] for r in pos.groupBy(score).agg(F.min("_p")).where(F.col(score) > 1).collect()]
        joined = pos.join(approx.select("customer_id", F.col(score).alias("_a")), "customer_id").collect()
        assert len(joined) == n
        for r in joined:
            diff = abs(r["_a"] - r[score])
            assert diff <= 1
            if diff:
                assert min(abs(r["_p"] - s) for s in starts) <= 0.01 * n + 1
    segs = approx.where(
        F.col("rfm_segment") != F.concat_ws("", "recency_score", "frequency_score", "monetary_score")
    )
    assert segs.isEmpty()
