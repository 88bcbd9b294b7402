"""Properties of the splits and samples: complete, disjoint, sized, layout-independent."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.operators import interactions as I
from basketry.operators import splits as S
from basketry.plans.sales import sales_history

EVENTS = I.EVENT_COLUMNS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def events(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    return I.interactions(sales_history(spark, folder)).cache()


def _multiset(df):
    return Counter(tuple(r) for r in df.select(*EVENTS).collect())


def test_kfold_is_a_partition_with_even_folds(events):
    split = S.kfold_split(events, 3)
    assert _multiset(split) == _multiset(events)
    sizes = [r["count"] for r in split.groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and len(sizes) == 3


def test_kfold_does_not_depend_on_partitioning(events):
    a = Counter(tuple(r) for r in S.kfold_split(events.repartition(3), 3).collect())
    b = Counter(tuple(r) for r in S.kfold_split(events.repartition(11, "stock_code"), 3).collect())
    assert a == b


def test_per_user_split_sizes(events):
    split = S.per_user_split(events)
    eligible = I.filter_min_interactions(events, 5)
    assert _multiset(split) == _multiset(eligible)
    per_user = split.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("side") == "train").alias("train")
    ).collect()
    for r in per_user:
        assert r.n >= 5
        assert r.train == (r.n * 9) // 10


def test_time_split_sides(events):
    split = S.time_split(events).cache()
    cutoff = split.select(F.first("cutoff")).scalar()
    assert split.where("side = 'train'").where(F.col("invoice_date") >= cutoff).isEmpty()
    assert split.where("side = 'test'").where(F.col("invoice_date") < cutoff).isEmpty()
    train = split.where("side = 'train'")
    test = split.where("side = 'test'")
    assert test.join(train.select("customer_id").distinct(), "customer_id", "left_anti").isEmpty()
    assert test.join(train.select("stock_code").distinct(), "stock_code", "left_anti").isEmpty()
    assert _multiset(train) == _multiset(events.where(F.col("invoice_date") < cutoff))


def test_leave_last_out_holds_one_latest_line(events):
    split = S.leave_last_out(events)
    assert _multiset(split) == _multiset(I.filter_min_interactions(events, 2))
    test = split.where("side = 'test'")
    assert test.groupBy("customer_id").count().where("count != 1").isEmpty()
    latest = split.groupBy("customer_id").agg(F.max("invoice_date").alias("last"))
    assert test.join(latest, "customer_id").where(F.col("invoice_date") != F.col("last")).isEmpty()


def test_samples_are_distinct_and_sized(events):
    users = S.sample_users(events, 20)
    n_users = events.select("customer_id").distinct().count()
    assert users.count() == min(20, n_users)
    assert users.distinct().count() == users.count()
    rows = S.sample_rows(events, 50)
    assert rows.count() == min(50, events.count())
    assert not (_multiset(rows) - _multiset(events))
    assert Counter(tuple(r) for r in S.sample_rows(events.repartition(5), 50).collect()) == _multiset(rows)
