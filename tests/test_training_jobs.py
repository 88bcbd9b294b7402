"""How the training jobs read their lines and spend their time."""

from __future__ import annotations

import datetime as dt
import threading
import tracemalloc

import numpy as np
import pytest
from basketry.plans import training


class Reached(Exception):
    """Ends a job where a test has seen enough."""


@pytest.fixture
def lines(spark):
    # Made-up sales lines; the last one is there twice.
    day = dt.datetime(2011, 5, 1)
    rows = [(c, f"P{p}", f"blue cup {p}", 1, day + dt.timedelta(days=c + p)) for c in range(4) for p in range(5)]
    columns = "customer_id int, stock_code string, description string, quantity int, invoice_date timestamp_ntz"
    return spark.createDataFrame([*rows, rows[-1]], columns).distinct()


def test_training_does_not_clean_its_lines_again(spark, lines, monkeypatch):
    given = []

    def fit(events, **_):
        given.append(events)
        raise Reached

    monkeypatch.setattr(training, "sales_history", lambda *_: lines)
    monkeypatch.setattr(training.M, "fit_hybrid", fit)
    with pytest.raises(Reached):
        training.launch_new_products(spark, "")
    assert given[0].count() == 20
    assert "Aggregate" not in given[0]._jdf.queryExecution().executedPlan().toString()


def test_final_model_is_fitted_while_models_are_compared(spark, lines, monkeypatch):
    both = threading.Barrier(2)

    def wait(*_):
        both.wait(60)
        raise Reached

    monkeypatch.setattr(training, "purchase_events", lambda *_: lines.drop("description"))
    monkeypatch.setattr(training, "compare_on_split", wait)
    monkeypatch.setattr(training.M, "fit_als", wait)
    with pytest.raises(Reached):
        training.collaborative_train_recommend(spark, "")
