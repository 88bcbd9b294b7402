"""Approximate variants for data too large to sort or count exactly.

Quantiles come from ``percentile_approx`` (a mergeable sketch, one pass) and
distinct counts from HLL sketches. RFM scores use quantile boundaries on the full
ordering key (value, then customer id), so ties are split as the exact ntile
splits them, and scoring is then a map-only comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.marts import year_month


def _micros(col: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")


def approx_time_cutoff(events: DataFrame, q: float = 0.8, accuracy: int = 100_000) -> DataFrame:
    """One row (cutoff, train_lines, test_lines) from an approximate quantile.

    The sketch's value and the next distinct timestamp are both tried; the one
    whose share of earlier lines is nearer ``q`` wins, which matters when many
    lines share the quantile's timestamp.
    """
    us = events.select(_micros("invoice_date").alias("_us"), "invoice_date")
    guess = us.select(F.percentile_approx("_us", q, accuracy).alias("_g")).scalar()
    nxt = us.where(F.col("_us") > guess).select(F.min("_us")).scalar()
    counts = us.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_us") < guess).alias("b1"),
        F.count_if(F.col("_us") < nxt).alias("b2"),
        F.first(guess).alias("g"),
        F.first(nxt).alias("x"),
    )
    share1 = F.col("b1") / F.col("n")
    share2 = F.col("b2") / F.col("n")
    use_next = F.col("x").isNotNull() & (F.abs(share2 - F.lit(q)) < F.abs(share1 - F.lit(q)))
    picked = counts.select(
        F.when(use_next, F.col("x")).otherwise(F.col("g")).alias("_cut"),
        F.when(use_next, F.col("b2")).otherwise(F.col("b1")).cast("bigint").alias("train_lines"),
        (F.col("n") - F.when(use_next, F.col("b2")).otherwise(F.col("b1"))).cast("bigint").alias("test_lines"),
    )
    return picked.selectExpr(
        "timestampadd(MICROSECOND, _cut, TIMESTAMP_NTZ'1970-01-01 00:00:00') AS cutoff",
        "train_lines",
        "test_lines",
    )


def _boundaries(metrics: DataFrame, keys: dict[str, Column], buckets: int, accuracy: int) -> dict[str, list[tuple]]:
    """First (value, customer) of each score group but the lowest, from sketches over all customers.

    A first pass finds the value at each boundary. Many customers can share it, so a second pass
    counts them and those before them, and a third finds the customer id at the boundary among them.
    """
    total = metrics.count()
    if not total:
        return {name: [] for name in keys}
    size, rest = divmod(total, buckets)
    # the first groups hold one customer more if the division leaves a rest
    starts = [i * size + min(i, rest) for i in range(1, buckets)]
    shares = [min(1.0, (start + 0.5) / total) for start in starts]
    found = metrics.agg(*(F.percentile_approx(key, shares, accuracy).alias(name) for name, key in keys.items())).first()
    spots = [(name, i, found[name][i]) for name in keys for i in range(buckets - 1)]
    type_of = {name: metrics.select(key).schema[0].dataType for name, key in keys.items()}
    value = {(name, i): F.lit(v).cast(type_of[name]) for name, i, v in spots}
    counts = metrics.agg(
        *(F.count_if(keys[n] < value[n, i]).alias(f"{n}_{i}_less") for n, i, _ in spots),
        *(F.count_if(keys[n] == value[n, i]).alias(f"{n}_{i}_same") for n, i, _ in spots),
    ).first()
    inside = []
    for name, i, _ in spots:
        place = starts[i] - counts[f"{name}_{i}_less"]
        share = min(1.0, max(0.0, (place + 0.5) / max(1, counts[f"{name}_{i}_same"])))
        tied = F.when(keys[name] == value[name, i], F.col("customer_id"))
        inside.append(F.percentile_approx(tied, share, accuracy).alias(f"{name}_{i}"))
    ids = metrics.agg(*inside).first()
    return {name: [(value[name, i], ids[f"{name}_{i}"]) for i in range(buckets - 1)] for name in keys}


def approx_rfm_scores(metrics: DataFrame, buckets: int = 5, accuracy: int = 100_000) -> DataFrame:
    """RFM scores from quantile sketches over all customers; no global sort."""
    keys = {"recency_score": -F.col("recency"), "frequency_score": F.col("frequency"), "monetary_score": F.col("monetary")}
    out = metrics
    for name, bounds in _boundaries(metrics, keys, buckets, accuracy).items():
        score = F.lit(1)
        for value, customer in bounds:
            after = (keys[name] == value) & (F.col("customer_id") >= F.lit(customer)) if customer is not None else F.lit(False)
            score = score + F.when((keys[name] > value) | after, 1).otherwise(0)
        out = out.withColumn(name, score.cast("int"))
    return out.select(
        "customer_id",
        "recency_score",
        "frequency_score",
        "monetary_score",
        F.concat(
            F.col("recency_score").cast("string"),
            F.col("frequency_score").cast("string"),
            F.col("monetary_score").cast("string"),
        ).alias("rfm_segment"),
    )


def approx_monthly_distinct_counts(stg: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct orders, customers and products per month (HLL sketches).

    Each task builds one mergeable DataSketches HLL sketch per month and column
    (2^lg_config_k buckets, relative standard error about 1.04 / 2^(lg_config_k/2),
    0.4% at the default; exact while a sketch is still in its small-set mode),
    so only sketches are shuffled, never the distinct values.
    """

    def estimate(col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("bigint")

    return stg.groupBy(year_month().alias("year_month")).agg(
        estimate("invoice").alias("orders"),
        estimate("customer_id").alias("customers"),
        estimate("stock_code").alias("products"),
    )
