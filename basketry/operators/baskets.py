"""Products that are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.cleaning import CLEAN_LINES_CTE
from basketry.sources.sinks import written_once

CHUNK = 1000  # codes of one order that are paired at a time

BOUGHT_TOGETHER_SQL = f"""
WITH {CLEAN_LINES_CTE},
held AS (SELECT DISTINCT invoice, stock_code FROM clean WHERE quantity > 0 AND invoice IS NOT NULL),
orders_of AS (SELECT stock_code, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.stock_code, b.stock_code AS companion, count(*) AS both_n
          FROM held a JOIN held b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code GROUP BY 1, 2),
tied AS (SELECT p.stock_code, companion, both_n, CAST(both_n AS DOUBLE) / (x.n + y.n - both_n) AS overlap
         FROM pairs p JOIN orders_of x ON p.stock_code = x.stock_code JOIN orders_of y ON p.companion = y.stock_code)
SELECT stock_code, CAST(rk AS INTEGER) AS rank, companion, CAST(both_n AS BIGINT) AS orders_together, overlap
FROM (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY overlap DESC, companion) AS rk FROM tied)
WHERE rk <= 5
"""


def _pairs(held: DataFrame, chunk: int) -> DataFrame:
    """(low, high) for each order and each two codes in it, ``low`` before ``high``.

    The codes of an order are cut into chunks, and chunks are paired before their codes are, so
    an order that holds a large part of the catalogue is paired by many tasks.
    """
    sizes = held.groupBy("invoice").agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).alias("chunks"))
    chunks = (
        held.join(sizes, "invoice")
        .groupBy("invoice", "chunks", F.pmod(F.xxhash64("stock_code"), "chunks").alias("chunk"))
        .agg(F.collect_list("stock_code").alias("codes"))
    )
    alone = chunks.select("codes", F.col("codes").alias("others"))
    large = chunks.where("chunks > 1")
    other = large.select("invoice", F.col("chunk").alias("next"), F.col("codes").alias("others"))
    crossed = large.join(other, "invoice").where("chunk < next").select("codes", "others")
    inside = alone.select(F.explode("codes").alias("low"), "others").select("low", F.explode("others").alias("high"))
    across = (
        crossed.repartition(F.xxhash64("codes", "others"))
        .select(F.explode("codes").alias("a"), "others")
        .select("a", F.explode("others").alias("b"))
        .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    )
    return inside.where("low < high").unionByName(across)


def bought_together(sales: DataFrame, n: int = 5, chunk: int = CHUNK) -> DataFrame:
    """The ``n`` companions of each product with the largest overlap of orders.

    ``sales`` has ``invoice``, ``stock_code`` and ``quantity``; returns and lines without an invoice
    don't count. The overlap is the share of orders with both products among those with at least one.
    Pairs are counted in the task that forms them before they are shuffled.
    """
    held = sales.where("quantity > 0 AND invoice IS NOT NULL").select("invoice", "stock_code").distinct()
    held = written_once(held, "orders")
    orders = held.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"))
    counted = _pairs(held, chunk).groupBy("low", "high").agg(F.count(F.lit(1)).alias("orders_together"))
    tied = (
        counted.join(orders.withColumnsRenamed({"stock_code": "low", "n": "n_low"}), "low")
        .join(orders.withColumnsRenamed({"stock_code": "high", "n": "n_high"}), "high")
        .withColumn("overlap", F.col("orders_together") / (F.col("n_low") + F.col("n_high") - F.col("orders_together")))
    )
    ends = F.array(*[F.struct(F.col(a).alias("stock_code"), F.col(b).alias("companion")) for a, b in (("low", "high"), ("high", "low"))])
    both_ways = tied.select(F.inline(ends), "orders_together", "overlap")
    best = Window.partitionBy("stock_code").orderBy(F.desc("overlap"), "companion")
    return (
        both_ways.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("stock_code", "rank", "companion", "orders_together", "overlap")
    )
