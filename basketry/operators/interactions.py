"""Recommender input: purchase events, the user-item matrix and dense id indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.joins import broadcast_if_small
from basketry.operators.cleaning import CLEAN_LINES_CTE, positive_quantity
from basketry.operators.ranking import dense_index

EVENT_COLUMNS = ["customer_id", "stock_code", "quantity", "invoice_date"]

PURCHASES_CTE = f"""{CLEAN_LINES_CTE},
purchases AS (
  SELECT customer_id, stock_code, CAST(quantity AS DOUBLE) AS quantity, invoice_date
  FROM clean WHERE quantity > 0
)"""

INTERACTIONS_SQL = f"""
WITH {PURCHASES_CTE}
SELECT customer_id, stock_code, quantity, invoice_date FROM purchases
"""

INTERACTION_MATRIX_SQL = f"""
WITH {PURCHASES_CTE}
SELECT customer_id, stock_code, sum(quantity) AS weight, CAST(count(*) AS BIGINT) AS lines
FROM purchases GROUP BY 1, 2
"""

DATASET_STATS_SQL = f"""
WITH {PURCHASES_CTE}
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT customer_id) AS BIGINT) AS users,
       CAST(count(DISTINCT stock_code) AS BIGINT) AS items,
       CAST((SELECT count(*) FROM (SELECT DISTINCT customer_id, stock_code FROM purchases)) AS BIGINT)
         AS pairs,
       CASE WHEN count(DISTINCT customer_id) = 0 OR count(DISTINCT stock_code) = 0 THEN NULL
            ELSE CAST((SELECT count(*) FROM (SELECT DISTINCT customer_id, stock_code FROM purchases))
                      AS DOUBLE) / (CAST(count(DISTINCT customer_id) AS DOUBLE)
                                    * count(DISTINCT stock_code)) END AS density
FROM purchases
"""

FILTER_MIN_INTERACTIONS_SQL = f"""
WITH {PURCHASES_CTE}
SELECT customer_id, stock_code, quantity, invoice_date FROM purchases
WHERE customer_id IN (SELECT customer_id FROM purchases GROUP BY 1 HAVING count(*) >= 5)
"""

CUSTOMER_INDEX_SQL = f"""
WITH {PURCHASES_CTE}
SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT customer_id FROM purchases)
"""

ITEM_INDEX_SQL = f"""
WITH {PURCHASES_CTE}
SELECT stock_code, CAST(row_number() OVER (ORDER BY stock_code) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT stock_code FROM purchases)
"""

INDEXED_INTERACTIONS_SQL = f"""
WITH {PURCHASES_CTE},
cu AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS user_idx
       FROM (SELECT DISTINCT customer_id FROM purchases)),
it AS (SELECT stock_code, row_number() OVER (ORDER BY stock_code) - 1 AS item_idx
       FROM (SELECT DISTINCT stock_code FROM purchases))
SELECT CAST(user_idx AS BIGINT) AS user_idx, CAST(item_idx AS BIGINT) AS item_idx,
       sum(quantity) AS weight
FROM purchases JOIN cu USING (customer_id) JOIN it USING (stock_code)
GROUP BY 1, 2
"""


def interactions(sales: DataFrame) -> DataFrame:
    """Purchase events: one row per positive clean line, quantity as double."""
    return positive_quantity(sales).select(
        "customer_id", "stock_code", F.col("quantity").cast("double").alias("quantity"), "invoice_date"
    ).dropna(subset=["customer_id", "stock_code"])


def interaction_matrix(events: DataFrame) -> DataFrame:
    """Summed quantity and line count per (customer, item); absent pairs are implicit zeros."""
    return events.groupBy("customer_id", "stock_code").agg(
        F.sum("quantity").cast("double").alias("weight"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def dataset_stats(events: DataFrame) -> DataFrame:
    """One row: lines, distinct users, items and pairs, and matrix density."""
    pairs = events.select("customer_id", "stock_code").distinct().select(F.count(F.lit(1))).scalar()
    stats = events.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("customer_id").cast("bigint").alias("users"),
        F.count_distinct("stock_code").cast("bigint").alias("items"),
    )
    return stats.select(
        "lines",
        "users",
        "items",
        pairs.cast("bigint").alias("pairs"),
        F.try_divide(pairs.cast("double"), F.col("users").cast("double") * F.col("items")).alias("density"),
    )


def filter_min_interactions(events: DataFrame, n: int = 5) -> DataFrame:
    """Lines of customers with at least ``n`` lines (lines, not distinct items)."""
    keep = events.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n)
    return events.join(keep.select("customer_id"), "customer_id", "left_semi")


def customer_index(events: DataFrame) -> DataFrame:
    """(customer_id, idx): 0-based, ascending id, no gaps."""
    return build_index(events, "customer_id")


def item_index(events: DataFrame) -> DataFrame:
    """(stock_code, idx): 0-based in code-point order of the code text."""
    return build_index(events, "stock_code")


def indexed_interactions(events: DataFrame, max_broadcast_items: int = 2_000_000) -> DataFrame:
    """The interaction matrix in dense integer coordinates (user_idx, item_idx, weight)."""
    matrix = interaction_matrix(events)
    with_users = apply_index(matrix, customer_index(events), "customer_id", "user_idx", max_broadcast_items)
    with_items = apply_index(with_users, item_index(events), "stock_code", "item_idx", max_broadcast_items)
    return with_items.select("user_idx", "item_idx", "weight")


def build_index(df: DataFrame, col: str) -> DataFrame:
    """(col, idx): dense 0-based index of the distinct non-null values, in ascending order."""
    return dense_index(df, col)


def apply_index(df: DataFrame, index: DataFrame, col: str, idx_col: str = "idx",
                max_broadcast: int = 2_000_000) -> DataFrame:
    """Replace ``col`` by its index (inner join; rows with unknown ids drop out)."""
    ix = broadcast_if_small(index.select(col, F.col("idx").alias(idx_col)), max_broadcast)
    return df.join(ix, col).drop(col)


def decode_index(df: DataFrame, index: DataFrame, col: str, idx_col: str = "idx",
                 max_broadcast: int = 2_000_000) -> DataFrame:
    """Replace the index column ``idx_col`` by the id ``col`` it stands for."""
    ix = broadcast_if_small(index.select(col, F.col("idx").alias(idx_col)), max_broadcast)
    return df.join(ix, idx_col).drop(idx_col)
