"""Dashboard queries over the staging relation and the RFM mart.

Global totals are uncorrelated scalar subqueries (one value, broadcast), and the
top-customer report keeps its limit because a top-k list is its purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.cleaning import CLEAN_LINES_CTE
from basketry.operators.marts import customer_country, repeat_purchase_rate, year_month
from basketry.operators.rfm import RFM_SEGMENTS_SQL, RFM_SQL, RFM_METRICS_SQL

KPI_SUMMARY_SQL = f"""
WITH {CLEAN_LINES_CTE},
orders AS (SELECT customer_id, count(DISTINCT invoice) AS n FROM sales GROUP BY customer_id),
rate AS (
  SELECT CASE WHEN count(*) = 0 THEN NULL
              ELSE CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) / count(*) END AS r
  FROM orders
),
totals AS (
  SELECT CAST(sum(total_price) AS DECIMAL(38, 4)) AS total_revenue,
         CAST(count(DISTINCT invoice) AS BIGINT) AS total_orders
  FROM sales
)
SELECT total_revenue, total_orders,
       CASE WHEN total_orders = 0 THEN NULL
            ELSE CAST(total_revenue AS DOUBLE) / total_orders END AS average_order_value,
       (SELECT r FROM rate) AS repeat_purchase_rate
FROM totals
"""

PRODUCT_VOLUME_SHARE_SQL = f"""
WITH {CLEAN_LINES_CTE},
per AS (SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS units FROM sales GROUP BY stock_code),
tot AS (SELECT sum(units) AS t FROM per)
SELECT stock_code, units,
       CASE WHEN (SELECT t FROM tot) = 0 THEN NULL
            ELSE CAST(units AS DOUBLE) / CAST((SELECT t FROM tot) AS DOUBLE) END AS share
FROM per
"""

COUNTRY_SUMMARY_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT country, CAST(count(DISTINCT invoice) AS BIGINT) AS orders,
       CAST(sum(total_price) AS DECIMAL(38, 4)) AS revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM sales GROUP BY country
"""

SEGMENT_SUMMARY_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL}),
met AS ({RFM_METRICS_SQL})
SELECT segment_name, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(monetary) AS DECIMAL(38, 4)) AS revenue,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM seg) AS share_of_customers
FROM seg JOIN met USING (customer_id)
GROUP BY segment_name
"""

RFM_HEATMAP_SQL = f"""
WITH r AS ({RFM_SQL})
SELECT recency_score, frequency_score, monetary_score, CAST(count(*) AS BIGINT) AS customers
FROM r GROUP BY 1, 2, 3
"""

TOP_CUSTOMERS_SQL = f"""
WITH {CLEAN_LINES_CTE},
seg AS ({RFM_SEGMENTS_SQL}),
cc AS (
  SELECT customer_id, country, sum(total_price) AS spent FROM sales GROUP BY 1, 2
),
best AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY spent DESC, country) AS rn
    FROM cc) WHERE rn = 1
),
clv AS (
  SELECT customer_id, CAST(sum(total_price) AS DECIMAL(38, 4)) AS lifetime_value,
         CAST(count(DISTINCT invoice) AS BIGINT) AS frequency
  FROM sales GROUP BY 1
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS rk FROM clv
)
SELECT CAST(rk AS INTEGER) AS rank, customer_id, best.country, seg.segment_name, frequency,
       lifetime_value
FROM ranked JOIN best USING (customer_id) JOIN seg USING (customer_id)
WHERE rk <= 10
"""

AOV_VS_FREQUENCY_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT customer_id, CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
       CAST(sum(total_price) AS DECIMAL(38, 4)) AS monetary,
       CASE WHEN count(DISTINCT invoice) = 0 THEN NULL
            ELSE CAST(sum(total_price) AS DOUBLE) / count(DISTINCT invoice) END
         AS average_order_value
FROM sales GROUP BY customer_id
"""

PEAK_MONTH_SQL = f"""
WITH {CLEAN_LINES_CTE},
m AS (
  SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
         strftime(invoice_date, '%Y-%m') AS year_month,
         CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_price) AS DECIMAL(38, 4)) AS revenue
  FROM sales GROUP BY 1, 2, 3
)
SELECT year, month, year_month, units, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, month) AS rn FROM m
) WHERE rn = 1
"""

REPEAT_RATE_BY_MONTH_SQL = f"""
WITH {CLEAN_LINES_CTE},
months AS (SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS ym, customer_id FROM sales),
firsts AS (
  SELECT customer_id, invoice, strftime(min(invoice_date), '%Y-%m') AS fm
  FROM sales WHERE invoice IS NOT NULL GROUP BY 1, 2
),
flag AS (
  SELECT m.ym, m.customer_id,
         (SELECT count(*) FROM firsts f WHERE f.customer_id = m.customer_id AND f.fm <= m.ym) AS n
  FROM months m
)
SELECT ym AS year_month, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM flag GROUP BY ym
"""

PRODUCT_ORDER_FREQUENCY_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT stock_code, CAST(count(DISTINCT invoice) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(total_price) AS DECIMAL(38, 4)) AS revenue
FROM sales GROUP BY stock_code
"""

PRODUCT_MONTHLY_TREND_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT stock_code, strftime(invoice_date, '%Y-%m') AS year_month,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_price) AS DECIMAL(38, 4)) AS revenue
FROM sales GROUP BY 1, 2
"""


def kpi_summary(stg: DataFrame) -> DataFrame:
    """One row: total revenue, distinct orders, average order value, repeat purchase rate."""
    rate = repeat_purchase_rate(stg).scalar()
    totals = stg.agg(
        F.sum("total_price").cast("decimal(38,4)").alias("total_revenue"),
        F.count_distinct("invoice").cast("bigint").alias("total_orders"),
    )
    return totals.select(
        "total_revenue",
        "total_orders",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double")).alias(
            "average_order_value"
        ),
        rate.alias("repeat_purchase_rate"),
    )


def product_volume_share(stg: DataFrame) -> DataFrame:
    """Each code's share of all units sold (negatives included); null when the total is 0."""
    per = stg.groupBy("stock_code").agg(F.sum("quantity").cast("bigint").alias("units"))
    total = per.select(F.sum("units").cast("double")).scalar()
    return per.select(
        "stock_code",
        "units",
        F.when(total == 0, F.lit(None).cast("double"))
        .otherwise(F.col("units").cast("double") / total)
        .alias("share"),
    )


def country_summary(stg: DataFrame) -> DataFrame:
    """Orders, revenue and customers per country value, compared exactly."""
    return stg.groupBy("country").agg(
        F.count_distinct("invoice").cast("bigint").alias("orders"),
        F.sum("total_price").cast("decimal(38,4)").alias("revenue"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, revenue and customer share per named segment (segments need ``monetary``)."""
    total = segments.select(F.count(F.lit(1)).cast("double")).scalar()
    return segments.groupBy("segment_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("monetary").cast("decimal(38,4)").alias("revenue"),
        (F.count(F.lit(1)).cast("double") / total).alias("share_of_customers"),
    )


def rfm_heatmap(rfm_df: DataFrame) -> DataFrame:
    """Customers per (R, F, M) score cell; empty cells are absent."""
    return rfm_df.groupBy("recency_score", "frequency_score", "monetary_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )


def main_country(stg: DataFrame) -> DataFrame:
    """(customer_id, country): where each customer spent most, ties by country name."""
    cc = customer_country(stg)
    w = Window.partitionBy("customer_id").orderBy(F.col("total_spent").desc(), F.col("country").asc())
    return cc.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("customer_id", "country")


def top_customers(stg: DataFrame, segments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending customers with main country, segment and order count."""
    clv = stg.groupBy("customer_id").agg(
        F.sum("total_price").cast("decimal(38,4)").alias("lifetime_value"),
        F.count_distinct("invoice").cast("bigint").alias("frequency"),
    )
    top = clv.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc()).limit(n)
    top = F.broadcast(top)
    countries = main_country(stg.join(top.select("customer_id"), "customer_id", "left_semi"))
    w = Window.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
    return (
        top.join(countries, "customer_id", "left")
        .join(segments.select("customer_id", "segment_name"), "customer_id", "left")
        .select(
            F.row_number().over(w).cast("int").alias("rank"),
            "customer_id",
            "country",
            "segment_name",
            "frequency",
            "lifetime_value",
        )
    )


def aov_vs_frequency(stg: DataFrame) -> DataFrame:
    """Per customer: distinct orders, revenue and revenue per order."""
    per = stg.groupBy("customer_id").agg(
        F.count_distinct("invoice").cast("bigint").alias("frequency"),
        F.sum("total_price").cast("decimal(38,4)").alias("monetary"),
    )
    return per.select(
        "customer_id",
        "frequency",
        "monetary",
        F.try_divide(F.col("monetary").cast("double"), F.col("frequency").cast("double")).alias(
            "average_order_value"
        ),
    )


def monthly_units_revenue(stg: DataFrame) -> DataFrame:
    return stg.groupBy(
        F.year("invoice_date").cast("int").alias("year"),
        F.month("invoice_date").cast("int").alias("month"),
        year_month().alias("year_month"),
    ).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_price").cast("decimal(38,4)").alias("revenue"),
    )


def peak_month(stg: DataFrame) -> DataFrame:
    """Per year, the month with the most revenue (ties: the earlier month)."""
    monthly = monthly_units_revenue(stg)
    w = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("month").asc())
    return (
        monthly.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("year", "month", "year_month", "units", "revenue")
    )


def repeat_rate_by_month(stg: DataFrame) -> DataFrame:
    """Per month: buyers, and how many of them had two or more orders by the month's end.

    An order counts from the month of its first line. Per customer the running
    order count is a window over that customer's months only, so even the
    heaviest customer's window holds one row per active month.
    """
    active = stg.select("customer_id", year_month().alias("year_month")).distinct()
    first_month = (
        stg.where(F.col("invoice").isNotNull())
        .groupBy("customer_id", "invoice")
        .agg(F.min("invoice_date").alias("_first"))
        .groupBy("customer_id", year_month("_first").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("_new_orders"))
    )
    months = active.withColumn("_active", F.lit(True)).join(
        first_month, ["customer_id", "year_month"], "full_outer"
    )
    w = Window.partitionBy("customer_id").orderBy("year_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = months.withColumn("_orders", F.sum(F.coalesce("_new_orders", F.lit(0))).over(w))
    return (
        running.where(F.col("_active"))
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("buyers"),
            F.count_if(F.col("_orders") >= 2).cast("bigint").alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", F.col("repeat_buyers").cast("double") / F.col("buyers"))
    )


def product_order_frequency(stg: DataFrame) -> DataFrame:
    """Per code: distinct orders, distinct customers and revenue."""
    return stg.groupBy("stock_code").agg(
        F.count_distinct("invoice").cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.sum("total_price").cast("decimal(38,4)").alias("revenue"),
    )


def product_monthly_trend(stg: DataFrame) -> DataFrame:
    """Units and revenue per (code, month); months without lines for a code are absent."""
    return stg.groupBy("stock_code", year_month().alias("year_month")).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_price").cast("decimal(38,4)").alias("revenue"),
    )
