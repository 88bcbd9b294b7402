"""The customer and product marts over the staging relation.

All are hash aggregations with map-side partial aggregation, so a customer or
product holding a large share of the lines is pre-aggregated before the shuffle.
Distinct counts are planned by Spark with the distinct column in the first
shuffle key, which also spreads a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.cleaning import CLEAN_LINES_CTE

from basketry.operators.cleaning import CLEAN_SALES_SQL
from basketry.schema import MONEY

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT customer_id, CAST(sum(total_price) AS DECIMAL(38, 4)) AS lifetime_value
FROM sales GROUP BY customer_id
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {CLEAN_LINES_CTE},
orders AS (SELECT customer_id, count(DISTINCT invoice) AS n FROM sales GROUP BY customer_id)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) / count(*) END
       AS repeat_purchase_rate
FROM orders
"""

CUSTOMER_COUNTRY_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT customer_id, country, CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
       CAST(sum(total_price) AS DECIMAL(38, 4)) AS total_spent
FROM sales GROUP BY customer_id, country
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(total_price) AS DECIMAL(38, 4)) AS total_revenue
FROM sales GROUP BY stock_code
ORDER BY total_revenue DESC, stock_code
"""

MONTHLY_TREND_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT strftime(invoice_date, '%Y-%m') AS year_month,
       CAST(sum(total_price) AS DECIMAL(38, 4)) AS monthly_sales
FROM sales GROUP BY 1 ORDER BY 1
"""

NET_MONTHLY_REVENUE_SQL = f"""
WITH {CLEAN_LINES_CTE},
cancelled AS (
  SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
  FROM retail_lines WHERE customer_id IS NOT NULL AND invoice LIKE 'C%'
),
orders AS (SELECT invoice, min(invoice_date) AS ordered_at FROM sales WHERE invoice IS NOT NULL GROUP BY invoice),
charged AS (
  SELECT coalesce(ordered_at, invoice_date) AS day, CAST(CAST(quantity AS DECIMAL(18, 0)) * price AS DECIMAL(38, 4)) AS total,
         ordered_at IS NULL AS lone
  FROM cancelled LEFT JOIN orders ON orders.invoice = substr(cancelled.invoice, 2)
),
every AS (
  SELECT invoice_date AS day, total_price AS gross, 0 AS cancelled, 0 AS lone FROM sales
  UNION ALL SELECT day, 0, total, CAST(lone AS INT) FROM charged
)
SELECT strftime(day, '%Y-%m') AS year_month, CAST(sum(gross) AS DECIMAL(38, 4)) AS gross_revenue,
       CAST(sum(cancelled) AS DECIMAL(38, 4)) AS cancelled_revenue,
       CAST(sum(gross) + sum(cancelled) AS DECIMAL(38, 4)) AS net_revenue, CAST(sum(lone) AS BIGINT) AS unmatched
FROM every GROUP BY 1
"""


def year_month(col: str = "invoice_date"):
    return F.date_format(F.col(col), "yyyy-MM")


def customer_lifetime_value(stg: DataFrame) -> DataFrame:
    """Historical revenue per customer; no forecast."""
    return stg.groupBy("customer_id").agg(
        F.sum("total_price").cast("decimal(38,4)").alias("lifetime_value")
    )


def orders_per_customer(stg: DataFrame) -> DataFrame:
    """(customer_id, orders): distinct non-null invoices per customer."""
    return stg.groupBy("customer_id").agg(F.count_distinct("invoice").alias("orders"))


def repeat_purchase_rate(stg: DataFrame) -> DataFrame:
    """One row: share of customers with more than one distinct invoice; null on empty input."""
    per = orders_per_customer(stg)
    return per.agg(
        F.try_divide(
            F.count_if(F.col("orders") > 1).cast("double"), F.count(F.lit(1)).cast("double")
        ).alias("repeat_purchase_rate")
    )


def customer_country(stg: DataFrame) -> DataFrame:
    """One row per (customer, country): distinct invoices and spend there."""
    return stg.groupBy("customer_id", "country").agg(
        F.count_distinct("invoice").cast("bigint").alias("frequency"),
        F.sum("total_price").cast("decimal(38,4)").alias("total_spent"),
    )


def product_performance(stg: DataFrame) -> DataFrame:
    """Units and revenue per stock code, revenue descending, ties by code."""
    return (
        stg.groupBy("stock_code")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
            F.sum("total_price").cast("decimal(38,4)").alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("stock_code").asc())
    )


def monthly_trend(stg: DataFrame) -> DataFrame:
    """Revenue per calendar month, ascending; months without lines are absent."""
    return (
        stg.groupBy(year_month().alias("year_month"))
        .agg(F.sum("total_price").cast("decimal(38,4)").alias("monthly_sales"))
        .orderBy("year_month")
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase: who came back in which month, and their spend."""
    monthly = clean.groupBy("customer_id", F.trunc("invoice_date", "month").alias("_month")).agg(F.sum("total_price").alias("_spend"))
    first = monthly.groupBy("customer_id").agg(F.min("_month").alias("_first"))
    months = F.months_between("_month", "_first").cast("int").alias("months_since")
    rows = (
        monthly.join(first, "customer_id")
        .groupBy(F.date_format("_first", "yyyy-MM").alias("cohort"), months)
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"), F.sum("_spend").cast("decimal(38,4)").alias("revenue"))
    )
    whole = rows.where("months_since = 0").select("cohort", F.col("customers").alias("_all"))
    share = (F.col("customers") / F.col("_all")).alias("retention")
    return rows.join(whole, "cohort").select("cohort", "months_since", "customers", share, "revenue")


COHORT_RETENTION_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
monthly AS (SELECT customer_id, date_trunc('month', invoice_date) AS m, sum(total_price) AS spend FROM clean GROUP BY ALL),
first AS (SELECT customer_id, min(m) AS f FROM monthly GROUP BY 1)
SELECT strftime(f, '%Y-%m') AS cohort, CAST(date_diff('month', f, m) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS customers,
       count(*) / CAST((SELECT count(*) FROM first x WHERE x.f = first.f) AS DOUBLE) AS retention,
       CAST(sum(spend) AS DECIMAL(38,4)) AS revenue
FROM monthly JOIN first USING (customer_id) GROUP BY f, m
"""


def net_monthly_revenue(sales: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Revenue per month of the orders, less what was cancelled later.

    ``sales`` are clean lines and ``cancelled`` the lines of cancellation invoices with ``total_price``. A cancellation
    names its order by the number after the ``C`` and is charged to the month of the order's first line. Without
    such an order it counts in its own month and as ``unmatched``. Orders are brought to one row before the join,
    so an order with many lines doesn't multiply its cancellations.
    """
    orders = sales.where("invoice IS NOT NULL").groupBy("invoice").agg(F.min("invoice_date").alias("ordered_at"))
    charged = cancelled.withColumn("invoice", F.expr("substring(invoice, 2)")).join(orders, "invoice", "left")
    none = F.lit(0).cast(MONEY)
    parts = [
        sales.select(year_month().alias("year_month"), F.col("total_price").alias("gross"), none.alias("taken"), F.lit(False).alias("lone")),
        charged.withColumn("at", F.coalesce("ordered_at", "invoice_date")).select(
            year_month("at").alias("year_month"), none.alias("gross"), F.col("total_price").alias("taken"), F.col("ordered_at").isNull().alias("lone")
        ),
    ]
    months = parts[0].unionByName(parts[1]).groupBy("year_month")
    gross, taken = (F.sum(name).cast(MONEY) for name in ("gross", "taken"))
    return months.agg(
        gross.alias("gross_revenue"),
        taken.alias("cancelled_revenue"),
        (gross + taken).cast(MONEY).alias("net_revenue"),
        F.count_if("lone").alias("unmatched"),
    )
