"""Mart and dashboard jobs over the loaded sales history, plus the mart build.

``build_marts`` is the daily mart refresh: the staging relation is registered as
a view, the six marts are written once as Parquet-backed catalog tables, and the
declared data tests run against what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets
from basketry.operators import cleaning as cleaning_sql
from basketry.operators import marts as M
from basketry.operators import quality as Q
from basketry.operators import reports as K
from basketry.operators import rfm as rfm_ops
from basketry.plans import etl
from basketry.plans.sales import sales_history, staged_sales
from basketry.session import scratch_dir
from basketry.sources import sinks, tables
from basketry.sources.sales_store import SalesStore


def staged_once(spark: SparkSession, folder: str) -> DataFrame:
    """The staging relation, written once for jobs that read it several times."""
    return sinks.written_once(staged_sales(spark, folder), "stg-sales")


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return M.customer_lifetime_value(staged_sales(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return M.repeat_purchase_rate(staged_sales(spark, folder))


def customer_country(spark: SparkSession, folder: str) -> DataFrame:
    return M.customer_country(staged_sales(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return M.product_performance(staged_sales(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return M.monthly_trend(staged_sales(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return K.kpi_summary(staged_sales(spark, folder))


def product_volume_share(spark: SparkSession, folder: str) -> DataFrame:
    return K.product_volume_share(staged_sales(spark, folder))


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    return K.country_summary(staged_sales(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    rfm_df = rfm_ops.rfm(staged_sales(spark, folder))
    return K.segment_summary(rfm_ops.rfm_segments(rfm_df, keep_metrics=True))


def rfm_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return K.rfm_heatmap(rfm_ops.rfm(staged_sales(spark, folder)))


def top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    stg = staged_once(spark, folder)
    segments = rfm_ops.rfm_segments(rfm_ops.rfm(stg))
    return K.top_customers(stg, segments, n)


def aov_vs_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return K.aov_vs_frequency(staged_sales(spark, folder))


def peak_month(spark: SparkSession, folder: str) -> DataFrame:
    return K.peak_month(staged_sales(spark, folder))


def repeat_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return K.repeat_rate_by_month(staged_sales(spark, folder))


def product_order_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return K.product_order_frequency(staged_sales(spark, folder))


def product_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return K.product_monthly_trend(staged_sales(spark, folder))


MART_NAMES = [
    "customer_lifetime_value",
    "repeat_purchase_rate",
    "customer_country",
    "product_performance",
    "monthly_trend",
    "rfm",
]

# Declared tests per relation, as (column, test) pairs.
RELATION_TESTS = {
    "stg_sales": [("customer_id", "not_null"), ("invoice", "not_null"),
                  ("invoice_date", "not_null"), ("stock_code", "not_null")],
    "rfm": [("customer_id", "not_null")],
    "product_performance": [("stock_code", "not_null"), ("stock_code", "unique")],
}


def mart_frames(stg: DataFrame) -> dict[str, DataFrame]:
    return {
        "customer_lifetime_value": M.customer_lifetime_value(stg),
        "repeat_purchase_rate": M.repeat_purchase_rate(stg),
        "customer_country": M.customer_country(stg),
        "product_performance": M.product_performance(stg),
        "monthly_trend": M.monthly_trend(stg),
        "rfm": rfm_ops.rfm(stg),
    }


def register_views(stg: DataFrame) -> dict[str, DataFrame]:
    """Expose the staging relation and the six marts to SQL by name (temporary views)."""
    frames = {"stg_sales": stg, **mart_frames(stg)}
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return frames


def _measured(frame: DataFrame, tests: list[tuple[str, str]]) -> tuple[DataFrame, Observation]:
    """``frame``, and what its next write sees: the number of rows, and of those that fail a not-null test."""
    seen = Observation()
    nulls = [F.col(column).isNull() for column, test in tests if test == "not_null"]
    failed = F.count_if(reduce(Column.__or__, nulls, F.lit(False)))
    return frame.observe(seen, F.count(F.lit(1)).alias("rows"), failed.alias("failed")), seen


def build_marts_from(stg: DataFrame, warehouse: str) -> DataFrame:
    """Register ``stg_sales``, materialise the six marts under ``warehouse``, test them.

    Returns (relation, row_count, failed_rows), one row per relation; failed tests
    are reported, not raised. Rows and nulls are counted while a relation is written; only a
    uniqueness test reads it again.
    """
    spark = stg.sparkSession
    measured, seen = _measured(stg, RELATION_TESTS["stg_sales"])
    stg = sinks.written_once(measured, "stg-sales")
    stg.createOrReplaceTempView("stg_sales")
    rows = [("stg_sales", seen.get["rows"], seen.get["failed"])]
    for name, frame in mart_frames(stg).items():
        tests = RELATION_TESTS.get(name, [])
        measured, seen = _measured(frame, tests)
        measured.write.mode("overwrite").option("path", f"{warehouse.rstrip('/')}/{name}").saveAsTable(name)
        failed = seen.get["failed"]
        if any(test == "unique" for _, test in tests):
            failed = Q.failing_rows(built_mart(spark, name), tests).first()[0]
        rows.append((name, seen.get["rows"], failed))
    return spark.createDataFrame(rows, "relation string, row_count bigint, failed_rows bigint")


def built_mart(spark: SparkSession, name: str) -> DataFrame:
    """A mart's table; a temporary view of the same name would hide it."""
    return spark.table(f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}")


def marts_after_daily_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load new files, rebuild all marts from the loaded sales table, and count the rows that the load changed.

    A row is changed if the same relation, built from the history alone, has no equal row left to match it with.
    The load leaves the history as it is and puts new lines beside it, so the changed lines of ``stg_sales`` are those.
    """
    base = (out or scratch_dir(spark, "daily-marts")).rstrip("/")
    loaded = cleaning_sql.stg_sales(etl.incremental_sales_load(spark, folder, f"{base}/sales"))
    built = build_marts_from(loaded, f"{base}/marts")
    store = SalesStore(spark, f"{base}/sales")
    filled = store.history()
    changed = [("stg_sales", store.rows([load for load in store.loads() if load not in filled]).count())]
    for name, before in mart_frames(cleaning_sql.stg_sales(store.rows(filled))).items():
        after = built_mart(spark, name)
        changed.append((name, after.exceptAll(before.select(*after.columns)).count()))
    changes = spark.createDataFrame(changed, "relation string, changed_rows bigint")
    return built.join(changes, "relation").select("relation", "row_count", "changed_rows", "failed_rows")


def net_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue less cancellations, which the sales table leaves out."""
    return M.net_monthly_revenue(sales_history(spark, folder), cleaning_sql.cancelled_lines(tables.retail_lines(spark, folder)))


def build_marts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return build_marts_from(staged_sales(spark, folder), warehouse or scratch_dir(spark, "marts"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return M.cohort_retention(sales_history(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Five companions per product, for cross-selling on product pages."""
    return baskets.bought_together(sales_history(spark, folder))


def mart_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    stg = staged_once(spark, folder)
    relations = {
        "stg_sales": stg,
        "rfm": rfm_ops.rfm(stg),
        "product_performance": M.product_performance(stg),
    }
    return Q.run_declared_tests(relations)


MART_DATA_TESTS_SQL = f"""
WITH stg AS ({cleaning_sql.STG_SALES_SQL}),
r AS ({rfm_ops.RFM_SQL}),
pp AS ({M.PRODUCT_PERFORMANCE_SQL}),
dup AS (SELECT stock_code, count(*) AS n FROM pp WHERE stock_code IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1)
SELECT relation, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (
  SELECT 'stg_sales' AS relation, 'customer_id' AS column_name, 'not_null' AS test,
         count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM stg
  UNION ALL SELECT 'stg_sales', 'invoice', 'not_null', count(*) FILTER (WHERE invoice IS NULL) FROM stg
  UNION ALL SELECT 'stg_sales', 'invoice_date', 'not_null',
         count(*) FILTER (WHERE invoice_date IS NULL) FROM stg
  UNION ALL SELECT 'stg_sales', 'stock_code', 'not_null',
         count(*) FILTER (WHERE stock_code IS NULL) FROM stg
  UNION ALL SELECT 'rfm', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM r
  UNION ALL SELECT 'product_performance', 'stock_code', 'not_null',
         count(*) FILTER (WHERE stock_code IS NULL) FROM pp
  UNION ALL SELECT 'product_performance', 'stock_code', 'unique', coalesce(sum(n), 0) FROM dup
)
"""

BUILD_MARTS_SQL = f"""
WITH stg AS ({cleaning_sql.STG_SALES_SQL}),
clv AS ({M.CUSTOMER_LIFETIME_VALUE_SQL}),
rpr AS ({M.REPEAT_PURCHASE_RATE_SQL}),
cc AS ({M.CUSTOMER_COUNTRY_SQL}),
pp AS ({M.PRODUCT_PERFORMANCE_SQL}),
mt AS ({M.MONTHLY_TREND_SQL}),
r AS ({rfm_ops.RFM_SQL}),
dup AS (SELECT stock_code, count(*) AS n FROM pp WHERE stock_code IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1)
SELECT relation, CAST(row_count AS BIGINT) AS row_count, CAST(failed_rows AS BIGINT) AS failed_rows
FROM (
  SELECT 'stg_sales' AS relation, count(*) AS row_count,
         count(*) FILTER (WHERE customer_id IS NULL OR invoice IS NULL OR invoice_date IS NULL
                          OR stock_code IS NULL) AS failed_rows FROM stg
  UNION ALL SELECT 'customer_lifetime_value', count(*), 0 FROM clv
  UNION ALL SELECT 'repeat_purchase_rate', count(*), 0 FROM rpr
  UNION ALL SELECT 'customer_country', count(*), 0 FROM cc
  UNION ALL SELECT 'product_performance', count(*),
         count(*) FILTER (WHERE pp.stock_code IS NULL OR pp.stock_code IN (SELECT stock_code FROM dup))
         FROM pp
  UNION ALL SELECT 'monthly_trend', count(*), 0 FROM mt
  UNION ALL SELECT 'rfm', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM r
)
"""
