"""Jobs over the loaded sales history: cleaning, staging and the RFM mart.

Each job takes the folder holding the input tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import cleaning
from basketry.operators import rfm as rfm_ops
from basketry.sources import tables


def sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines of the loaded history (retail_lines)."""
    return cleaning.clean_sales(tables.retail_lines(spark, folder))


def staged_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.stg_sales(sales_history(spark, folder))


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales_history(spark, folder)


def stg_sales(spark: SparkSession, folder: str) -> DataFrame:
    stg = staged_sales(spark, folder)
    stg.createOrReplaceTempView("stg_sales")
    return stg


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_ops.rfm_metrics(staged_sales(spark, folder))


def rfm(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_ops.rfm(staged_sales(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_ops.rfm_segments(rfm(spark, folder))
