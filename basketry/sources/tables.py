"""Readers for the input tables, always with an explicit schema.

Each reader takes the folder that holds the tables; only the columns a query
selects are read, because Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry import schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, struct=None) -> DataFrame:
    """Read a Parquet snapshot; with ``struct`` the schema is fixed, not inferred."""
    reader = spark.read
    if struct is not None:
        reader = reader.schema(struct)
    return reader.parquet(path)


def retail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines as loaded: eight columns, no key, dirty by nature."""
    return read_parquet(spark, table_path(folder, "retail_lines"), schema.RAW_SALES)


def csv_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Daily export files as text lines: one row per physical line."""
    return read_parquet(spark, table_path(folder, "csv_drops"), schema.CSV_DROPS)


def user_factors(spark: SparkSession, folder: str) -> DataFrame:
    """User side of a saved factor model."""
    return read_parquet(spark, table_path(folder, "model_user_factors"), schema.USER_FACTORS)


def item_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Item side of a saved factor model."""
    return read_parquet(spark, table_path(folder, "model_item_factors"), schema.ITEM_FACTORS)


def scan_sales(spark: SparkSession, table: str, columns: list[str], where: str | None = None) -> DataFrame:
    """Scan a catalog table with a projection and an optional SQL filter."""
    df = spark.table(table)
    if where:
        df = df.where(where)
    return df.select(*columns)
