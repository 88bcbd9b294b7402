"""Declared data tests: not-null and uniqueness, counted as violating rows.

Each test is one aggregation over its relation; failures are reported as rows,
never raised, so a build can publish its test results next to its tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The declared tests: (relation, column, test).
DECLARED_TESTS = [
    ("stg_sales", "customer_id", "not_null"),
    ("stg_sales", "invoice", "not_null"),
    ("stg_sales", "invoice_date", "not_null"),
    ("stg_sales", "stock_code", "not_null"),
    ("rfm", "customer_id", "not_null"),
    ("product_performance", "stock_code", "not_null"),
    ("product_performance", "stock_code", "unique"),
]


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with the null count of each column in ``cols``."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row: how many rows hold a non-null value of ``col`` that occurs more than once."""
    repeated = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return repeated.where("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(col))


def failing_rows(df: DataFrame, tests: list[tuple[str, str]]) -> DataFrame:
    """One row: the number of rows violating at least one of ``tests`` ((column, test) pairs)."""
    conds = []
    flagged = df
    for col, test in tests:
        if test == "not_null":
            conds.append(F.col(col).isNull())
        elif test == "unique":
            name = f"_dup_{col}"
            dups = (
                df.where(F.col(col).isNotNull())
                .groupBy(col)
                .agg(F.count(F.lit(1)).alias("_n"))
                .where("_n > 1")
                .select(col, F.lit(True).alias(name))
            )
            flagged = flagged.join(dups, col, "left")
            conds.append(F.coalesce(F.col(name), F.lit(False)))
        else:
            raise ValueError(f"unknown test {test}")
    bad = reduce(lambda a, b: a | b, conds) if conds else F.lit(False)
    return flagged.agg(F.count_if(bad).cast("bigint").alias("failed_rows"))


def run_declared_tests(relations: dict[str, DataFrame], tests=None) -> DataFrame:
    """(relation, column_name, test, failures, passed) for each declared test."""
    parts = []
    for relation, col, test in tests or DECLARED_TESTS:
        df = relations[relation]
        if test == "not_null":
            failures = check_not_null(df, [col]).select(F.col(col).cast("bigint").alias("failures"))
        else:
            failures = check_unique(df, col).select(F.col(col).cast("bigint").alias("failures"))
        parts.append(
            failures.select(
                F.lit(relation).alias("relation"),
                F.lit(col).alias("column_name"),
                F.lit(test).alias("test"),
                "failures",
                (F.col("failures") == 0).alias("passed"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
