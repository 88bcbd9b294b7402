"""Cleaning of raw invoice lines and the staging relation of the marts.

``clean_sales`` is the transform step of the daily load: anonymous lines go,
exact repeats are kept once, cancellation invoices go, and each line gets its
total. All filters are row-level and run before the single de-duplication
shuffle, which hashes on customer, product and time and so is never skewed by one
heavy customer or product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schema import MONEY, RAW_COLUMNS
from basketry.sources.export_files import parse_timestamp

# Few different lines share all of these.
LINE_KEY = ["invoice_date", "customer_id", "stock_code"]

LINES_PER_TASK = 1 << 20  # lines that one task compares; it holds them in memory
LEAST_LINES = 1 << 16  # lines of a month that are worth a file of their own

# Clean lines in DuckDB SQL over a view named retail_lines; the queries' own
# reference SQL builds on it.
CLEAN_LINES_CTE = """
clean AS (
  SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price,
         customer_id, country
  FROM retail_lines
  WHERE customer_id IS NOT NULL AND (invoice IS NULL OR invoice NOT LIKE 'C%')
),
sales AS (
  SELECT *, CAST(CAST(quantity AS DECIMAL(18, 0)) * price AS DECIMAL(38, 4)) AS total_price
  FROM clean
)"""

CLEAN_SALES_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id,
       country, total_price
FROM sales
"""

STG_SALES_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT CAST(customer_id AS BIGINT) AS customer_id, invoice, invoice_date, stock_code,
       quantity, price, country, total_price
FROM sales
"""


def is_cancellation(prefix: str = "C") -> Column:
    """True for invoices that start with ``prefix`` (case-sensitive); false for null."""
    return F.coalesce(F.col("invoice").startswith(prefix), F.lit(False))


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``.

    Written as ``IS NOT NULL`` predicates (not ``dropna``) so the Parquet scan
    receives them as pushed filters.
    """
    keep = None
    for c in cols:
        term = F.col(c).isNotNull()
        keep = term if keep is None else keep & term
    return df if keep is None else df.where(keep)


def dedup_rows(df: DataFrame, cols: list[str] | None = None, together: str | None = None) -> DataFrame:
    """Keep one copy of rows equal in ``cols`` (all raw columns by default); nulls compare equal.

    Rows are dealt out first and compared afterwards. Almost all of them differ, so comparing them while they are read
    would only hold a whole input split in memory. Later groupings that include ``LINE_KEY`` need no further shuffle.

    ``together`` names a column that is equal in equal rows, such as their month. Rows are then dealt out by it, a large
    month over several tasks, so that they can be written by month without another shuffle.
    """
    cols = cols or RAW_COLUMNS
    if together:
        groups, largest = df.groupBy(together).count().agg(F.count("*"), F.coalesce(F.max("count"), F.lit(1))).first()
        usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # enough parts to deal them out evenly, but none of them small
        even = min(-(-4 * usual // max(1, groups)), -(-largest // LEAST_LINES))
        parts = max(even, -(-largest // LINES_PER_TASK))
        number = [2 * groups * parts] if comparing_tasks(df) else []
        dealt = df.withColumn("_part", F.pmod(F.xxhash64(*[c for c in LINE_KEY if c in cols] or cols), F.lit(parts)))
        return dealt.repartition(*number, together, "_part").dropDuplicates([*cols, together, "_part"]).drop("_part")
    return df.repartition(*comparing_tasks(df), *([c for c in LINE_KEY if c in cols] or cols)).dropDuplicates(cols)


def comparing_tasks(df: DataFrame, lines_per_task: int = LINES_PER_TASK) -> list[int]:
    """The number of tasks that ``df`` needs, if it is more than the session's shuffle partitions; else nothing."""
    needed = -(-df.count() // lines_per_task)
    return [needed] if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def parse_invoice_date(df: DataFrame, fmt: str | None = None, col: str = "invoice_date") -> DataFrame:
    """Invoice dates given as text, to ``timestamp_ntz``.

    With ``fmt`` (a Spark datetime pattern) one format is parsed and a bad value
    raises, as a strict loader should; without it both exporter styles
    ('yyyy-MM-dd HH:mm:ss' and 'M/d/yyyy H:mm') are accepted and a bad value
    becomes null, for the caller to quarantine.
    """
    if fmt is not None:
        return df.withColumn(col, F.to_timestamp_ntz(F.col(col), F.lit(fmt)))
    return df.withColumn(col, parse_timestamp(F.col(col)))


def drop_cancellations(df: DataFrame, prefix: str = "C") -> DataFrame:
    """Drop cancellation invoices. Null invoices and other prefixes such as 'A' stay."""
    return df.where(F.col("invoice").isNull() | ~F.col("invoice").startswith(prefix))


def add_total_price(df: DataFrame) -> DataFrame:
    """total_price = quantity x price, exact decimal(38,4), unrounded."""
    return df.withColumn(
        "total_price", (F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast(MONEY)
    )


def clean_sales(raw: DataFrame, together: str | None = None) -> DataFrame:
    """Raw invoice lines to clean sales lines: the eight raw columns plus total_price.

    Negative quantities, zero and negative prices survive; no text is normalised.
    ``together`` names one more column to keep, by which lines are dealt out (see ``dedup_rows``).
    """
    return (
        raw.select(*RAW_COLUMNS, *([together] if together else []))
        .transform(drop_missing, ["customer_id"])
        .transform(drop_cancellations)
        .transform(dedup_rows, together=together)
        .transform(add_total_price)
    )


def stg_sales(sales: DataFrame) -> DataFrame:
    """Staging relation of the marts: customer id as bigint, description dropped.

    Lines that differ only in description become equal rows and are all kept.
    """
    return sales.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "invoice",
        "invoice_date",
        "stock_code",
        "quantity",
        "price",
        "country",
        "total_price",
    )


def positive_quantity(df: DataFrame) -> DataFrame:
    """Purchases only: lines with quantity > 0."""
    return df.where(F.col("quantity") > 0)


def cancelled_lines(raw: DataFrame) -> DataFrame:
    """Lines of cancellation invoices with a customer, exact repeats once, with their total."""
    lines = drop_missing(raw, ["customer_id"]).where(is_cancellation())
    return add_total_price(dedup_rows(lines.select(*RAW_COLUMNS)))
