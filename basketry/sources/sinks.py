"""Sinks: Parquet snapshots, the cleaned and published data, tables and CSV exports.

Every writer names its target explicitly; nothing is written to a default place.
Paths may be any Hadoop filesystem URI, so publishing to object storage is the
same call as writing to a local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.marts import year_month
from basketry.schema import SALES
from basketry.session import scratch_dir
from basketry.sources.versions import write_version

MONTH_COLUMN = "invoice_month"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its filesystem."""
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(conf).exists(hpath))


def mark_done(spark: SparkSession, path: str) -> None:
    """Record that a step that can't be undone halfway has finished."""
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(path)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back, for several consumers."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshot_parquet(df: DataFrame, path: str) -> None:
    """Write rows unchanged as Parquet, as the next version of the snapshot at ``path``."""
    write_version(df, path)


def with_month(df: DataFrame, col: str = "invoice_date") -> DataFrame:
    return df.withColumn(MONTH_COLUMN, year_month(col))


def by_month(df: DataFrame) -> DataFrame:
    """Rows with their month, brought together by it. Rows that have a month column already are together."""
    return df if MONTH_COLUMN in df.columns else with_month(df).hint("rebalance", MONTH_COLUMN)


def write_clean_parquet(df: DataFrame, path: str, monthly: bool = True, mode: str = "overwrite") -> None:
    """Write cleaned lines as Parquet, by invoice month.

    timestamp_ntz columns are stored as INT64 microseconds.
    Month partitions let later jobs prune to the months they touch. Rows are brought together
    by month first, large months over several tasks, so tasks don't each write a file per month.
    """
    writer = (by_month(df) if monthly else df).write.mode(mode).option("compression", "zstd")
    if monthly:
        writer = writer.partitionBy(MONTH_COLUMN)
    writer.parquet(path)


def read_clean_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned lines written by ``write_clean_parquet``, without the month column."""
    df = spark.read.parquet(path)
    return df.drop(MONTH_COLUMN) if MONTH_COLUMN in df.columns else df


def publish(df: DataFrame, uri: str) -> str:
    """Publish cleaned lines below a filesystem URI (local, HDFS or object storage), by month; returns the new version's URI."""
    return write_version(by_month(df), uri, (MONTH_COLUMN,))


def load_table(spark: SparkSession, uri: str, table: str, location: str) -> DataFrame:
    """Load published Parquet into the catalog as ``table``, replacing the rows of an earlier load.

    The rows become a new table below ``location``, with the month partitions of the files. ``table`` is a view that
    moves to it in one step when it is complete, so queries always find all old rows or all new ones. The files hold a
    month each, so they are copied as they lie.
    """
    df = spark.read.schema(with_month(spark.createDataFrame([], SALES)).schema).parquet(uri)
    version = f"{table}_{uuid.uuid4().hex}"
    rows = df.write.option("path", f"{location}/{version}").option("compression", "zstd")
    rows.partitionBy(MONTH_COLUMN).saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {version}")
    return spark.table(table)


def export_csv(df: DataFrame, path: str) -> None:
    """Write rows as headered CSV; quotes inside fields are doubled."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def require_empty(spark: SparkSession, table: str) -> None:
    """Fail if ``table`` exists and holds rows."""
    if spark.catalog.tableExists(table) and not spark.table(table).isEmpty():
        raise RuntimeError(f"table {table} already holds rows; nothing was written")


def write_if_empty(df: DataFrame, table: str, location: str) -> DataFrame:
    """Append ``df`` to ``table`` only if the table holds no rows; otherwise fail, writing nothing.

    An existing empty table is accepted (unlike ``errorifexists``).
    """
    spark = df.sparkSession
    require_empty(spark, table)
    if spark.catalog.tableExists(table):
        df.write.mode("append").saveAsTable(table)
    else:
        df.write.mode("append").option("path", location).saveAsTable(table)
    return spark.table(table)


def month_values(df: DataFrame) -> list[str]:
    """Distinct invoice months of ``df`` (a handful per daily batch)."""
    return [r[0] for r in df.select(year_month().alias("m")).distinct().collect()]


def months_filter(months: list[str]):
    return F.col(MONTH_COLUMN).isin(months) if months else F.lit(False)


def write_recommendations(recs: DataFrame, table: str, location: str) -> DataFrame:
    """Write (customer_id, stock_code, score, rank) as text ids, double score and bigint rank.

    The table must not hold rows yet (see ``write_if_empty``).
    """
    out = recs.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("stock_code").cast("string").alias("stock_code"),
        F.col("score").cast("double").alias("score"),
        F.col("rank").cast("bigint").alias("rank"),
    )
    return write_if_empty(out, table, location)
