"""Loading jobs: parse the export files, snapshot, clean, publish and load.

``etl_daily_full_load`` is the full daily run (every file, sales table replaced).
``incremental_sales_load`` appends what is new: a log names the loads that count and their
files, so a rerun finds nothing left to do and rows of a stopped load are never read. Each
load is compared with the table on all nine columns, limited to the invoice months it
touches. ``withdraw_delivery`` takes the files of one day back out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning
from basketry.operators import rfm as rfm_ops
from basketry.schema import RAW_COLUMNS, SALES_COLUMNS
from basketry.session import scratch_dir
from basketry.sources import export_files as X
from basketry.sources import sinks, tables, versions
from basketry.sources.sales_store import SalesStore


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return (out or scratch_dir(spark, name)).rstrip("/")


def parse_drops(spark: SparkSession, folder: str):
    classified = X.classify_lines(tables.csv_drops(spark, folder))
    return X.parsed_lines(classified), X.rejected_lines(classified)


def read_export_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse every export file, quarantine bad lines, snapshot the parsed rows.

    Returns the snapshot: typed lines with file name, line number and drop date.
    """
    base = _out(spark, out, "export")
    with X.classified_once(tables.csv_drops(spark, folder)) as classified:
        sinks.snapshot_parquet(X.rejected_lines(classified), f"{base}/quarantine")
        sinks.snapshot_parquet(X.parsed_lines(classified), f"{base}/raw_snapshot")
    return spark.read.parquet(versions.newest(spark, f"{base}/raw_snapshot")).select(*X.PARSED_COLUMNS)


def export_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return parse_drops(spark, folder)[1]


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.csv_drops(spark, folder)
    headers = X.header_lines(lines)
    return X.file_audit(X.classify_lines(lines).unionByName(headers, allowMissingColumns=True))


def etl_daily_full_load(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    publish_uri: str | None = None,
    table: str = "sales",
) -> DataFrame:
    """Full daily load: parse, snapshot raw rows, clean, publish, replace the sales table.

    Running it twice leaves the same rows: the snapshot, the published files and
    the table are all replaced, never appended.
    """
    base = _out(spark, out, "etl")
    with X.classified_once(tables.csv_drops(spark, folder)) as classified:
        sinks.snapshot_parquet(X.rejected_lines(classified), f"{base}/quarantine")
        sinks.snapshot_parquet(X.parsed_lines(classified).select(*RAW_COLUMNS), f"{base}/raw_snapshot")
    return _load_snapshot(spark, base, publish_uri, table)


def _load_snapshot(spark: SparkSession, base: str, publish_uri: str | None, table: str) -> DataFrame:
    """Clean the snapshot of raw rows, publish the clean rows and replace the sales table by them."""
    raw = tables.read_parquet(spark, versions.newest(spark, f"{base}/raw_snapshot"))
    clean = cleaning.clean_sales(sinks.with_month(raw), sinks.MONTH_COLUMN)
    uri = sinks.publish(clean, publish_uri or f"{base}/published/sales")
    loaded = sinks.load_table(spark, uri, table, f"{base}/warehouse/{table}")
    return loaded.select(*SALES_COLUMNS)


def backfill_from_csv(
    spark: SparkSession, csv_folder: str, out: str | None = None, publish_uri: str | None = None, table: str = "sales"
) -> DataFrame:
    """Fill the warehouse from a folder of headered CSV history files, replacing what an earlier run left."""
    base = _out(spark, out, "backfill")
    sinks.snapshot_parquet(X.read_csv_folder(spark, csv_folder), f"{base}/raw_snapshot")
    return _load_snapshot(spark, base, publish_uri, table)


def _load_files(store: SalesStore, lines: DataFrame, files: DataFrame, instead_of: tuple[int, list[str]] | None = None) -> None:
    """Parse and clean the lines of ``files`` and add them to the table as one load."""
    batch = lines.join(files.select("file_name"), "file_name", "left_semi")
    with X.classified_once(batch) as classified:
        clean = cleaning.clean_sales(X.parsed_lines(classified).select(*RAW_COLUMNS))
        store.add(clean, X.rejected_lines(classified), files, instead_of)


def incremental_load(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    history: DataFrame | None = None,
    days_per_run: int | None = None,
    max_runs: int | None = None,
) -> DataFrame:
    """Append the cleaned rows of export files not yet processed to the table at ``target``.

    ``lines`` are export-file lines; files are processed in drop_date order, ``days_per_run`` drop dates at a
    time (all pending by default). ``history`` fills the table first; without it the table starts empty.
    ``max_runs`` stops early, as a stopped job would; calling again resumes from the log.
    """
    store = SalesStore(spark, target)
    if history is not None and store.files().where("file_name IS NULL").isEmpty():
        store.add(history, None, spark.createDataFrame([(None, None)], "file_name string, drop_date date"))
    files = lines.select("file_name", "drop_date").distinct().join(store.files(), "file_name", "left_anti")
    pending_days = sorted(r[0] for r in files.select("drop_date").distinct().collect())
    step = days_per_run or max(1, len(pending_days))
    for run, i in enumerate(range(0, len(pending_days), step)):
        if run == max_runs:
            break
        _load_files(store, lines, files.where(F.col("drop_date").isin(pending_days[i : i + step])))
    return store.rows().select(*SALES_COLUMNS)


def withdraw(spark: SparkSession, lines: DataFrame, target: str, day: dt.date) -> DataFrame:
    """Take all files delivered on ``day`` out of the table at ``target``, as if they had never come.

    A later load leaves out rows that the day brought first, so the loads from that day's on are made again from
    ``lines`` without it, as one load. It takes their place in one log entry: a stop leaves the table as it was. The
    day's files count as new afterwards and can be loaded again, corrected or not.
    """
    store = SalesStore(spark, target)
    files = store.files()
    first = files.where(F.col("drop_date") == F.lit(day)).agg(F.min("nth")).first()[0]
    if first is not None:
        later = files.where((F.col("nth") >= first) & F.col("file_name").isNotNull())
        replaced = [r.load for r in later.select("load").distinct().collect()]
        _load_files(store, lines, later.where(F.col("drop_date") != F.lit(day)).select("file_name", "drop_date"), (first, replaced))
    return store.rows().select(*SALES_COLUMNS)


def withdraw_delivery(spark: SparkSession, folder: str, target: str | None = None, day: dt.date = dt.date(2023, 11, 15)) -> DataFrame:
    """The sales table after all files were loaded and one day's faulty delivery was taken back out."""
    target = _out(spark, target, "sales-target")
    incremental_sales_load(spark, folder, target)
    return withdraw(spark, tables.csv_drops(spark, folder), target, day)


def incremental_sales_load(
    spark: SparkSession, folder: str, target: str | None = None, days_per_run: int | None = None
) -> DataFrame:
    """History of retail_lines plus every export file, each clean row once."""
    target = _out(spark, target, "sales-target")
    history = cleaning.clean_sales(sinks.with_month(tables.retail_lines(spark, folder)), sinks.MONTH_COLUMN)
    return incremental_load(spark, tables.csv_drops(spark, folder), target, history, days_per_run)


def rfm_after_daily_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """RFM segments recomputed on the loaded history after the day's files are in.

    The incremental load commits first; the RFM table is then replaced.
    """
    base = _out(spark, out, "rfm-daily")
    sales = incremental_sales_load(spark, folder, target=f"{base}/sales")
    scored = rfm_ops.rfm_segments(rfm_ops.rfm(cleaning.stg_sales(sales)), keep_metrics=True)
    scored.write.mode("overwrite").parquet(f"{base}/rfm")
    return spark.read.parquet(f"{base}/rfm")


def segment_migration(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each customer's RFM segment before and after the day's load, and whether it changed.

    The load leaves the clean history in the sales table, so the earlier segments are worked out from there.
    """
    base = _out(spark, out, "rfm-daily")
    after = rfm_after_daily_load(spark, folder, base).select("customer_id", F.col("segment_name").alias("segment_after"))
    store = SalesStore(spark, f"{base}/sales")
    history = cleaning.stg_sales(store.rows(store.history()))
    before = rfm_ops.rfm_segments(rfm_ops.rfm(history)).select("customer_id", F.col("segment_name").alias("segment_before"))
    moved = F.coalesce(F.col("segment_before") != F.col("segment_after"), F.lit(False)).alias("moved")
    return after.join(before, "customer_id", "left").select("customer_id", "segment_before", "segment_after", moved)
