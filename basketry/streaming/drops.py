"""Structured Streaming loads of the daily export files.

Export files land in a folder as Parquet files of text lines (one file per
delivered export file, with its header line). ``readStream`` picks them up in
arrival order, a bounded number of files per micro-batch, and ``foreachBatch`` does the work:

1. parse and quarantine the batch's lines, clean them, keep each row once;
2. anti-join against the rows already loaded (all nine columns, nulls equal),
   pruned to the invoice months the batch touches, so re-delivered lines and
   late lines are handled alike and nothing is dropped for lateness;
3. write the batch's fresh rows, and the aggregates it changes, into partitions
   keyed by the batch id with dynamic partition overwrite, then record the
   batch in a commit log.

A batch replayed after a failure overwrites only its own partitions and skips
itself once committed, so a restart from the checkpoint never counts a row twice.
Aggregates are stored as per-batch deltas and summed when read, so each batch
writes a volume proportional to its own size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.joins import null_safe_key
from basketry.operators import cleaning
from basketry.operators.marts import year_month
from basketry.schema import CSV_DROPS, RAW_COLUMNS, SALES, SALES_COLUMNS
from basketry.sources import export_files as X
from basketry.sources import sinks

BATCH = "_batch"

ROWS_SCHEMA = T.StructType(
    SALES.fields + [T.StructField(BATCH, T.LongType()), T.StructField(sinks.MONTH_COLUMN, T.StringType())]
)
MONTHLY_SCHEMA = T.StructType(
    [T.StructField("year_month", T.StringType()), T.StructField("monthly_sales", T.DecimalType(38, 4)),
     T.StructField("lines", T.LongType()), T.StructField(BATCH, T.LongType())]
)
CUSTOMERS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("lifetime_value", T.DecimalType(38, 4)),
     T.StructField("orders", T.LongType()), T.StructField("last_purchase", T.TimestampNTZType()),
     T.StructField(BATCH, T.LongType())]
)
PAIRS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("invoice", T.StringType()),
     T.StructField(BATCH, T.LongType())]
)


def read_drop_stream(spark: SparkSession, landing: str, files_per_trigger: int = 64) -> DataFrame:
    """Stream of export-file lines from Parquet files arriving in ``landing``."""
    return (
        spark.readStream.schema(CSV_DROPS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


class DropStore:
    """The loaded rows and per-batch aggregate deltas of a streaming load, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows = f"{self.root}/rows"
        self.pairs = f"{self.root}/customer_invoices"
        self.commits = f"{self.root}/_commits"
        self.quarantine = f"{self.root}/_quarantine"
        self._done: set[int] | None = None

    def _write(self, df: DataFrame, path: str, partition_by: list[str]) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )

    def seed(self, history: DataFrame | None, totals: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Start from ``history`` (clean lines) and its customer ``totals`` as batch -1.

        The lines are written first, and everything else is worked out from what was written.

        Nothing happens if that was finished before; a start that stopped halfway is made again.
        """
        if sinks.path_exists(self.spark, f"{self.root}/_seeded"):
            return
        if history is None:
            history = self.spark.createDataFrame([], SALES)
        rows = sinks.by_month(history).withColumn(BATCH, F.lit(-1).cast("long"))
        self._write(rows, self.rows, [BATCH, sinks.MONTH_COLUMN])
        history = self._visible(self.rows, ROWS_SCHEMA, set())
        pairs = history.where(F.col("invoice").isNotNull()).select("customer_id", "invoice").distinct()
        self._write(pairs.withColumn(BATCH, F.lit(-1).cast("long")), self.pairs, [BATCH])
        if totals is not None:
            self.write_delta("customers", totals(history), -1)
        sinks.mark_done(self.spark, f"{self.root}/_seeded")

    def committed(self) -> set[int]:
        """Committed batch ids: read from the commit log once per run, then kept current here."""
        if self._done is None:
            if sinks.path_exists(self.spark, self.commits):
                self._done = {r[0] for r in self.spark.read.parquet(self.commits).select(BATCH).collect()}
            else:
                self._done = set()
        return set(self._done)

    def _visible(self, path: str, struct: T.StructType, done: set[int], batch_id: int | None = None) -> DataFrame:
        """Rows written by committed batches (and the seed), never by ``batch_id`` itself."""
        df = self.spark.read.schema(struct).parquet(path).where(F.col(BATCH).isin(sorted(done | {-1})))
        return df if batch_id is None else df.where(F.col(BATCH) != batch_id)

    def loaded_rows(self) -> DataFrame:
        return self._visible(self.rows, ROWS_SCHEMA, self.committed()).select(*SALES_COLUMNS)

    def fresh_rows(self, classified: DataFrame, batch_id: int, done: set[int]) -> DataFrame:
        """Clean rows of the batch's classified lines not already loaded by a committed batch."""
        parsed, rejected = X.parsed_lines(classified), X.rejected_lines(classified)
        self._write(rejected.withColumn(BATCH, F.lit(batch_id).cast("long")), self.quarantine, [BATCH])
        clean = cleaning.clean_sales(parsed.select(*RAW_COLUMNS))
        months = sinks.month_values(clean)
        existing = (
            self._visible(self.rows, ROWS_SCHEMA, done, batch_id)
            .where(sinks.months_filter(months))
            .select(*SALES_COLUMNS)
        )
        return clean.alias("l").join(existing.alias("r"), null_safe_key(SALES_COLUMNS), "left_anti")

    def append(self, fresh: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's fresh rows; returns them as read back from storage."""
        rows = sinks.with_month(fresh).withColumn(BATCH, F.lit(batch_id).cast("long"))
        self._write(rows, self.rows, [BATCH, sinks.MONTH_COLUMN])
        written = self.spark.read.schema(ROWS_SCHEMA).parquet(self.rows)
        return written.where(F.col(BATCH) == batch_id).select(*SALES_COLUMNS)

    def new_customer_invoices(self, fresh: DataFrame, batch_id: int, done: set[int]) -> DataFrame:
        """(customer_id, invoice) pairs first seen in this batch, recorded for later batches."""
        pairs = fresh.where(F.col("invoice").isNotNull()).select("customer_id", "invoice").distinct()
        seen = self._visible(self.pairs, PAIRS_SCHEMA, done, batch_id).select("customer_id", "invoice")
        new = pairs.join(seen, ["customer_id", "invoice"], "left_anti")
        self._write(new.withColumn(BATCH, F.lit(batch_id).cast("long")), self.pairs, [BATCH])
        written = self.spark.read.schema(PAIRS_SCHEMA).parquet(self.pairs)
        return written.where(F.col(BATCH) == batch_id).select("customer_id", "invoice")

    def write_delta(self, name: str, delta: DataFrame, batch_id: int) -> None:
        self._write(delta.withColumn(BATCH, F.lit(batch_id).cast("long")), f"{self.root}/{name}", [BATCH])

    def read_deltas(self, name: str, struct: T.StructType) -> DataFrame:
        path = f"{self.root}/{name}"
        if not sinks.path_exists(self.spark, path):
            return self.spark.createDataFrame([], struct)
        df = self.spark.read.schema(struct).parquet(path)
        return df.where(F.col(BATCH).isin(sorted(self.committed() | {-1})))

    def commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], f"{BATCH} long").write.mode("append").parquet(self.commits)
        self.committed()
        self._done.add(batch_id)


def _run(stream: DataFrame, store: DropStore, checkpoint: str, handle) -> None:
    def process(batch: DataFrame, batch_id: int) -> None:
        done = store.committed()
        if batch_id in done:
            return
        with X.classified_once(batch, known_small=True) as classified:
            fresh = store.append(store.fresh_rows(classified, batch_id, done), batch_id)
            handle(fresh, batch_id, done)
            store.commit(batch_id)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_drops_to_sales(stream: DataFrame, root: str) -> DataFrame:
    """Load the stream into the sales rows under ``root``; returns the loaded rows."""
    store = DropStore(stream.sparkSession, root)
    store.seed(None)
    _run(stream, store, f"{store.root}/_checkpoint", lambda fresh, b, done: None)
    return store.loaded_rows()


def stream_monthly_revenue(stream: DataFrame, root: str) -> DataFrame:
    """Monthly revenue and line counts over the distinct clean rows of the stream."""
    store = DropStore(stream.sparkSession, root)
    store.seed(None)

    def handle(fresh: DataFrame, batch_id: int, done: set[int]) -> None:
        delta = fresh.groupBy(year_month().alias("year_month")).agg(
            F.sum("total_price").cast("decimal(38,4)").alias("monthly_sales"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
        store.write_delta("monthly", delta, batch_id)

    _run(stream, store, f"{store.root}/_checkpoint", handle)
    return store.read_deltas("monthly", MONTHLY_SCHEMA).groupBy("year_month").agg(
        F.sum("monthly_sales").cast("decimal(38,4)").alias("monthly_sales"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def stream_lifetime_value(stream: DataFrame, root: str, history: DataFrame) -> DataFrame:
    """Per customer lifetime value, distinct orders and last purchase, history plus stream."""
    store = DropStore(stream.sparkSession, root)

    def totals(lines: DataFrame) -> DataFrame:
        return lines.groupBy("customer_id").agg(
            F.sum("total_price").cast("decimal(38,4)").alias("lifetime_value"),
            F.count_distinct("invoice").cast("bigint").alias("orders"),
            F.max("invoice_date").alias("last_purchase"),
        )

    store.seed(history, totals)

    def handle(fresh: DataFrame, batch_id: int, done: set[int]) -> None:
        spend = fresh.groupBy("customer_id").agg(
            F.sum("total_price").cast("decimal(38,4)").alias("lifetime_value"),
            F.max("invoice_date").alias("last_purchase"),
        )
        orders = store.new_customer_invoices(fresh, batch_id, done).groupBy("customer_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("orders")
        )
        delta = spend.join(orders, "customer_id", "full_outer").select(
            "customer_id",
            F.coalesce("lifetime_value", F.lit(0).cast("decimal(38,4)")).alias("lifetime_value"),
            F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
            "last_purchase",
        )
        store.write_delta("customers", delta, batch_id)

    _run(stream, store, f"{store.root}/_checkpoint", handle)
    return store.read_deltas("customers", CUSTOMERS_SCHEMA).groupBy("customer_id").agg(
        F.sum("lifetime_value").cast("decimal(38,4)").alias("lifetime_value"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.max("last_purchase").alias("last_purchase"),
    )
