"""A sales table that grows load by load, and can give a load back.

Each load writes its rows and its rejected lines under a name of its own, and nothing is ever changed or overwritten.
A log says which loads count and which files they brought. One log entry is one file, so a load
counts as a whole or not at all: rows of a load that stopped halfway are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketry.functions.joins import null_safe_key
from basketry.schema import SALES, SALES_COLUMNS
from basketry.sources import sinks

LOG = "load string, nth int, file_name string, drop_date date, withdrawn boolean, logged_at timestamp"
ROWS = StructType([*SALES.fields, StructField(sinks.MONTH_COLUMN, StringType()), StructField("load", StringType())])


class SalesStore:
    """The loads under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, part: str, schema) -> DataFrame:
        path = f"{self.folder}/{part}"
        if not sinks.path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def files(self) -> DataFrame:
        """Files of the loads that count, with ``load`` and its number; the history has no file name."""
        log = self._read("_log", LOG)
        gone = log.where("withdrawn").select("load")
        return log.where("NOT withdrawn").join(gone, "load", "left_anti").select("load", "nth", "file_name", "drop_date")

    def loads(self, before: int | None = None) -> list[str]:
        """Names of the loads that count, of those before a number only where one is given."""
        files = self.files() if before is None else self.files().where(F.col("nth") < before)
        return [r.load for r in files.select("load").distinct().collect()]

    def history(self) -> list[str]:
        """Names of the loads that came without files: the history that the table was filled with first."""
        return [r.load for r in self.files().where("file_name IS NULL").select("load").distinct().collect()]

    def _counted(self, part: str, schema, loads: list[str] | None) -> DataFrame:
        return self._read(part, schema).where(F.col("load").isin(self.loads() if loads is None else loads))

    def rows(self, loads: list[str] | None = None) -> DataFrame:
        """Clean rows with their invoice month."""
        return self._counted("data", ROWS, loads).drop("load")

    def rejected(self) -> DataFrame:
        """Quarantined lines of all loads that count."""
        schema = "file_name string, line_no int, reason string, line string, drop_date date, load string"
        return self._counted("_quarantine", schema, None).drop("load")

    def add(self, clean: DataFrame, rejected: DataFrame | None, files: DataFrame, instead_of: tuple[int, list[str]] | None = None) -> None:
        """Load the rows that no load holds yet, equal in all columns, and log their files.

        ``instead_of`` names loads that stop counting in the same moment, and the number of the first of them.
        """
        number, replaced = instead_of or (None, [])
        name, present = f"load-{uuid.uuid4().hex}", self.loads(before=number)
        months = sinks.month_values(clean) if present else []
        if months:
            known = self.rows(present).where(sinks.months_filter(months)).select(*SALES_COLUMNS)
            clean = clean.select(*SALES_COLUMNS).alias("l").join(known.alias("r"), null_safe_key(SALES_COLUMNS), "left_anti")
        sinks.write_clean_parquet(clean, f"{self.folder}/data/load={name}")
        if rejected is not None:
            rejected.write.parquet(f"{self.folder}/_quarantine/load={name}")
        nth = (self._read("_log", LOG).agg(F.max("nth")).first()[0] or 0) + 1
        entries = files.select(F.lit(name).alias("load"), "file_name", "drop_date", F.lit(False).alias("withdrawn"))
        ended = self.spark.createDataFrame([(old, None, None, True) for old in replaced], entries.schema)
        entries = entries.unionByName(ended).select("load", F.lit(nth).alias("nth"), "file_name", "drop_date", "withdrawn", F.current_timestamp().alias("logged_at"))
        entries.coalesce(1).write.mode("append").parquet(f"{self.folder}/_log")
