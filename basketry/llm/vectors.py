"""Embedding tables: which rows can be used, equal vectors as one row, and blocks of equal size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_BLOCK, LARGEST_BLOCK = 2048, 1 << 16  # rows


def usable(rows: DataFrame, vector: str, length: int | None = None) -> DataFrame:
    """Rows whose vector has no null, NaN or infinite component and the given length.

    The vector becomes an array of doubles. Without ``length`` the most common one counts, of several the shortest.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where((F.size(vector) > 0) & finite).withColumn(vector, F.col(vector).cast("array<double>"))
    if length is None:
        common = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
        length = common["n"] if common else 0
    return rows.where(F.size(vector) == length)


def distinct_vectors(rows: DataFrame, keys: list[str], row_id: str, most: int) -> DataFrame:
    """One row for each combination of ``keys``, with its ``most`` smallest row ids, ascending, in ``ids``.

    No ranking that breaks ties by id can show more of them. Each task drops the others before anything is sent,
    so a vector that a third of all rows share is not a large group.
    """
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(row_id))
    first = rows.select(*keys, row_id).distinct().withColumn("nth", nth).where(F.col("nth") <= most)
    return first.groupBy(*keys).agg(F.sort_array(F.collect_list(row_id)).alias("ids"))


def block_rows(df: DataFrame, rows: int) -> int:
    """Rows for each block: two blocks for each shuffle partition, within bounds that fit any worker."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(LARGEST_BLOCK, max(LEAST_BLOCK, -(-rows // (2 * partitions))))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row for each vector; all have the same length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))
