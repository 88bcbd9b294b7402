"""Global ranking without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Here the rows
are range-partitioned on the full sort key (ties broken by the key itself, so a
value shared by a third of the rows is still split across tasks), sorted inside
each partition and numbered there. The numbered rows are checkpointed once so the
numbers stay fixed if a task is retried, and each partition's offset comes from a
table with one row per partition, whose size is the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_row_number(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "row_number",
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank_col`` in ``order``; the order must be total (end on a key).

    With ``total_col`` the row count is added too, for tiling.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rank_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    numbered = numbered.withColumn("_rank_part", F.shiftright("_rank_id", _LOCAL_BITS)).withColumn(
        "_rank_local", F.col("_rank_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = numbered.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rank_part",
        F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"),
        F.sum("_rank_n").over(Window.partitionBy()).alias("_rank_total"),
    )
    out = numbered.join(F.broadcast(offsets), "_rank_part").withColumn(
        rank_col, F.col("_rank_offset") + F.col("_rank_local") + F.lit(1)
    )
    if total_col:
        out = out.withColumn(total_col, F.col("_rank_total"))
    return out.drop("_rank_id", "_rank_part", "_rank_local", "_rank_offset", "_rank_total")


def ntile_of_rank(rank: Column, total: Column, buckets: int) -> Column:
    """``ntile(buckets)`` from a 1-based rank and the row count.

    With N rows, b = N div k and r = N mod k, the first r tiles hold b + 1 rows.
    """
    k = F.lit(buckets)
    b = F.floor(total / k)
    r = total - b * k
    big = r * (b + 1)
    tile = F.when(rank <= big, F.floor((rank - 1) / (b + 1)) + 1).otherwise(
        r + F.floor((rank - 1 - big) / b) + 1
    )
    return tile.cast("int")


def global_ntile(
    df: DataFrame, order: list[Column], buckets: int, tile_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``tile_col`` = ntile(buckets) over ``order`` across all rows."""
    ranked = global_row_number(df, order, "_tile_rank", "_tile_total", num_partitions)
    return ranked.withColumn(
        tile_col, ntile_of_rank(F.col("_tile_rank"), F.col("_tile_total"), buckets)
    ).drop("_tile_rank", "_tile_total")


def dense_index(df: DataFrame, col: str, idx_col: str = "idx", order: Column | None = None) -> DataFrame:
    """Distinct values of ``col`` with a gap-free 0-based index in ascending order."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    key = order if order is not None else F.col(col).asc()
    ranked = global_row_number(distinct, [key], "_idx1")
    return ranked.select(col, (F.col("_idx1") - 1).alias(idx_col))
