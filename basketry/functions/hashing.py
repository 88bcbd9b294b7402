"""Seeded, layout-independent hashing for shuffles, samples and folds.

A row's hash depends only on the seed and the row's values, so the same seed and
input give the same assignment on any cluster layout and after any retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.sinks import written_once

_MANTISSA = 1 << 53


def seeded_hash(seed: int, *cols) -> Column:
    """64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *cols)


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(_MANTISSA))


COPY_CHUNK = 100_000


def with_copy_index(df: DataFrame, cols: list[str], copy_col: str = "_copy") -> DataFrame:
    """Number identical rows 1..k so that each copy can hash differently.

    Identical rows are first counted (map-side combined), then re-expanded, so a
    row repeated many times is never held as one group. The counts are written once,
    because two steps read them. A count above
    ``COPY_CHUNK`` is cut into chunks of that many copies, and only those chunk
    rows are shuffled, so the copies of one very common row are generated by
    many tasks and no array exceeds the chunk size.
    """
    counted = written_once(df.groupBy(*cols).agg(F.count(F.lit(1)).cast("long").alias("_k")), "counted-rows")
    k = F.col("_k")
    small = counted.where(k <= COPY_CHUNK).select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), k)).alias(copy_col))
    chunk = F.lit(COPY_CHUNK).cast("long")
    big = (
        counted.where(k > COPY_CHUNK)
        .select(*cols, "_k", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((k - 1) / chunk))).alias("_chunk"))
        .repartition(F.xxhash64(*cols, "_chunk"))
        .select(
            *cols,
            F.explode(
                F.sequence(F.col("_chunk") * chunk + 1, F.least(k, (F.col("_chunk") + 1) * chunk))
            ).alias(copy_col),
        )
    )
    return small.unionByName(big)
