"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is one cheap job; beyond the bound the frame is returned unmarked
    and Spark plans a shuffle join (or broadcasts anyway if AQE measures it small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_key(cols: list[str], left: str = "l", right: str = "r"):
    """Join condition equal on every column, nulls equal."""
    cond = None
    for c in cols:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond
