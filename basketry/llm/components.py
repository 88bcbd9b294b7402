"""Connected components of a link table that is too large for one machine.

Every round hooks each node to its smallest neighbour, follows those hooks to their
ends, and replaces the links by links between the ends. The links that remain shrink by
a large factor each round, and each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import scratch_dir


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, so later steps start from it."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _followed(hooks: DataFrame) -> DataFrame:
    """Replace each ``parent`` by the end of its chain of parents; parents are always smaller."""
    while True:
        above = hooks.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        hooks = kept(
            hooks.join(above, "parent", "left").select(
                "node", F.coalesce("next", "parent").alias("parent"), F.col("next").isNotNull().alias("moved")
            ),
            "hooks",
        )
        if not hooks.where("moved").limit(1).count():
            return hooks.select("node", "parent")
        hooks = hooks.select("node", "parent")


def components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has two columns of whole numbers. Links from a node to itself, repeated links and links
    with a null end change nothing. Returns ``node`` and ``component`` for every node that has a link to
    another node; an empty table gives an empty result.
    """
    a, b = links.columns
    open_links = links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct()
    open_links = kept(open_links, "links")
    found = None
    while open_links.limit(1).count():
        hooks = _followed(kept(open_links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent")), "hooks"))
        if found is None:
            found = hooks
        else:
            step = hooks.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
            moved = found.join(step, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"))
            found = kept(moved.unionByName(hooks).distinct(), "found")
        for end in ("low", "high"):
            root = hooks.select(F.col("node").alias(end), F.col("parent").alias("root"))
            open_links = open_links.join(root, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        open_links = kept(
            open_links.where("low != high").select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).distinct(),
            "links",
        )
    if found is None:
        return open_links.select(F.col("low").alias("node"), F.col("high").alias("component"))
    roots = found.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return found.select("node", F.col("parent").alias("component")).unionByName(roots)
