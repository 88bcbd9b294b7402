"""Mix sources to target shares of words by Pareto order sampling.

A source that is to grow takes whole copies of all its documents first. What is left is
a sample: each document draws a random number, the odds of that number are divided by the
odds of its inclusion, and documents enter in the order of this ratio until the wanted
amount is reached. So the size of the sample is fixed, whatever the inclusion odds are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.hashing import seeded_hash, unit_interval
from basketry.functions.joins import broadcast_if_small
from basketry.llm.components import kept
from basketry.sources.tables import read_parquet, table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
_BINS = 4096
_MOST_SENT = 100_000  # groups; beyond that they are shuffled


def word_count(column: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Share the total of ``source_size`` between sources by weight, none above ``most`` times its size.

    Sources take the weights in turn, in code point order with null last. Sources are filled in the order of
    their limit per weight; once a limit is no longer reached, the rest is shared by weight alone.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    limit = (F.col("source_size") * most).cast("double")
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    filled = (
        sources.withColumn("_weight", weight)
        .withColumn("_limit", limit)
        .withColumn("_level", level)
        .withColumn("_full", F.col("_limit") <= F.col("_level") * F.col("_weight"))
    )
    rest = F.min(F.when(~F.col("_full"), F.struct(F.col("_limit") / F.col("_weight"), "_level"))).over(everything)["_level"]
    target = F.when(F.col("_full"), F.col("_limit")).otherwise(rest * F.col("_weight"))
    return filled.withColumn("target", target).select("source", "source_size", "target")


def pareto_sample(rows: DataFrame, group: str, size: str, inclusion: str, amount: str, key: str, seed: int = 17) -> DataFrame:
    """Add ``chosen``: a sample of each group whose ``size`` adds up to ``amount``, within one row.

    ``inclusion`` is each row's wanted probability, from 0 (never) to 1 (first); it may differ from row to
    row. The order is cut without sorting a group: sizes are summed in narrow bins of the order, and only the
    rows of the bin where the amount is reached are put in order. Equal draws are ordered by ``key``.
    """
    draw, p = unit_interval(seeded_hash(seed, key)), F.col(inclusion)
    # ratio / (1 + ratio) keeps the order of the odds ratio and lies between 0 and 1
    place = F.when(p >= 1, 0.0).when(p <= 0, 1.0).otherwise(draw * (1 - p) / (draw * (1 - p) + (1 - draw) * p))
    rows = rows.withColumn("_place", place).withColumn("_bin", F.least(F.floor(F.col("_place") * _BINS), F.lit(_BINS)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        rows.groupBy(group, "_bin")
        .agg(F.sum(size).alias("_here"), F.max(amount).alias("_amount"))
        .withColumn("_before", F.coalesce(F.sum("_here").over(before), F.lit(0)))
        .withColumn("_cut", (F.col("_before") < F.col("_amount")) & (F.col("_before") + F.col("_here") > F.col("_amount")))
    )
    edges = bins.groupBy(group).agg(
        F.max(F.when(F.col("_before") + F.col("_here") <= F.col("_amount"), F.col("_bin"))).alias("_whole"),
        F.min(F.when(F.col("_cut"), F.col("_bin"))).alias("_edge"),
        F.min(F.when(F.col("_cut"), F.col("_before"))).alias("_before"),
    )
    rows = rows.join(broadcast_if_small(kept(edges, "edges"), _MOST_SENT), group)
    edge = rows.where(F.col("_bin") == F.col("_edge"))
    running = F.sum(size).over(Window.partitionBy(group).orderBy("_place", key).rowsBetween(Window.unboundedPreceding, 0))
    edge = edge.withColumn("chosen", (F.col("_before") + running - F.col(size) / 2 <= F.col(amount)) & (p > 0))
    rest = rows.where(~F.col("_bin").eqNullSafe(F.col("_edge")))
    rest = rest.withColumn("chosen", F.coalesce(F.col("_bin") <= F.col("_whole"), F.lit(False)) & (p > 0))
    return rest.unionByName(edge).drop("_place", "_bin", "_whole", "_edge", "_before")


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """How often the mix takes each document, so that sources have the wanted shares of words.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns ``doc_id``, ``size``
    (words of the text), ``source_size``, ``target`` (words wanted from its source), ``copies`` and ``taken``
    (size times copies). The same ``seed`` gives the same mix. Null is a source of its own; a null or blank text
    has size 0 and adds nothing; an empty table gives an empty result.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source")
    sized = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", key, word_count("text").alias("size")), "sizes")
    sources = sized.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.select(key, "source_size", "target", F.floor(ratio).alias("_whole_copies"), (ratio % 1).alias("_part"))
    targets = targets.withColumn("_amount", F.col("target") - F.col("_whole_copies") * F.col("source_size"))
    rows = sized.drop("source").join(broadcast_if_small(kept(targets, "targets"), _MOST_SENT), "_source")
    chosen = pareto_sample(rows, "_source", "size", "_part", "_amount", "doc_id", seed)
    copies = (F.col("_whole_copies") + F.col("chosen").cast("long")).alias("copies")
    return chosen.select("doc_id", "size", "source_size", "target", copies, (F.col("size") * copies).alias("taken"))


def source_mix(spark, folder: str) -> DataFrame:
    """The mix of all ``documents``, as words taken from each."""
    return mix_sources(read_parquet(spark, table_path(folder, "documents"))).drop("copies")
