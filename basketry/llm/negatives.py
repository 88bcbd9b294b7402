"""Hard negatives: rows of another label that score almost as high for an anchor as its positives.

A score is an inner product, so between two anchors the scores of one candidate differ by at most the anchors'
distance times the candidate's length. Anchors are linked to a spanning tree of short edges. The root is scored
against all candidates; for every other anchor the scores at its parent bound its own, and only
candidates whose bounds reach into one of the anchor's windows are scored again.

Windows are narrow because a sample of the candidates is searched first: what it finds is a floor for the best
of all, and the second search looks only above it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.components import kept
from basketry.llm.vectors import LARGEST_BLOCK, block_rows, distinct_vectors, matrix, usable
from basketry.session import ship_package

TREE = 512  # anchors in one spanning tree
SLICE = 4096  # candidates bounded at once
FIRST_SHARE = 16  # one of so many candidates is searched first
FOUND = "anchor_id long, window int, score long, ids array<long>"
ANY_SCORE = "array(named_struct('low', double('-inf'), 'high', double('inf')))"


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """The smallest spanning tree as (anchor, parent, distance), parents first; the first anchor is the root."""
    near, parent = np.full(len(anchors), np.inf), np.full(len(anchors), -1)
    open_anchors, node, out = np.ones(len(anchors), bool), 0, []
    for _ in range(len(anchors)):
        out.append((int(node), int(parent[node]), float(near[node])))
        open_anchors[node] = False
        far = np.sqrt(((anchors - anchors[node]) ** 2).sum(axis=1))
        closer = open_anchors & (far < near)
        near[closer], parent[closer] = far[closer], node
        node = np.argmin(np.where(open_anchors, near, np.inf))
    return out


def bounded_scores(anchors: np.ndarray, tree: list, low: np.ndarray, high: np.ndarray, points: np.ndarray, usable_for):
    """For each anchor in tree order: the candidates that can lie in its window and have their exact scores.

    ``low`` and ``high`` are the ends of the anchors' windows; ``usable_for(anchor)`` tells which candidates may count.
    """
    length = np.sqrt((points**2).sum(axis=1))
    least, most = (np.empty((len(anchors), len(points))) for _ in range(2))
    for node, parent, edge in tree:
        if parent < 0:
            least[node] = most[node] = points @ anchors[node]
            at = np.flatnonzero(usable_for(node))
        else:
            reach = edge * length * (1 + 1e-9)
            np.subtract(least[parent], reach, out=least[node])
            np.add(most[parent], reach, out=most[node])
            at = np.flatnonzero((most[node] >= low[node]) & (least[node] <= high[node]) & usable_for(node))
            least[node, at] = most[node, at] = points[at] @ anchors[node]
        score = least[node, at]
        inside = (score >= low[node]) & (score <= high[node])
        yield node, at[inside], score[inside]


def _search(anchors: pa.Table, points: pa.Table, most: int, same: bool) -> pa.Table:
    """The best candidates of a block in each window of each anchor."""
    out = {"anchor_id": [], "window": [], "score": [], "at": []}
    if anchors.num_rows and points.num_rows:
        stored, label = matrix(points.column("vector")), points.column("label").to_numpy()
        first_id = np.array([x[0] for x in points.column("ids").to_pylist()])
        for a in range(0, anchors.num_rows, TREE):
            some = anchors.slice(a, TREE)
            vectors, own = matrix(some.column("vector")), some.column("label").to_numpy()
            names, windows = some.column("anchor_id").to_pylist(), some.column("windows").to_pylist()
            ends = [np.array([[w["low"], w["high"]] for w in x], float).reshape(-1, 2) for x in windows]
            low, high = (np.array([f(x[:, k]) if len(x) else np.inf for x in ends]) for k, f in ((0, np.min), (1, np.max)))
            tree = spanning_tree(vectors)
            for b in range(0, len(stored), SLICE):
                labels = label[b : b + SLICE]
                fits = (lambda node: labels == own[node]) if same else (lambda node: labels != own[node])
                for node, at, score in bounded_scores(vectors, tree, low, high, stored[b : b + SLICE], fits):
                    if not len(at):
                        continue
                    order = np.lexsort((first_id[b + at], -score))
                    at, score = at[order], score[order]  # best first
                    for number, (start, end) in enumerate(ends[node]):
                        begin = int(np.searchsorted(-score, -end, "left"))
                        stop = min(int(np.searchsorted(-score, -start, "right")), begin + most)
                        out["anchor_id"] += [names[node]] * (stop - begin)
                        out["window"] += [number] * (stop - begin)
                        out["score"] += score[begin:stop].astype(np.int64).tolist()
                        out["at"] += (b + at[begin:stop]).tolist()
    ids = points.column("ids").take(pa.array(out["at"], pa.int64())) if out["at"] else pa.array([], pa.list_(pa.int64()))
    kinds = {"anchor_id": pa.int64(), "window": pa.int32(), "score": pa.int64()}
    return pa.table({name: pa.array(out[name], kind) for name, kind in kinds.items()} | {"ids": ids})


def _searched(anchors: DataFrame, points: DataFrame, counts: tuple[int, int], most: int, same: bool) -> DataFrame:
    """The ``most`` best rows in each window, as ``anchor_id``, ``window``, ``score``, ``row_id`` and ``nth``.

    Every group of anchors meets every block of candidates in a task of its own; both have a largest size.
    """
    groups, blocks = -(-counts[0] // LARGEST_BLOCK) or 1, -(-counts[1] // block_rows(points, counts[1])) or 1
    part = lambda key, n: F.pmod(F.xxhash64(F.lit(6), key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", part("anchor_id", groups).alias("group"), every(blocks).alias("block")).groupBy("group", "block")
    right = points.select("*", part(F.col("ids")[0], blocks).alias("block"), every(groups).alias("group")).groupBy("group", "block")
    found = left.cogroup(right).applyInArrow(lambda some, stored: _search(some, stored, most, same), FOUND)
    found = found.select("anchor_id", "window", "score", F.explode("ids").alias("row_id"))
    nth = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("nth", nth).where(F.col("nth") <= most)


def best_in_windows(anchors: DataFrame, points: DataFrame, most: int, same: bool) -> DataFrame:
    """Search a share of the candidates for a floor under each window, then all of them above the floors."""
    counts = anchors.count(), points.count()
    some = points.where(F.pmod(F.xxhash64(F.lit(8), F.col("ids")[0]), F.lit(FIRST_SHARE)) == 0)
    floors = _searched(anchors, some, (counts[0], counts[1] // FIRST_SHARE), most, same).where(F.col("nth") == most)
    floors = floors.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("floors"))
    raised = F.expr("transform(windows, (w, i) -> named_struct('low', greatest(w.low, double(floors[i])), 'high', w.high))")
    anchors = anchors.join(floors, "anchor_id", "left").withColumn("windows", raised).drop("floors")
    return _searched(kept(anchors, "windows"), points, counts, most, same)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """For each anchor and each of its ``positives``, the best ``negatives`` within a window below the positive.

    Both tables have ``vec_id`` (whole numbers), ``embedding`` and ``label``; other columns are ignored, and a repeated row
    counts once. Rows take no part if the label, the vector or a component is null, a component is not finite, or
    the length differs from most. Components are cut to whole steps of ``1 / scale``, so scores are whole numbers and do
    not depend on the order of addition; they are exact below 2**53. The positives of an anchor are the best-scoring other
    rows of its label; its negatives have another label and score between the two percentages in ``share`` of
    the positive. Equal scores are ordered by id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without such rows has none. Empty tables give an empty result.
    """
    ship_package(rows.sparkSession)
    steps = F.transform("embedding", lambda x: F.floor(x * scale).cast("double")).alias("vector")

    def in_steps(table: DataFrame, length: int | None = None) -> DataFrame:
        table = table.where("label IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long"))
        return usable(table, "embedding", length).select("vec_id", "label", steps)

    points = kept(distinct_vectors(in_steps(rows), ["label", "vector"], "vec_id", max(positives + 1, negatives)), "points")
    length = points.select(F.size("vector")).first()
    asked = in_steps(anchors, length[0] if length else 0).distinct().withColumnRenamed("vec_id", "anchor_id")
    asked = kept(asked, "anchors")

    best = best_in_windows(asked.withColumn("windows", F.expr(ANY_SCORE)), points, positives + 1, same=True)
    nth = F.row_number().over(Window.partitionBy("anchor_id").orderBy("nth"))
    best = best.where("row_id != anchor_id").withColumn("window", nth - 1).where(F.col("window") < positives)
    best = kept(best.select("anchor_id", "window", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = (turn(F.col("positive_score") * part / 100).cast("double") for turn, part in zip((F.ceil, F.floor), share))
    windows = F.sort_array(F.collect_list(F.struct("window", low.alias("low"), high.alias("high"))))
    windows = best.groupBy("anchor_id").agg(F.transform(windows, lambda w: F.struct(w["low"], w["high"])).alias("windows"))
    found = best_in_windows(kept(asked.join(windows, "anchor_id"), "asked"), points, negatives, same=False)
    return found.join(best, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("nth").alias("rank"), F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
