"""Approximate nearest neighbours by a tree of k-means centres.

The tree is fitted on a sample, and every vector is put into one of its leaves. A query walks the
tree best bin first: of all branches seen so far it opens the one with the nearest centre, until it
has visited enough leaves. How many are enough is measured: sample queries are answered exactly, and the
visits are widened until the leaves hold the wanted share of the true neighbours.

The largest inner product is asked for, and the tree finds the smallest distance. One more
component makes them the same: it brings every stored vector to the length of the longest.
"""

from __future__ import annotations

import functools
import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import kept
from basketry.llm.vectors import block_rows, distinct_vectors, matrix, usable
from basketry.session import ship_package
from basketry.sources.tables import read_parquet, table_path

BRANCHES = 16
LEAF_ROWS = 256  # wanted; leaves are larger where the table outgrows the sample
SAMPLE_ROWS = 1 << 16  # vectors that the tree is fitted on
SAMPLE_LEAF = 16  # of them in a leaf, at least
PROBES = 256  # queries that are answered exactly to measure recall
QUERY_SLICE = 1 << 16  # queries that one task compares with a block
PLACED = "embedding array<double>, ids array<long>, point long, leaf int"
ROUTED = "query long, embedding array<double>, block int, leaves array<int>"
FOUND = "query long, ids array<long>, scores array<double>"


@dataclass
class Tree:
    """Centres of all nodes. The children of a node stand together; a leaf has none and carries its number."""

    centres: np.ndarray
    first: np.ndarray
    children: np.ndarray
    leaf: np.ndarray

    @functools.cached_property
    def nodes(self) -> list[tuple[int, int, int]]:
        return list(zip(self.first.tolist(), self.children.tolist(), self.leaf.tolist()))

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point to each node, less the point's own squared length."""
        return (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point: down the tree, always to the nearest centre."""
        far, node = self.distances(points), np.zeros(len(points), np.int64)
        while True:
            inner = np.flatnonzero(self.children[node])
            if not len(inner):
                return self.leaf[node]
            for parent in np.unique(node[inner]):
                rows = inner[node[inner] == parent]
                a, n = self.first[parent], self.children[parent]
                node[rows] = a + np.argmin(far[rows, a : a + n], axis=1)

    def visits(self, far: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in best-bin-first order, for a query with these distances to all nodes."""
        far, queue, seen = far.tolist(), [(0.0, 0)], []
        while queue and len(seen) < most:
            node = heapq.heappop(queue)[1]
            first, children, leaf = self.nodes[node]
            if not children:
                seen.append(leaf)
            for child in range(first, first + children):
                heapq.heappush(queue, (far[child], child))
        return seen


def _centres(points: np.ndarray, count: int, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    """Plain k-means; a centre that loses all its points is dropped."""
    centres = points[rng.choice(len(points), count, replace=False)]
    for _ in range(steps):
        near = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        used, near, size = np.unique(near, return_inverse=True, return_counts=True)
        sums = np.zeros((len(used), points.shape[1]))
        np.add.at(sums, near, points)
        centres = sums / size[:, None]
    return centres


def fit_tree(sample: np.ndarray, leaf_points: int, branches: int = BRANCHES) -> Tree:
    """Split the sample by k-means until a node has at most ``leaf_points`` points or only equal ones."""
    rng = np.random.default_rng(5)
    centres, first, children = [sample.mean(axis=0)], [0], [0]
    waiting = [(0, sample)]
    while waiting:
        node, points = waiting.pop()
        if len(points) <= leaf_points:
            continue
        own = _centres(points, min(branches, -(-len(points) // leaf_points)), rng)
        near = np.argmin((own**2).sum(axis=1) - 2 * points @ own.T, axis=1)
        if len(own) < 2 or np.bincount(near).max() == len(points):
            continue
        first[node], children[node] = len(centres), len(own)
        for k, centre in enumerate(own):
            waiting.append((len(centres), points[near == k]))
            centres.append(centre)
            first.append(0)
            children.append(0)
    children = np.array(children)
    leaf = np.where(children == 0, np.cumsum(children == 0) - 1, -1)
    return Tree(np.array(centres), np.array(first), children, leaf)


def _lengthened(points: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(0.0, longest**2 - (points**2).sum(axis=1)))
    return np.column_stack((points, rest))


def _asked(points: np.ndarray) -> np.ndarray:
    return np.column_stack((points, np.zeros(len(points))))


def exact_scores(query: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Inner products added up component by component, so equal vectors always get equal scores."""
    return np.add.accumulate(points * query, axis=1)[:, -1]


def _best(query: np.ndarray, points: np.ndarray, rough: np.ndarray, ids: list, most: int) -> tuple[list[int], list[float]]:
    """The ``most`` best row ids among distinct vectors, from scores that may be off by rounding.

    Points with a score of minus infinity are left out.
    """
    least = np.partition(rough, -most)[-most] if len(rough) > most else -np.inf
    slack = 1e-12 * np.abs(query).sum() * np.abs(points).max()
    at = np.flatnonzero((rough >= least - slack) & (rough > -np.inf))
    scores = exact_scores(query, points[at])
    ranked = sorted((-s, i) for s, k in zip(scores.tolist(), at) for i in ids[k])[:most]
    return [i for _, i in ranked], [-s for s, _ in ranked]


def _record(rows: list[tuple], names: dict[str, pa.DataType]) -> dict:
    return {name: pa.array([r[k] for r in rows], kind) for k, (name, kind) in enumerate(names.items())}


_SCORES = 1 << 22  # scores held at once
_FOUND = {"query": pa.int64(), "ids": pa.list_(pa.int64()), "scores": pa.list_(pa.float64())}


def _search_block(points: pa.Table, queries: pa.Table, most: int) -> pa.Table:
    """Compare the queries with the leaves of the block that they visit."""
    rows = []
    if points.num_rows and queries.num_rows:
        leaves, leaf = np.unique(points.column("leaf").to_numpy(), return_inverse=True)
        stored, ids = matrix(points.column("embedding")), points.column("ids").to_pylist()
        asked, names, visited = matrix(queries.column("embedding")), queries.column("query").to_pylist(), queries.column("leaves")
        step = max(1, _SCORES // len(stored))
        for a in range(0, len(asked), step):
            some = asked[a : a + step]
            open_leaves = np.stack([np.isin(leaves, x) for x in visited.slice(a, step).to_pylist()])
            rough = np.where(open_leaves[:, leaf], some @ stored.T, -np.inf)
            rows += [(names[a + k], *_best(query, stored, rough[k], ids, most)) for k, query in enumerate(some)]
    return pa.table(_record(rows, _FOUND))


def _merged(found: DataFrame, most: int) -> DataFrame:
    """The best of all blocks' answers to each query: ``hits`` has ``loss`` (the score with its sign turned) and ``vec_id``.

    A block answers a query with one row, so a query brings together no more than ``most`` hits for each block.
    """
    own = F.transform(F.arrays_zip("scores", "ids"), lambda x: F.struct((-x["scores"]).alias("loss"), x["ids"].alias("vec_id")))
    every = F.array_sort(F.flatten(F.collect_list(own)))
    return found.groupBy("query").agg(F.slice(every, 1, most).alias("hits"))


def _scan(batches, probes: np.ndarray, names: list[int], most: int):
    """Exact answers to a few queries from a stream of all points; ids stand for distinct vectors."""
    best = [([], []) for _ in names]
    for batch in batches:
        if not batch.num_rows:
            continue
        points, ids = matrix(batch.column("embedding")), batch.column("point").to_pylist()
        rough = probes @ points.T
        for k, query in enumerate(probes):
            new = _best(query, points, rough[k], [[i] for i in ids], most)
            both = sorted(zip([-s for s in best[k][1] + new[1]], best[k][0] + new[0]))[:most]
            best[k] = [i for _, i in both], [-s for s, _ in both]
    yield pa.record_batch(_record([(n, *b) for n, b in zip(names, best) if b[0]], _FOUND))


def enough_visits(points: DataFrame, asked: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """How many leaves a query has to visit to find the share ``recall`` of its true ``k`` neighbours.

    ``PROBES`` of the queries are compared with all points. Their visits are widened until the leaves hold
    that share of all their neighbours.
    """
    probes = asked.orderBy(F.xxhash64(F.lit(3), "query")).limit(PROBES).select("query", "embedding").toArrow()
    names, vectors = probes.column("query").to_pylist(), matrix(probes.column("embedding"))
    true = _merged(points.select("point", "embedding").mapInArrow(lambda b: _scan(b, vectors, names, k), FOUND), k)
    true = true.select("query", F.inline("hits")).join(points.select(F.col("point").alias("vec_id"), "leaf"), "vec_id").select("query", "leaf").toPandas()
    far, leaves = tree.distances(_asked(vectors)), int(tree.leaf.max()) + 1
    needed = np.zeros(leaves + 1, np.int64)
    for row, (query, wanted) in enumerate(zip(names, (true.leaf[true["query"] == q] for q in names))):
        place = np.empty(leaves, np.int64)
        order = tree.visits(far[row], leaves)
        place[order] = np.arange(1, leaves + 1)
        np.add.at(needed, place[wanted.to_numpy()], 1)
    visits = 1
    while visits < leaves and needed[: visits + 1].sum() < recall * needed.sum():
        visits += 1
    return visits


def _place(batches, tree: Tree, longest: float):
    for batch in batches:
        leaf = tree.leaves_of(_lengthened(matrix(batch.column("embedding")), longest)) if batch.num_rows else []
        yield pa.record_batch({n: batch.column(n) for n in batch.schema.names} | {"leaf": pa.array(leaf, pa.int32())})


def _route(batches, tree: Tree, visits: int, blocks_of: list[tuple[int, int]]):
    """For each query and each block that holds some of its leaves: those leaves."""
    for batch in batches:
        vectors = matrix(batch.column("embedding"))
        far = tree.distances(_asked(vectors)) if batch.num_rows else []
        at, blocks, leaves = [], [], []
        for row in range(batch.num_rows):
            here: dict[int, list[int]] = {}
            for leaf in tree.visits(far[row], visits):
                for block in range(*blocks_of[leaf]):
                    here.setdefault(block, []).append(leaf)
            at += [row] * len(here)
            blocks += here.keys()
            leaves += here.values()
        rows = batch.select(["query", "embedding"]).take(pa.array(at, pa.int64()))
        yield pa.record_batch(
            {
                "query": rows.column("query"),
                "embedding": rows.column("embedding"),
                "block": pa.array(blocks, pa.int32()),
                "leaves": pa.array(leaves, pa.list_(pa.int32())),
            }
        )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, itself left out.

    Both tables have ``vec_id`` (whole numbers) and ``embedding``; other columns are ignored, and a repeated row counts
    once. Vectors that are null, zero or hold a null or non-finite component take no part, nor do those
    of another length than most. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first
    and equal scores by id. A query has fewer rows only where fewer were found. Empty tables give an empty result.

    The tree is fitted on at most ``SAMPLE_ROWS`` vectors and all vectors are indexed. ``recall`` is the share
    of true neighbours that sample queries must find; 1 visits every leaf that holds one of theirs.
    """
    ship_package(vectors.sparkSession)
    zero = F.forall("embedding", lambda x: x == 0)
    stored = usable(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), "embedding").where(~zero)
    points = distinct_vectors(stored, ["embedding"], "vec_id", k + 1).withColumn("point", F.col("ids")[0])
    points = kept(points, "points")
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    about = points.agg(F.count("*"), F.sqrt(F.max(square)), F.max(F.size("embedding"))).first()
    rows, longest, length = about[0], about[1] or 0.0, about[2] or 0
    asked = queries.select(F.col("vec_id").cast("long").alias("query_id"), "embedding")
    asked = usable(asked, "embedding", length).where(~zero).distinct()
    classes = kept(asked.groupBy("embedding").agg(F.min("query_id").alias("query")), "queries")

    if not classes.limit(1).count() or not rows:
        none = asked.where("false")
        return none.select("query_id", F.lit(1).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0.0).alias("score"))

    sample = points.orderBy(F.xxhash64(F.lit(1), "point")).limit(SAMPLE_ROWS).select("embedding").toArrow()
    sample = _lengthened(matrix(sample.column("embedding")), longest)
    tree = fit_tree(sample, max(SAMPLE_LEAF, LEAF_ROWS * len(sample) // rows))
    placed = points.mapInArrow(lambda batches: _place(batches, tree, longest), PLACED)
    placed = kept(placed, "leaves")
    visits = enough_visits(placed, classes, tree, k, recall)

    # leaves are laid end to end and cut into blocks of one size, so a large leaf fills several
    size, per_block = dict(placed.groupBy("leaf").count().toLocalIterator()), block_rows(points, rows)
    sizes = np.array([size.get(leaf, 0) for leaf in range(int(tree.leaf.max()) + 1)])
    begin = np.cumsum(sizes) - sizes
    blocks_of = [(int(a // per_block), int((a + n - 1) // per_block) + 1) for a, n in zip(begin, sizes)]
    routed = kept(classes.mapInArrow(lambda batches: _route(batches, tree, visits, blocks_of), ROUTED), "routes")
    slices = routed.groupBy("block").agg(F.ceil(F.count("*") / QUERY_SLICE).cast("int").alias("slices"))
    places = placed.sparkSession.createDataFrame(
        [(leaf, int(a), int(n)) for leaf, (a, n) in enumerate(zip(begin, sizes))], "leaf int, begin long, rows long"
    )
    spread = F.col("begin") + F.pmod(F.xxhash64(F.lit(2), "point"), F.col("rows"))
    placed = placed.join(F.broadcast(places), "leaf").withColumn("block", F.floor(spread / per_block).cast("int"))
    placed = placed.join(slices, "block").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    routed = routed.join(slices, "block").withColumn("slice", F.pmod(F.xxhash64(F.lit(4), "query"), F.col("slices")).cast("int"))
    found = (
        placed.select("block", "slice", "leaf", "ids", "embedding")
        .groupBy("block", "slice")
        .cogroup(routed.select("block", "slice", "query", "embedding", "leaves").groupBy("block", "slice"))
        .applyInArrow(lambda stored, asked: _search_block(stored, asked, k + 1), FOUND)
    )
    answers = kept(_merged(found, k + 1).join(classes, "query").select("embedding", "hits"), "answers")
    others = F.slice(F.filter("hits", lambda hit: hit["vec_id"] != F.col("query_id")), 1, k)
    return asked.join(answers, "embedding").select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.loss")).alias("score")
    )


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 nearest other rows of every twentieth of all ``embeddings``."""
    rows = read_parquet(spark, table_path(folder, "embeddings"))
    return nearest(rows, rows.where("vec_id % 20 = 0"))
