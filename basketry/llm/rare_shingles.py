"""Candidate pairs that lose no link: documents that share a rare part of their shingle sets.

All shingles get one order, the rarest first. Two sets as similar as asked must share one of
the first shingles of each, and the places where the first shared one stands bound what the
sets can still have in common. Only documents of different components are paired. Shingles
that one component holds alone cannot link it with another; they only push others back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm import exchange
from basketry.llm.components import kept

_COUNTS = "bucket int, block int, keys binary, low binary, high binary, held binary"
_SHARED = "block int, keys binary, held binary"
_PLACES = "shingle long, doc_id long, component long, size long, rest long"

#: Yields the first row, the last, and row and hash of each different shingle, sorted.
Sets = Callable[[pa.ChunkedArray], Iterator[tuple[int, int, np.ndarray, np.ndarray]]]


def _totals(keys: np.ndarray, low: np.ndarray, high: np.ndarray, held: np.ndarray):
    """Each key once, with its smallest and largest component and the number of documents that hold it."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return (
        keys[new],
        np.minimum.reduceat(low[order], new),
        np.maximum.reduceat(high[order], new),
        np.add.reduceat(held[order], new),
    )


def _count(table: pa.Table, sets: Sets, buckets: int) -> pa.Table:
    """The shingles of a block of documents, packed for the buckets that add them up."""
    component, found = table.column("component").to_numpy(), []
    for a, _, owners, values in sets(table.column("text")):
        if len(values):
            home = component[a + owners]
            found.append(_totals(values, home, home, np.ones(len(values), np.int64)))
    out = {name: [] for name in ("bucket", "block", "keys", "low", "high", "held")}
    if found:
        columns = _totals(*(np.concatenate(parts) for parts in zip(*found)))
        home = (columns[0] % np.uint64(buckets)).astype(np.int64)
        for bucket in np.unique(home):
            out["bucket"].append(int(bucket))
            out["block"].append(table.column("block")[0].as_py())
            for name, values in zip(("keys", "low", "high", "held"), columns):
                out[name].append(values[home == bucket].tobytes())
    types = {"bucket": pa.int32(), "block": pa.int32()}
    return pa.table({name: pa.array(values, types.get(name, pa.binary())) for name, values in out.items()})


def _share(table: pa.Table) -> pa.Table:
    """For each block, those of its shingles that two components hold, and how many documents hold them."""
    parts = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
    low, high, held = (np.frombuffer(b"".join(table.column(name).to_pylist()), np.int64) for name in ("low", "high", "held"))
    keys, low, high, held = _totals(np.concatenate(parts), low, high, held)
    keys, held = keys[low != high], held[low != high]
    own = [np.isin(keys, part) for part in parts]
    return pa.table(
        {
            "block": table.column("block"),
            "keys": pa.array([keys[x].tobytes() for x in own], pa.binary()),
            "held": pa.array([held[x].tobytes() for x in own], pa.binary()),
        }
    )


def _places(table: pa.Table, answers: pa.Table, sets: Sets, similarity: int) -> pa.Table:
    """The shared shingles at the head of each document's set; ``rest`` counts the set from that place on."""
    found = [np.zeros((0, 5), np.int64)]
    if table.num_rows and answers.num_rows:
        known, held = exchange.unpack(answers.select(["keys", "held"]).rename_columns(["keys", "owners"]))
        ids, component = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
        for a, b, owners, values in sets(table.column("text")) if len(known) else ():
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            common = np.where(known[at] == values, held[at], 0)
            order = np.lexsort((values, common, owners))
            owners, values, common = owners[order], values[order], common[order]
            size = np.bincount(owners, minlength=b - a)
            rest = np.cumsum(size)[owners] - np.arange(len(owners))
            head = (common > 0) & (100 * rest >= similarity * size[owners])
            rows = a + owners
            found.append(np.stack((values.view(np.int64), ids[rows], component[rows], size[owners], rest), axis=1)[head])
    rows = np.concatenate(found)
    return pa.table({name: pa.array(rows[:, k]) for k, name in enumerate(("shingle", "doc_id", "component", "size", "rest"))})


def places(docs: DataFrame, sets: Sets, similarity: int, groups: int, buckets: int) -> DataFrame:
    """Where each document of ``docs`` (``doc_id``, ``text``, ``component``) can meet one of another component."""
    blocks = exchange.in_blocks(docs.select("doc_id", "text", "component"), "doc_id", groups)
    counts = blocks.groupBy("block").applyInArrow(lambda table: _count(table, sets, buckets), _COUNTS)
    shared = counts.groupBy("bucket").applyInArrow(_share, _SHARED)
    return kept(exchange.with_answers(blocks, shared, lambda table, known: _places(table, known, sets, similarity), _PLACES), "places")


def candidates(held: DataFrame, similarity: int, one_in: int = 1) -> DataFrame:
    """Pairs of ``doc_id`` and ``hub`` in different components that can be similar enough.

    ``held`` comes from ``places``. Most holders of a common shingle are in one component. Its members are not
    paired with each other: one side of each pair is always outside the component that holds the shingle most
    often. With ``one_in`` only that part of the outer side is taken, which is enough to join components with
    many links between them.
    """
    most = held.groupBy("shingle", "component").count().groupBy("shingle")
    most = most.agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("met")).where("met > 1")
    outer = held.join(most, "shingle").where("component != main")
    outer = outer.where(F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(one_in)) == 0)
    a, b = outer.alias("a"), held.alias("b")
    fits = F.least("a.rest", "b.rest") * (100 + similarity) >= (F.col("a.size") + F.col("b.size")) * similarity
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & fits)
    return pairs.select(
        F.greatest("a.doc_id", "b.doc_id").alias("doc_id"), F.least("a.doc_id", "b.doc_id").alias("hub")
    ).distinct()
