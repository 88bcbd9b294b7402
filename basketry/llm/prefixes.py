"""A tree of all conversation beginnings, to see what conversations share and what caching it would save.

Different conversations are sorted by their turns and cut into shards, so all conversations with one beginning stand
together, in as many shards as they need. Each shard packs its beginnings into a double array: turns have
dense numbers, and the child of node ``s`` for turn ``c`` is ``BASE[s] + c`` if ``CHECK`` names ``s`` there. Walking all
conversations through it gives the figures of every node. Only nodes on the border between two shards belong
to several of them. These upper nodes are few, and their figures are added up over the shards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.joins import broadcast_if_small
from basketry.llm.components import kept
from basketry.session import ship_package

KEY = 16  # bytes that stand for a turn
LEAST_SHARD, LARGEST_SHARD = 1 << 12, 1 << 19  # turns
UPPER_ROWS = 1 << 17  # nodes that may be sent to all tasks
TRIES = 8  # holes that a node with several children looks at
_NAMES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = ", ".join(f"{name} long" for name in _NAMES) + ", ends_sha256 string, node string, parent string"


class DoubleArray:
    """``base`` and ``check`` of every slot; slot 0 is the root, and ``check`` is -1 where a slot is free."""

    def __init__(self, room: int):
        self.base, self.check, self.end = np.zeros(room, np.int64), np.full(room, -1), 1
        self.check[0] = 0

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node for a turn, or -1 where there is none."""
        to = self.base[nodes] + turns
        inside = (to > 0) & (to < self.end)
        to = np.where(inside, to, 0)
        return np.where(inside & (self.check[to] == nodes), to, -1)

    def holes(self) -> np.ndarray:
        return np.flatnonzero(self.check[: self.end] < 0)

    def free(self, slots: np.ndarray) -> bool:
        return bool((self.check[slots[slots < self.end]] < 0).all())

    def put(self, parents: np.ndarray, turns: np.ndarray, slots: np.ndarray) -> None:
        """Give each parent a child in a free slot."""
        self.end = max(self.end, int(slots.max()) + 1)
        if self.end > len(self.check):
            more = max(self.end, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))
        self.base[parents] = slots - turns
        self.check[slots] = parents


def shared_turns(codes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many turns each sorted sequence has in common with the one before it."""
    out, open_rows, depth = np.zeros(len(size), np.int64), np.arange(1, len(size)), 0
    while len(open_rows):
        open_rows = open_rows[(size[open_rows] > depth) & (size[open_rows - 1] > depth)]
        open_rows = open_rows[codes[first[open_rows] + depth] == codes[first[open_rows - 1] + depth]]
        depth += 1
        out[open_rows] = depth
    return out


def pack(codes: np.ndarray, first: np.ndarray, size: np.ndarray, common: np.ndarray) -> DoubleArray:
    """Build the double array of sorted sequences, level by level.

    A node with several children looks for a base that puts all of them on free slots, in the first few
    holes and then behind all others. An only child fits any slot, so these fill the holes.
    """
    trie = DoubleArray(int((size - common).sum()) + 1)
    rows, state, depth = np.flatnonzero(size > 0), np.zeros(len(size), np.int64), 0
    while len(rows):
        new = rows[common[rows] <= depth]
        parents, turns, holes = state[new], codes[first[new] + depth], trie.holes()
        start = np.flatnonzero(np.diff(parents, prepend=-1))
        count, front = np.diff(np.append(start, len(parents))), 0
        for a, n in zip(start[count > 1], count[count > 1]):
            shape = turns[a : a + n] - turns[a : a + n].min()
            while front < len(holes) and not trie.free(holes[front : front + 1]):
                front += 1
            slot = next((h for h in holes[front : front + TRIES] if trie.free(h + shape)), trie.end)
            trie.put(parents[a : a + n], turns[a : a + n], slot + shape)
        alone, holes = start[count == 1], trie.holes()[: np.count_nonzero(count == 1)]
        if len(alone):
            slots = np.append(holes, np.arange(trie.end, trie.end + len(alone) - len(holes)))
            trie.put(parents[alone], turns[alone], slots)
        state[rows] = trie.step(state[rows], codes[first[rows] + depth])
        depth += 1
        rows = rows[size[rows] > depth]
    return trie


def _upper_keys(path: bytes, depth: int) -> list[str]:
    """Names of the first nodes on a path, from the root to ``depth``; equal in every shard."""
    name = hashlib.md5()
    out = [name.hexdigest()]
    for at in range(0, KEY * depth, KEY):
        name.update(path[at : at + KEY])
        out.append(name.hexdigest())
    return out


def _in_common(one: bytes | None, two: bytes | None) -> int:
    """Turns that two paths share at their start; -1 where a path is missing."""
    if one is None or two is None:
        return -1
    a, b = (np.frombuffer(x, f"S{KEY}") for x in (one, two))
    n = min(len(a), len(b))
    return int(np.append(a[:n] != b[:n], True).argmax())


def _numbered(keys: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Dense numbers for turns, by the first level and row that they appear in, so most siblings are neighbours."""
    row = np.repeat(np.arange(len(size)), size)
    order = np.lexsort((row, np.arange(len(keys)) - first[row]))
    _, seen, same = np.unique(keys[order], return_index=True, return_inverse=True)
    number = np.empty(len(seen), np.int64)
    number[np.argsort(seen)] = np.arange(len(seen))
    codes = np.empty(len(keys), np.int64)
    codes[order] = number[same]
    return codes


def _nodes(table: pa.Table, neighbours: pa.Table) -> pa.Table:
    """Figures of all nodes of a shard. Upper nodes have a name, and their figures are this shard's part alone."""
    table = table.take(pc.sort_indices(table.column("path")))
    paths, copies, ids = table.column("path").to_pylist(), table.column("n").to_numpy(), table.column("conv_id").to_numpy()
    lengths = table.column("chars").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    size = np.array([len(x) // KEY for x in paths], np.int64)
    first = np.cumsum(size) - size
    codes = _numbered(np.frombuffer(b"".join(paths), f"S{KEY}"), first, size)
    trie = pack(codes, first, size, shared_turns(codes, first, size))

    # walk all sequences through the array, one level at a time
    n = trie.end
    members, chars, depth = (np.zeros(n, np.int64) for _ in range(3))
    smallest, ends = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
    old, names = np.zeros(n, bool), np.full(n, None)  # nodes that an earlier shard has too; names of upper nodes
    before, after = (neighbours.column(name)[0].as_py() for name in ("before", "after"))
    known, ahead = _in_common(before, paths[0]), _in_common(paths[-1], after)
    borders = [(0, known, _upper_keys(paths[0], known)), (len(size) - 1, ahead, _upper_keys(paths[-1], ahead))]
    state, rows, levels = np.zeros(len(size), np.int64), np.arange(len(size)), []
    while len(rows):
        at, d = state[rows], len(levels)
        levels.append(np.unique(at))
        depth[at] = d
        np.add.at(members, at, copies[rows])
        np.minimum.at(smallest, at, ids[rows])
        if d:
            chars[at] = lengths[first[rows] + d - 1]
        for end, reach, keys in borders:
            if d <= reach:
                names[state[end]] = keys[d]
        if d <= known:
            old[state[0]] = True
        over = size[rows] == d
        ends[at[over]] = rows[over]
        rows = rows[~over]
        state[rows] = trie.step(state[rows], codes[first[rows] + d])

    # from the deepest level up: add what hangs below each node
    used = np.concatenate(levels)
    leaves, children = np.ones(n, np.int64), np.zeros(n, np.int64)
    leaves[trie.check[used[1:]]] = 0
    if ahead == size[-1]:  # the next shard goes on where the last sequence ends
        leaves[state[-1]] = 0
    saved = members * chars - np.where(old, 0, chars)
    for nodes in reversed(levels[1:]):
        up = trie.check[nodes]
        np.add.at(children, up, ~old[nodes])
        np.add.at(leaves, up, leaves[nodes])
        np.add.at(saved, up, saved[nodes])

    up = trie.check[used]
    figures = (smallest, depth, smallest[trie.check], members, children, leaves, saved)
    out = {name: pa.array(values[used]) for name, values in zip(_NAMES, figures)}
    out["ends_sha256"] = table.column("ends_sha256").combine_chunks().take(pa.array(ends[used], mask=ends[used] < 0))
    out["node"], out["parent"] = pa.array(names[used], pa.string()), pa.array(np.where(used > 0, names[up], None), pa.string())
    return pa.table(out)


def _digests(batches):
    """SHA-256 of the ids of each path; rows come sorted by path and id."""
    path, sha = None, None
    for batch in batches:
        done = []
        for key, conv in zip(batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()):
            if key == path:
                sha.update(b",%d" % conv)
            else:
                if sha:
                    done.append((path, sha.hexdigest()))
                path, sha = key, hashlib.sha256(b"%d" % conv)
        yield _digest_rows(done)
    yield _digest_rows([(path, sha.hexdigest())] if sha else [])


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.record_batch({name: pa.array([r[k] for r in rows], pa.string()) for k, name in enumerate(("name", "ends_sha256"))})


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation as one row: ``path`` has 16 bytes for each turn, ``chars`` the length of each text."""
    role, words = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    key = F.md5(F.concat(F.length(role), F.lit(":"), role, words).cast("binary"))
    turn = F.struct("turn", role.alias("role"), key.alias("key"), F.length(words).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("said"))
    rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(said.alias("said"))
    return whole.select("conv_id", F.unhex(F.array_join("said.key", "")).alias("path"), F.col("said.chars").alias("chars"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All beginnings of conversations, one row for each different sequence of first turns.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
    number (null first), then by role and by a hash of the text; repeated rows are all kept, and a null role or text is
    empty. Rows without ``conv_id`` are left out. ``conversations`` may name more conversations by ``conv_id``, which have
    no turns. A conversation belongs to the root and to the node of each of its beginnings.

    Returns for each node ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children below it, or itself), ``saved_tokens`` (characters that need
    not be read again if every beginning in its subtree is kept after its first use) and ``ends_sha256`` (digest of
    the ids of the conversations that end here, in order, between commas). Empty tables give an empty result.
    """
    spark = turns.sparkSession
    ship_package(spark)
    members = conversation_paths(turns, turns.select("conv_id").limit(0) if conversations is None else conversations)
    members = kept(members.withColumn("name", F.md5("path")), "paths")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = members.select("name", "conv_id").repartition(partitions, "name").sortWithinPartitions("name", "conv_id")
    ends = ends.mapInArrow(_digests, "name string, ends_sha256 string")
    paths = members.groupBy("name", "path").agg(F.first("chars").alias("chars"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    paths = kept(paths.join(ends, "name").drop("name"), "sequences")

    length = paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    per_shard = min(LARGEST_SHARD, max(LEAST_SHARD, -(-length // (2 * partitions))))
    shards = paths.repartitionByRange(max(1, -(-length // per_shard)), "path").withColumn("shard", F.spark_partition_id())
    shards = kept(shards, "shards")
    row = Window.orderBy("shard")  # one row for each shard
    borders = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    borders = borders.select("shard", F.lag("high").over(row).alias("before"), F.lead("low").over(row).alias("after"))
    nodes = kept(shards.groupBy("shard").cogroup(borders.groupBy("shard")).applyInArrow(_nodes, NODES), "nodes")

    total = [F.sum(name).alias(name) for name in _NAMES[3:]]
    upper = nodes.where("node IS NOT NULL").groupBy("node", "depth", "parent").agg(F.min("conv_id").alias("conv_id"), *total, F.max("ends_sha256").alias("ends_sha256"))
    upper = kept(upper, "upper")
    below = nodes.where("node IS NULL AND parent IS NOT NULL").unionByName(upper, allowMissingColumns=True).drop("parent_conv_id")
    parents = broadcast_if_small(upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), UPPER_ROWS)
    columns = [*_NAMES, F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")]
    inner = nodes.where("node IS NULL AND parent IS NULL")
    inner = inner.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
    return inner.select(*columns).unionByName(below.join(parents, "parent", "left").select(*columns))
