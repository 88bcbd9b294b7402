"""Find what different parts of a corpus share, without a row for every fingerprint.

Documents are dealt into blocks by a hash of their id. Each block reports each of its
keys once, however many of its documents hold it, so a passage that a third of all
documents share arrives at most once or twice from each block. The reports travel as
packed arrays to buckets of the key space, and each block gets back only the keys that
it shares with another owner, with the smallest owner of each.

Every step is a deterministic function of its block or bucket, so Spark can run any of
them again after a lost executor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT = "bucket int, block int, keys binary, owners binary"
ANSWER = "block int, keys binary, owners binary"
_REPORT = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary())])
_ANSWER = pa.schema([("block", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary())])


def bucket_count(df: DataFrame) -> int:
    """As many buckets as the session has shuffle partitions."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def in_blocks(docs: DataFrame, key: str, buckets: int) -> DataFrame:
    """Add ``block``, by a hash of the key: two blocks for each bucket."""
    return docs.withColumn("block", F.pmod(F.xxhash64(F.lit(11), F.col(key)), F.lit(2 * buckets)).cast("int"))


def extremes(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key with its smallest owner, and again with its largest if that differs."""
    if not len(keys):
        return keys, owners
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    last = np.append(new[1:], len(keys)) - 1
    more = owners[last] != owners[new]
    return np.concatenate((keys[new], keys[last[more]])), np.concatenate((owners[new], owners[last[more]]))


def report(block: int, keys: np.ndarray, owners: np.ndarray, buckets: int) -> pa.Table:
    """Rows for the buckets from all keys of a block."""
    keys, owners = extremes(keys, owners)
    home = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(home, kind="stable")
    keys, owners, home = keys[order], owners[order], home[order]
    cuts = np.flatnonzero(np.diff(home, prepend=-1)) if len(home) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(home))
    return pa.table(
        {
            "bucket": pa.array(home[cuts], pa.int32()),
            "block": pa.array(np.full(len(cuts), block, np.int32)),
            "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            "owners": pa.array([owners[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        },
        schema=_REPORT,
    )


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their owners from packed rows."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64)
    owners = np.frombuffer(b"".join(table.column("owners").to_pylist()), np.int64)
    order = np.argsort(keys)
    return keys[order], owners[order]


def _settle(table: pa.Table, count: bool = False) -> pa.Table:
    blocks = table.column("block").to_numpy()
    parts = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
    keys = np.concatenate(parts)
    owners = np.frombuffer(b"".join(table.column("owners").to_pylist()), np.int64)
    home = np.repeat(blocks, [len(x) for x in parts])
    order = np.argsort(keys, kind="stable")
    keys, owners, home = keys[order], owners[order], home[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    low, high = np.minimum.reduceat(owners, new), np.maximum.reduceat(owners, new)
    size = np.diff(np.append(new, len(keys)))
    shared = np.repeat(low != high, size)
    keys, owners, home = keys[shared], np.repeat(size if count else low, size)[shared], home[shared]
    order = np.argsort(home, kind="stable")
    keys, owners, home = keys[order], owners[order], home[order]
    cuts = np.flatnonzero(np.diff(home, prepend=-1)) if len(home) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(home))
    return pa.table(
        {
            "block": pa.array(home[cuts].astype(np.int32), pa.int32()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            "owners": pa.array([owners[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        },
        schema=_ANSWER,
    )


def shared_keys(reports: DataFrame, count: bool = False) -> DataFrame:
    """For each block, its keys that have two owners or more anywhere, with the smallest owner.

    With ``count`` the number of reports comes in place of the owner.
    """
    return reports.groupBy("bucket").applyInArrow(lambda table: _settle(table, count), ANSWER)


def with_answers(blocks: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on each block's documents together with the answers that it got."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(work, schema)
