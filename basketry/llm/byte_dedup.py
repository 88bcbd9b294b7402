"""Remove every byte that lies in a long string which occurs again, anywhere in the corpus.

Equal strings must meet to be compared. Each string of the wanted length contains one
smallest short gram, its anchor, and equal strings have it at the same place. First the
anchors alone are counted. Where an anchor is repeated, the stretch of text whose strings
share it is sent to the anchor's bucket, once for equal stretches of a block. There a
suffix array brings equal strings next to each other, and each block gets back which
strings of its stretches are repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm import exchange, suffixes, text
from basketry.session import ship_package
from basketry.sources.tables import read_parquet, table_path

STRING_BYTES = 200
ANCHOR_BYTES = 64
SORT_BYTES = 1 << 20
BREAK = 0xFF  # never part of UTF-8

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
STRETCHES = "bucket int, block int, anchors binary, names binary, sizes binary, copies binary, data binary"
MARKS = "block int, names binary, marks binary"


def _block(table: pa.Table) -> int:
    return table.column("block")[0].as_py() if table.num_rows else -1


def _slices(table: pa.Table, length: int, anchor: int):
    """For each slice of a block: first and last text, bytes, text starts, running sums, and the
    stretches: first and last string start, and the key of the anchor they share."""
    data, starts = text.utf8(table.column("text"))
    for a, b in text.slices(starts):
        part, cuts = data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]
        sums = text.byte_sums(part)
        at = np.arange(max(0, len(part) - anchor + 1))
        grams = text.stretch_hash(sums, at, at + anchor)
        smallest = text.window_minima(grams, length - anchor + 1)
        owner = np.repeat(np.arange(b - a), np.diff(cuts))
        start = np.flatnonzero(owner[: len(smallest)] == owner[length - 1 :]) if len(smallest) else np.zeros(0, np.int64)
        chosen = smallest[start]
        new = np.ones(len(start), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (np.diff(start) != 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start)) - 1 if len(first) else first
        yield a, b, part, cuts, sums, start[first], start[last], grams[chosen[first]]


def _count_anchors(table: pa.Table, length: int, anchor: int, buckets: int) -> pa.Table:
    keys = np.concatenate([np.zeros(0, np.uint64), *(s[-1] for s in _slices(table, length, anchor))])
    keys, times = np.unique(keys, return_counts=True)
    block = _block(table)
    twice = keys[times > 1]
    owners = np.concatenate((np.full(len(keys), 2 * block), np.full(len(twice), 2 * block + 1)))
    return exchange.report(block, np.concatenate((keys, twice)), owners, buckets)


def _known(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


def _send_stretches(table: pa.Table, answers: pa.Table, length: int, anchor: int, buckets: int) -> pa.Table:
    """Every different stretch of the block around a repeated anchor, once, with one or two copies."""
    seen: dict[int, list] = {}
    if table.num_rows and answers.num_rows:
        repeated, _ = exchange.unpack(answers)
        for _, _, part, _, sums, first, last, keys in _slices(table, length, anchor):
            hit = _known(keys, repeated)[0]
            first, last, keys = first[hit], last[hit] + length, keys[hit]
            names = text.stretch_hash(sums, first, last) + keys
            for name, key, a, b in zip(names.tolist(), keys.tolist(), first.tolist(), last.tolist()):
                if name in seen:
                    seen[name][2] = 2
                else:
                    seen[name] = [key, part[a:b].tobytes(), 1]
    rows: dict[int, list] = {}
    for name, (key, data, copies) in seen.items():
        rows.setdefault(key % buckets, []).append((key, name, len(data), copies, data))
    out = {k: [] for k in ("bucket", "anchors", "names", "sizes", "copies", "data")}
    for bucket, found in rows.items():
        keys, names, sizes, copies, data = zip(*found)
        out["bucket"].append(bucket)
        out["anchors"].append(np.array(keys, np.uint64).tobytes())
        out["names"].append(np.array(names, np.uint64).tobytes())
        out["sizes"].append(np.array(sizes, np.int32).tobytes())
        out["copies"].append(np.array(copies, np.uint8).tobytes())
        out["data"].append(b"".join(data))
    columns = {"bucket": pa.array(out["bucket"], pa.int32()), "block": pa.array([_block(table)] * len(rows), pa.int32())}
    return pa.table(columns | {k: pa.array(out[k], pa.binary()) for k in ("anchors", "names", "sizes", "copies", "data")})


def repeated_starts(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch, whether the string at each start occurs elsewhere in the stretches."""
    gap = bytes([BREAK])
    data = np.frombuffer(gap.join(stretches) + gap, np.uint8)
    ends = np.cumsum([len(s) + 1 for s in stretches])
    reach = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))
    order = suffixes.suffix_array(data, length, reach)
    order = order[reach[order] > length]  # the others end before a whole string
    long = suffixes.common_prefixes(data, order, length) >= length
    again = np.zeros(len(data), bool)
    again[order[long]] = True
    again[order[np.flatnonzero(long) - 1]] = True
    return [again[end - len(s) - 1 : end - length] for end, s in zip(ends, stretches)]


def _compare(table: pa.Table, length: int) -> pa.Table:
    """Sort the stretches of a bucket, anchor by anchor, and tell each block which strings are repeated."""
    blocks = table.column("block").to_pylist()
    homes: dict[int, list[int]] = {}
    copies: dict[int, int] = {}
    groups: dict[int, dict[int, bytes]] = {}
    for k in range(table.num_rows):
        row = {c: table.column(c)[k].as_buffer() for c in ("anchors", "names", "sizes", "copies", "data")}
        ends = np.cumsum(np.frombuffer(row["sizes"], np.int32), dtype=np.int64).tolist()
        data, begin = row["data"].to_pybytes(), 0
        for key, name, times, end in zip(
            np.frombuffer(row["anchors"], np.uint64).tolist(),
            np.frombuffer(row["names"], np.uint64).tolist(),
            np.frombuffer(row["copies"], np.uint8).tolist(),
            ends,
        ):
            copies[name] = copies.get(name, 0) + times
            homes.setdefault(name, []).append(blocks[k])
            group = groups.setdefault(key, {})
            if name not in group:
                group[name] = data[begin:end]
            begin = end
    marks: dict[int, np.ndarray] = {}
    batch: list[tuple[int, bytes]] = []

    def sort_batch() -> None:
        for (name, _), again in zip(batch, repeated_starts([s for _, s in batch], length) if batch else []):
            marks[name] = again
        batch.clear()

    size = 0
    for group in groups.values():
        if len(group) > 1:  # one stretch alone can only repeat as a whole
            batch.extend(group.items())
            size += sum(map(len, group.values()))
            if size >= SORT_BYTES:
                sort_batch()
                size = 0
    sort_batch()
    width = -(-(length + 1) // 8)
    answers: dict[int, tuple[list, list]] = {}
    for group in groups.values():
        for name, data in group.items():
            again = np.ones(len(data) - length + 1, bool) if copies[name] > 1 else marks.get(name)
            if again is not None and again.any():
                mark = np.packbits(again).tobytes().ljust(width, b"\0")
                for block in homes[name]:
                    names, found = answers.setdefault(block, ([], []))
                    names.append(name)
                    found.append(mark)
    return pa.table(
        {
            "block": pa.array(list(answers), pa.int32()),
            "names": pa.array([np.array(n, np.uint64).tobytes() for n, _ in answers.values()], pa.binary()),
            "marks": pa.array([b"".join(m) for _, m in answers.values()], pa.binary()),
        }
    )


def _cut(table: pa.Table, answers: pa.Table, length: int, anchor: int) -> pa.Table:
    width = -(-(length + 1) // 8)
    known, marks = np.zeros(0, np.uint64), np.zeros((0, width), np.uint8)
    if answers.num_rows:
        known = np.frombuffer(b"".join(answers.column("names").to_pylist()), np.uint64)
        marks = np.frombuffer(b"".join(answers.column("marks").to_pylist()), np.uint8).reshape(-1, width)
        order = np.argsort(known)
        known, marks = known[order], marks[order]
    out: dict[str, list] = {"doc_id": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
    ids = table.column("doc_id").to_pylist()
    for a, b, part, cuts, sums, first, last, keys in _slices(table, length, anchor):
        hit, at = _known(text.stretch_hash(sums, first, last + length) + keys, known)
        edge = np.zeros(len(part) + 1, np.int32)
        if hit.any():
            bits = np.unpackbits(marks[at[hit]], axis=1).astype(bool)
            row, offset = np.nonzero(bits)
            start = first[hit][row] + offset
            edge[start] += 1
            edge += np.concatenate((np.zeros(length, np.int32), -edge[:-length])) if len(edge) > length else 0
        gone = np.cumsum(edge[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[cuts[:-1][np.diff(cuts) > 0]] |= gone[cuts[:-1][np.diff(cuts) > 0]]
        total = np.concatenate(([0], np.cumsum(gone)))
        spans = np.concatenate(([0], np.cumsum(begins)))
        for i in range(b - a):
            x, y = cuts[i], cuts[i + 1]
            removed = int(total[y] - total[x])
            out["doc_id"].append(ids[a + i])
            out["n_bytes"].append(int(y - x))
            out["n_removed"].append(removed)
            out["n_spans"].append(int(spans[y] - spans[x]))
            out["kept"].append((part[x:y][~gone[x:y]] if removed else part[x:y]).tobytes())
    kinds = {"kept": pa.binary()}
    return pa.table({k: pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()})


def remove_repeated_strings(docs: DataFrame, length: int = STRING_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. Texts are taken as UTF-8
    bytes, and a match never crosses from one document into the next. All copies go, the first one too;
    overlapping strings count, and all are judged on the input. Returns one row per document: its bytes,
    the bytes removed, the runs they form, and the bytes kept, which may cut a character apart.
    A null or empty text has no bytes; a text shorter than ``length`` stays whole; an empty table gives
    an empty result. ``anchor`` is the length of the grams that bring equal strings together: shorter
    ones need less text sent, longer ones keep a line that many documents share out of the comparison.
    """
    ship_package(docs.sparkSession)
    buckets = exchange.bucket_count(docs)
    blocks = exchange.in_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", buckets)
    counted = blocks.groupBy("block").applyInArrow(lambda table: _count_anchors(table, length, anchor, buckets), exchange.REPORT)
    repeated = exchange.shared_keys(counted)
    sent = exchange.with_answers(
        blocks, repeated, lambda table, known: _send_stretches(table, known, length, anchor, buckets), STRETCHES
    )
    marks = sent.groupBy("bucket").applyInArrow(lambda table: _compare(table, length), MARKS)
    return exchange.with_answers(blocks, marks, lambda table, known: _cut(table, known, length, anchor), RESULT)


def string_removal(spark, folder: str) -> DataFrame:
    """Digest of every document of ``documents`` after its repeated byte strings are removed."""
    docs = read_parquet(spark, table_path(folder, "documents"))
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
