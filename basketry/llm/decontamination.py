"""Find benchmark items in documents, also with a few edits, by the q-gram lemma.

A stretch of w characters with at most e edits keeps at least w - q + 1 - q * e of its
q-grams, all of them near one diagonal. So shared q-grams are counted in overlapping bands
of diagonals, only bands that reach the bound are kept, and those are verified by an
alignment that stays inside the band.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm import text
from basketry.llm.suffixes import packed
from basketry.session import ship_package
from basketry.sources.tables import read_parquet, table_path

Q = 8
PIECE, PIECE_STEP = 100, 50
QUOTE, QUOTE_STEP = 64, 12  # every 75 characters of an item hold one of these whole
EDITS = 0.06
LEAST = 24
BLOCK_BYTES = 4 << 20
RESULT = "doc_id long, item_id long, start long, end long, edits long"
_FILTER_BITS = 22
_PLAIN = np.arange(256, dtype=np.uint8)  # letters in lower case, digits and bytes beyond ASCII; the rest is a space
_PLAIN[:48] = _PLAIN[58:65] = _PLAIN[91:97] = _PLAIN[123:128] = 32
_PLAIN[65:91] += 32
_WALL = 1  # between texts


@dataclass
class Pieces:
    """Stretches of all items, and an index of their q-grams."""

    item: np.ndarray
    size: np.ndarray
    letters: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    piece: np.ndarray
    offset: np.ndarray
    maybe: np.ndarray


def plain(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes in lower case with one space for anything between words, a wall between texts, and where each came from."""
    letters = _PLAIN[data]
    keep = letters != 32
    keep[1:] |= letters[:-1] != 32
    keep[starts[:-1][np.diff(starts) > 0]] = True
    came = np.flatnonzero(keep)
    walls = np.searchsorted(came, starts[1:-1])
    return np.insert(letters[came], walls, _WALL), np.insert(came, walls, -1)


def _maybe_slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


def edit_budget(size: np.ndarray) -> np.ndarray:
    return np.floor(size * EDITS + 1e-9).astype(np.int64)


def index_items(items: list[tuple[int, str]]) -> Pieces | None:
    """Cut items into overlapping stretches and index their q-grams.

    The long stretches allow more edits close together; the short ones begin so often that a quote
    of a part holds one of them, wherever it starts.
    """
    item, pieces = [], []
    for name, words in items:
        raw = np.frombuffer((words or "").encode(), np.uint8)
        letters = np.frombuffer(plain(raw, np.array([0, len(raw)]))[0].tobytes().strip(), np.uint8)
        if len(letters) < LEAST:
            continue
        for length, step in ((PIECE, PIECE_STEP), (QUOTE, QUOTE_STEP)):
            last = max(0, len(letters) - length)
            if length == PIECE or last:
                for at in (*range(0, last, step), last):
                    item.append(name)
                    pieces.append(letters[at : at + length])
    if not pieces:
        return None
    size = np.array([len(p) for p in pieces])
    letters = np.zeros((len(pieces), PIECE), np.uint8)
    grams, piece, offset = [], [], []
    for k, p in enumerate(pieces):
        letters[k, : len(p)] = p
        grams.append(packed(p)[: len(p) - Q + 1])
        piece.append(np.full(len(grams[-1]), k, np.int32))
        offset.append(np.arange(len(grams[-1]), dtype=np.int16))
    grams, piece, offset = map(np.concatenate, (grams, piece, offset))
    order = np.argsort(grams, kind="stable")
    grams, piece, offset = grams[order], piece[order], offset[order]
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[_maybe_slot(grams)] = True
    return Pieces(np.array(item), size, letters, grams[first], np.append(first, len(grams)), piece, offset, maybe)


def _dense(hit: np.ndarray, window: int, bound: int) -> np.ndarray:
    """Places inside some window of q-grams of which at least ``bound`` are hits."""
    window = min(window, len(hit))
    total = np.concatenate(([0], np.cumsum(hit)))
    good = np.flatnonzero(total[window:] - total[:-window] >= bound)
    edge = np.zeros(len(hit) + 1, np.int32)
    np.add.at(edge, good, 1)
    np.add.at(edge, good + window, -1)
    return np.cumsum(edge[:-1]) > 0


def align(letters: np.ndarray, size: np.ndarray, areas: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each stretch into some part of its area, with all diagonals of the area open."""
    width = areas.shape[1] - letters.shape[1]
    cost = np.zeros((len(letters), width), np.int32)
    best = np.zeros(len(letters), np.int32)
    ramp = np.arange(width, dtype=np.int32)
    for i in range(letters.shape[1]):
        step = cost + (areas[:, i : i + width] != letters[:, i : i + 1])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - ramp, axis=1) + ramp
        done = size == i + 1
        best[done] = cost[done].min(axis=1)
    return best


def search(letters: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Verified places: the piece, where its band of diagonals begins in ``letters``, and the edits."""
    none = (np.zeros(0, np.int64),) * 3
    if len(letters) < Q:
        return none
    budget = edit_budget(pieces.size)
    bound = pieces.size - Q + 1 - Q * budget
    grams = packed(letters)[: len(letters) - Q + 1]
    at = np.flatnonzero(pieces.maybe[_maybe_slot(grams)])
    place = np.minimum(np.searchsorted(pieces.grams, grams[at]), len(pieces.grams) - 1)
    good = pieces.grams[place] == grams[at]
    at, place = at[good], place[good]
    hit = np.zeros(len(grams), bool)
    hit[at] = True
    near = _dense(hit, PIECE + int(budget.max()), int(bound.min()))[at]
    at, place = at[near], place[near]
    if not len(at):
        return none
    times = pieces.first[place + 1] - pieces.first[place]
    posting = np.repeat(pieces.first[place] - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
    diagonal = np.repeat(at, times) - pieces.offset[posting] + PIECE
    # a band is two steps wide and the next begins one step on, so edits never split a match between bands
    step = int(budget.max()) + 1
    bands = np.concatenate((diagonal // step, diagonal // step - 1))
    key, count = np.unique((np.tile(pieces.piece[posting], 2).astype(np.int64) << 40) + bands + 1, return_counts=True)
    piece, start = key >> 40, ((key & ((1 << 40) - 1)) - 1) * step - PIECE
    enough = count >= bound[piece]
    piece, start = piece[enough], start[enough]
    edits = np.zeros(len(piece), np.int64)
    reach = 2 * step + 2 * int(budget.max())
    padded = np.concatenate((np.full(2 * PIECE, _WALL, np.uint8), letters, np.full(2 * PIECE + reach, _WALL, np.uint8)))
    for a in range(0, len(piece), 4096):
        some = slice(a, a + 4096)
        from_ = start[some] - int(budget.max()) + 2 * PIECE
        areas = padded[from_[:, None] + np.arange(PIECE + reach)[None, :]]
        edits[some] = align(pieces.letters[piece[some]], pieces.size[piece[some]], areas)
    fine = edits <= budget[piece]
    return piece[fine], np.maximum(start[fine], 0), edits[fine]


def _scan(batches, pieces: Pieces):
    for batch in batches:
        data, starts = text.utf8(batch.column("text"))
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        found: dict[tuple[int, int], list[int]] = {}
        for a, b in text.slices(starts):
            cuts = starts[a : b + 1] - starts[a]
            letters, came = plain(data[starts[a] : starts[b]], cuts)
            piece, start, edits = search(letters, pieces)
            middle = np.minimum(start + pieces.size[piece] // 2, len(came) - 1)
            from_, to = came[middle], came[np.minimum(start + pieces.size[piece], len(came) - 1)]
            owner = np.searchsorted(cuts, from_, "right") - 1
            for k, p in enumerate(piece):
                doc = int(owner[k])
                low = max(int(came[start[k]]), int(cuts[doc]))
                high = int(to[k]) + 1 if cuts[doc] < to[k] < cuts[doc + 1] else int(cuts[doc + 1])
                key = (int(ids[a + doc]), int(pieces.item[p]))
                spot = [low - int(cuts[doc]), high - int(cuts[doc]), int(edits[k])]
                old = found.get(key, spot)
                found[key] = [min(old[0], spot[0]), max(old[1], spot[1]), min(old[2], spot[2])]
        rows = [[*key, *spot] for key, spot in found.items()]
        columns = np.array(rows, np.int64).reshape(-1, 5).T
        yield pa.record_batch(dict(zip(("doc_id", "item_id", "start", "end", "edits"), map(pa.array, columns))))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every document that quotes a benchmark item or a part of it, also with a few edits.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. Case, punctuation and white space don't count. Any quote of 75 characters (about 13 words) is
    found with up to 3 edits, and any of 149 characters with up to 6; an item of at most 64 characters is
    looked for as a whole, with up to 6% edits. Characters beyond ASCII count by their bytes.

    Returns one row per document and item: about where the item lies (bytes) and the fewest edits of a
    stretch. Null and empty texts match nothing; items under 24 characters are not looked for, since clean
    texts hold them by chance; an empty table on either side gives an empty result.

    The benchmark is the query set and goes to every task in blocks of at most about ``block_bytes``, one
    pass over the documents for each, so its size is never a matter of memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = spark.createDataFrame([], RESULT)
    for k in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        pieces = index_items(sorted((r["item_id"], r["text"]) for r in some))
        if pieces is not None:
            shared = spark.sparkContext.broadcast(pieces)
            found = rows.mapInArrow(lambda batches, shared=shared: _scan(batches, shared.value), RESULT)
            out = found if blocks == 1 else out.unionByName(found)
    return out


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Documents that hold items of ``benchmark``, with the place and the edits."""
    docs = read_parquet(spark, table_path(folder, "documents"))
    return find_benchmark_items(docs, read_parquet(spark, table_path(folder, "benchmark")))
