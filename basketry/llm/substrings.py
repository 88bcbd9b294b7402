"""Remove passages that an earlier document already holds, by windows of words.

Windows are found level by level. Short windows come first; only where a short window is
repeated in another document are windows of twice the length looked at, and so on until
the wanted length is reached or no candidate survives. Of the first level not every
window is needed: a long window always contains the same smallest short one, so only the
smallest of each neighbourhood is compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm import exchange, text
from basketry.session import ship_package
from basketry.sources.tables import read_parquet, table_path

WINDOW_WORDS = 13
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def levels(words: int, shortest: int = 5) -> list[int]:
    """Window lengths from short to ``words``; each is at most twice the one before."""
    out = [words]
    while (out[0] + 1) // 2 >= shortest:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _windows(table: pa.Table):
    """For each slice of a block: its first text, the ids, and word positions, owners and hashes."""
    data, starts = text.utf8(table.column("text"))
    ids = table.column("doc_id").to_numpy()
    for a, b in text.slices(starts):
        part = data[starts[a] : starts[b]]
        first, end, owner = text.words(part, starts[a : b + 1] - starts[a])
        yield a, b, ids[a:b], first, end, owner, text.word_hashes(part, first, end)


def _block(table: pa.Table) -> int:
    return table.column("block")[0].as_py() if table.num_rows else -1


def _anchors(hashes: np.ndarray, owner: np.ndarray, short: int, long: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``long`` words that lies in one text, its start and the place of its smallest short window."""
    values, _ = text.window_hashes(hashes, owner, short)
    smallest = text.window_minima(values, long - short + 1)
    inside = owner[: len(smallest)] == owner[long - 1 :] if len(smallest) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    return at, smallest[at], values


def _first_level(table: pa.Table, short: int, long: int, buckets: int) -> pa.Table:
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, ids, _, _, owner, hashes in _windows(table):
        _, smallest, values = _anchors(hashes, owner, short, long)
        used = np.unique(smallest)
        keys.append(values[used])
        owners.append(ids[owner[used]])
    return exchange.report(_block(table), np.concatenate(keys), np.concatenate(owners), buckets)


def _found(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted ``known``, and where."""
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


def _extension(short: int, long: int, goal: int, sparse: bool, buckets: int):
    """The step from one level to the next, as a function of a block and its answers."""
    return lambda table, known: _next_level(table, known, sparse, short, long, goal, buckets)


def _next_level(table: pa.Table, answers: pa.Table, sparse: bool, short: int, long: int, goal: int, buckets: int) -> pa.Table:
    """Report the windows of ``long`` words of which every part of the level before is repeated."""
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if table.num_rows and answers.num_rows:
        known, _ = exchange.unpack(answers)
        for _, _, ids, _, _, owner, hashes in _windows(table):
            if sparse:  # the level before held only the smallest window of each neighbourhood
                at, smallest, values = _anchors(hashes, owner, short, goal)
                used, back = np.unique(smallest, return_inverse=True)
                at = at[_found(values[used], known)[0][back]]
                at = np.unique((at[:, None] + np.arange(goal - long + 1)[None, :]).reshape(-1)) if long < goal else at
            else:
                values, inside = text.window_hashes(hashes, owner, short)
                good = _found(values, known)[0] & inside
                step = long - short
                at = np.flatnonzero(good[: len(good) - step] & good[step:]) if len(good) > step else np.zeros(0, np.int64)
            values, inside = text.window_hashes(hashes, owner, long)
            at = at[inside[at]]
            keys.append(values[at])
            owners.append(ids[owner[at]])
    return exchange.report(_block(table), np.concatenate(keys), np.concatenate(owners), buckets)


def _cut(table: pa.Table, answers: pa.Table, length: int) -> pa.Table:
    """Drop the words that a window known from a smaller id covers."""
    known, lowest = exchange.unpack(answers) if answers.num_rows else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    texts = table.column("text").to_pylist()
    out = {"doc_id": [], "n_words": [], "n_removed": [], "kept_text": []}
    for a, b, ids, first, end, owner, hashes in _windows(table):
        gone = np.zeros(len(hashes) + 1, np.int64)
        if len(known):
            values, inside = text.window_hashes(hashes, owner, length)
            hit, at = _found(values, known)
            hit &= inside
            start = np.flatnonzero(hit)
            start = start[lowest[at[start]] < ids[owner[start]]]
            np.add.at(gone, start, 1)
            np.add.at(gone, start + length, -1)
        covered = np.cumsum(gone[:-1]) > 0
        total = np.bincount(owner, minlength=b - a)
        removed = np.bincount(owner[covered], minlength=b - a)
        from_word = np.concatenate(([0], np.cumsum(total)))
        for i in range(b - a):
            parts = (texts[a + i] or "").encode().split()
            if removed[i]:
                stay = ~covered[from_word[i] : from_word[i + 1]]
                parts = [parts[k] for k in np.flatnonzero(stay)]
            out["doc_id"].append(int(ids[i]))
            out["n_words"].append(int(total[i]))
            out["n_removed"].append(int(removed[i]))
            out["kept_text"].append(b" ".join(parts))
    kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64()}
    text_column = pa.array(out.pop("kept_text"), pa.binary()).cast(pa.string())
    return pa.table({k: pa.array(v, kinds[k]) for k, v in out.items()} | {"kept_text": text_column})


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word covered by a window of words that also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. Words are runs of
    anything but ASCII white space, compared as they are. Returns one row per document: its word
    count, how many words were removed, and the remaining words joined by one space.
    A null or blank text has no words and keeps the empty text; a document shorter than the window
    keeps all its words; an empty table gives an empty result. Windows are compared by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    buckets = exchange.bucket_count(docs)
    blocks = exchange.in_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", buckets)
    steps = levels(window)
    if len(steps) == 1:
        steps = [window, window]
    reports = blocks.groupBy("block").applyInArrow(lambda table: _first_level(table, steps[0], window, buckets), exchange.REPORT)
    answers = exchange.shared_keys(reports)
    for short, long in zip(steps, steps[1:]):
        longer = _extension(short, long, window, short == steps[0], buckets)
        answers = exchange.shared_keys(exchange.with_answers(blocks, answers, longer, exchange.REPORT))
    return exchange.with_answers(blocks, answers, lambda table, known: _cut(table, known, window), RESULT)


def passage_removal(spark, folder: str) -> DataFrame:
    """Digest of every document of ``documents`` after its repeated passages are removed."""
    docs = read_parquet(spark, table_path(folder, "documents"))
    digest = F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", digest)
