"""Near duplicates by one-permutation MinHash.

One hash of every shingle gives a whole signature: the hash range is cut into bins and
each bin keeps its smallest value. An empty bin takes the value of another bin, chosen by
its own sequence of random numbers. Bands of the signature are the keys under which
similar documents meet. Under each key all documents are compared with one hub alone, the
member that shares the most keys with others, so a group of any size makes a star and not
all its pairs. Pairs are then confirmed on the full sets of shingles. Links that no hub shows
are found among the documents that meet others: those of different components are compared
where they share a rare part of their sets, which every similar pair does.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm import exchange, rare_shingles, text
from basketry.llm.components import components, kept
from basketry.session import ship_package
from basketry.sources.tables import read_parquet, table_path

BANDS, ROWS = 40, 6
SIMILARITY = 80  # per cent
FIRST_PART = 16  # one in so many documents joins components with many links before all are compared
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SIEVE_BITS = 1 << 26  # 8 MB
_GROUP_BYTES = 1 << 20  # texts compared together; each hub is sent once to every group that needs it
_HUB_REPORT = "bucket int, block int, keys binary, ranks binary, docs binary"
_HUBS = "block int, keys binary, hubs binary"


def shingle_sets(column: pa.Array, width: int):
    """For each slice of texts: the first text, the last, and the owner and hash of each different
    shingle, sorted. A text with fewer words than ``width`` has its whole sequence as one shingle."""
    data, starts = text.utf8(column)
    for a, b in text.slices(starts):
        part = _LOWER[data[starts[a] : starts[b]]]
        first, end, owner = text.words(part, starts[a : b + 1] - starts[a])
        hashes = text.word_hashes(part, first, end)
        values, inside = text.window_hashes(hashes, owner, width)
        owners, values = owner[: len(values)][inside], values[inside]
        n = np.bincount(owner, minlength=b - a)
        for short in range(1, width):
            few = np.flatnonzero(n == short)
            at = np.searchsorted(owner, few)
            total = np.full(len(few), short, np.uint64)
            for k in range(short):
                total = text.mix(total + hashes[at + k]) if len(few) else total
            owners, values = np.concatenate((owners, few)), np.concatenate((values, total))
        order = np.lexsort((values, owners))
        owners, values = owners[order], values[order]
        new = np.ones(len(values), bool)
        new[1:] = (owners[1:] != owners[:-1]) | (values[1:] != values[:-1])
        yield a, b, owners[new], values[new]


@functools.cache
def _detours(bins: int, tries: int) -> np.ndarray:
    """The bins that each empty bin asks, in order."""
    seed = np.arange(bins, dtype=np.uint64)[:, None] * np.uint64(1 << 32) + np.arange(tries, dtype=np.uint64)[None, :]
    return (text.mix(seed + np.uint64(99)) % np.uint64(bins)).astype(np.int64)


def signatures(owners: np.ndarray, values: np.ndarray, texts: int, bins: int) -> np.ndarray:
    """One row of ``bins`` minima for each text, from its sorted different shingles."""
    home = ((values >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    slot = owners * bins + home.astype(np.int64)
    first = np.ones(len(slot), bool)
    first[1:] = slot[1:] != slot[:-1]
    out = np.zeros((texts, bins), np.uint64)
    full = np.zeros((texts, bins), bool)
    out.reshape(-1)[slot[first]] = values[first]
    full.reshape(-1)[slot[first]] = True
    row, hole = np.nonzero(~full & full.any(axis=1)[:, None])
    tries = 0
    while len(row):
        if tries % 256 == 0:
            table = _detours(bins, tries + 256)
        ask = table[hole, tries]
        good = full[row, ask]
        out[row[good], hole[good]] = out[row[good], ask[good]]
        row, hole = row[~good], hole[~good]
        tries += 1
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    parts = signature.reshape(len(signature), bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(parts.shape[2]):
        keys = text.mix(keys + parts[:, :, k])
    return keys


def _sign(batches, width: int, bands: int, rows: int):
    for batch in batches:
        ids = batch.column(0)
        for a, b, owners, values in shingle_sets(batch.column(1), width):
            n = np.bincount(owners, minlength=b - a)
            cut = np.concatenate(([0], np.cumsum(n)))
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(text.mix(values ^ np.uint64(k))))) for k in (1, 2)]
            names = np.stack([s[cut[1:]] - s[cut[:-1]] for s in sums], axis=1)
            keys = band_keys(signatures(owners, values, b - a, bands * rows), bands)
            yield pa.record_batch(
                {
                    "doc_id": ids.slice(a, b - a).cast(pa.int64()),
                    "n_shingles": pa.array(n.astype(np.int64)),
                    "set_name": pa.array([x.tobytes() for x in names], pa.binary()),
                    "bands": pa.array([x.tobytes() if k else None for x, k in zip(keys, n)], pa.binary()),
                }
            )


def _keys_of(table: pa.Table, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a block, and the row of the document that each belongs to."""
    return np.frombuffer(b"".join(table.column("bands").to_pylist()), np.uint64), np.repeat(np.arange(table.num_rows), bands)


def _block(table: pa.Table) -> int:
    return table.column("block")[0].as_py() if table.num_rows else -1


def _report_members(table: pa.Table, bands: int, buckets: int) -> pa.Table:
    keys, rows = _keys_of(table, bands)
    return exchange.report(_block(table), keys, table.column("doc_id").to_numpy()[rows], buckets)


def _first_of_each(keys: np.ndarray, ranks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Place of the first entry of each key by rank, then by document."""
    order = np.lexsort((docs, ranks, keys))
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    return order[new]


def _report_hubs(table: pa.Table, answers: pa.Table, bands: int, buckets: int) -> pa.Table:
    """Offer a hub for each shared key of a block: the document that meets most others."""
    out = {name: [] for name in ("bucket", "block", "keys", "ranks", "docs")}
    if table.num_rows and answers.num_rows:
        keys, rows = _keys_of(table, bands)
        known, meetings = exchange.unpack(answers)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        keys, rows, meetings = keys[hit], rows[hit], meetings[at[hit]]
        weight = np.bincount(rows, weights=meetings, minlength=table.num_rows)
        docs = table.column("doc_id").to_numpy()[rows]
        ranks = (1023 - np.minimum(1023, 48 * np.log2(1 + weight))).astype(np.uint32)[rows]
        offered = _first_of_each(keys, ranks, docs)
        home = (keys[offered] % np.uint64(buckets)).astype(np.int32)
        for bucket in np.unique(home):
            chosen = offered[home == bucket]
            out["bucket"].append(int(bucket))
            out["block"].append(_block(table))
            for name, values in (("keys", keys), ("ranks", ranks), ("docs", docs)):
                out[name].append(values[chosen].tobytes())
    types = {"bucket": pa.int32(), "block": pa.int32()}
    return pa.table({name: pa.array(values, types.get(name, pa.binary())) for name, values in out.items()})


def _choose_hubs(table: pa.Table) -> pa.Table:
    """For each block, the hubs of its keys."""
    parts = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
    ranks = np.frombuffer(b"".join(table.column("ranks").to_pylist()), np.uint32)
    keys, docs = np.concatenate(parts), np.frombuffer(b"".join(table.column("docs").to_pylist()), np.int64)
    first = _first_of_each(keys, ranks, docs)
    known, hubs = keys[first], docs[first]
    return pa.table(
        {
            "block": table.column("block"),
            "keys": table.column("keys"),
            "hubs": pa.array([hubs[np.searchsorted(known, part)].tobytes() for part in parts], pa.binary()),
        }
    )


def _star(table: pa.Table, answers: pa.Table, bands: int) -> pa.Table:
    """Pairs of each document with the hubs of its keys."""
    pairs = np.zeros((0, 2), np.int64)
    if table.num_rows and answers.num_rows:
        keys, rows = _keys_of(table, bands)
        known = np.frombuffer(b"".join(answers.column("keys").to_pylist()), np.uint64)
        hubs = np.frombuffer(b"".join(answers.column("hubs").to_pylist()), np.int64)
        order = np.argsort(known)
        known, hubs = known[order], hubs[order]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        docs, hub = table.column("doc_id").to_numpy()[rows[hit]], hubs[at[hit]]
        pairs = np.unique(np.stack((docs, hub), axis=1)[docs != hub], axis=0)
    return pa.table({"doc_id": pa.array(pairs[:, 0], pa.int64()), "hub": pa.array(pairs[:, 1], pa.int64())})


def _sets_of(table: pa.Table, wanted: np.ndarray, width: int) -> dict[int, np.ndarray]:
    """Shingle sets of the wanted documents of a block."""
    table = table.filter(pa.array(np.isin(table.column("doc_id").to_numpy(), wanted)))
    ids, out = table.column("doc_id").to_numpy(), {}
    for a, b, owners, values in shingle_sets(table.column("text"), width):
        cut = np.searchsorted(owners, np.arange(b - a + 1))
        out.update({int(ids[a + i]): values[cut[i] : cut[i + 1]] for i in range(b - a)})
    return out


def _send_hubs(table: pa.Table, wanted: pa.Table, width: int) -> pa.Table:
    """The set of each hub, once for each block that compares documents with it."""
    sets = _sets_of(table, wanted.column("hub").to_numpy(), width) if table.num_rows and wanted.num_rows else {}
    hubs = wanted.column("hub").to_pylist() if sets else []
    return pa.table(
        {
            "block": wanted.column("target").cast(pa.int32()) if hubs else pa.array([], pa.int32()),
            "hub": pa.array(hubs, pa.int64()),
            "members": pa.array(wanted.column("members").to_pylist() if hubs else [], pa.list_(pa.int64())),
            "shingles": pa.array([sets[h].tobytes() for h in hubs], pa.binary()),
        }
    )


def _confirm(table: pa.Table, hubs: pa.Table, width: int, similarity: int) -> pa.Table:
    links = []
    if table.num_rows and hubs.num_rows:
        members = hubs.column("members").to_pylist()
        sets = _sets_of(table, np.unique(np.concatenate([np.array(m, np.int64) for m in members])), width)
        for hub, group, packed in zip(hubs.column("hub").to_pylist(), members, hubs.column("shingles").to_pylist()):
            whole = np.frombuffer(packed, np.uint64)
            for member in group:
                own = sets[member]
                if 100 * min(len(own), len(whole)) < similarity * max(len(own), len(whole)):
                    continue
                at = np.minimum(np.searchsorted(whole, own), len(whole) - 1)
                both = int(np.count_nonzero(whole[at] == own))
                if 100 * both >= similarity * (len(own) + len(whole) - both):
                    links.append((member, hub))
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"doc_id": pa.array(pairs[:, 0]), "other": pa.array(pairs[:, 1])})


def _stars(members: DataFrame, meetings: DataFrame, bands: int, buckets: int) -> DataFrame:
    """Pairs of ``doc_id`` and ``hub`` that meet under a key."""
    offers = exchange.with_answers(members, meetings, lambda table, known: _report_hubs(table, known, bands, buckets), _HUB_REPORT)
    hubs = offers.groupBy("bucket").applyInArrow(_choose_hubs, _HUBS)
    return exchange.with_answers(members, hubs, lambda table, known: _star(table, known, bands), "doc_id long, hub long")


def _sifted(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is in ``ids``.

    A bitmap of hashed ids, of the same size for any corpus, goes to all tasks first and holds back most
    other texts before they are sent anywhere; the join then decides. It is an inner join, since the optimizer
    would move a semi-join ahead of the bitmap.
    """
    place = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(_SIEVE_BITS))
    ids = ids.select("doc_id").distinct()
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    likely = texts.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "part")
    likely = likely.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*texts.columns)
    return likely.join(ids, "doc_id")


def _confirmed(texts: DataFrame, pairs: DataFrame, width: int, similarity: int, buckets: int) -> DataFrame:
    """The pairs of ``doc_id`` and ``hub`` that are similar enough on their full sets."""
    blocks = exchange.in_blocks(texts, "doc_id", buckets)
    wanted = exchange.in_blocks(pairs, "doc_id", buckets).groupBy("hub", F.col("block").alias("target"))
    wanted = exchange.in_blocks(wanted.agg(F.collect_list("doc_id").alias("members")), "hub", buckets)
    hubs = exchange.with_answers(
        blocks,
        wanted,
        lambda table, asked: _send_hubs(table, asked, width),
        "block int, hub long, members array<long>, shingles binary",
    )
    return exchange.with_answers(
        blocks, hubs, lambda table, sets: _confirm(table, sets, width, similarity), "doc_id long, other long"
    )


def _joined(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` (``doc_id``, ``component``) with the components joined that the links connect."""
    for end in ("doc_id", "other"):
        home = placed.select(F.col("doc_id").alias(end), F.col("component").alias(f"{end}_in"))
        links = links.join(home, end)
    moves = components(links.select("doc_id_in", "other_in"))
    moves = moves.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    placed = placed.join(moves, "component", "left").withColumn("component", F.coalesce("joined", "component"))
    return kept(placed.drop("joined"), "placed")


def near_duplicates(
    docs: DataFrame, width: int = 5, similarity: int = SIMILARITY, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``similarity`` per cent or more.

    ``docs`` has ``doc_id`` (unique whole numbers) and ``text``; other columns are ignored. Words are runs of
    anything but ASCII white space with A-Z in lower case. Returns one row per document: ``doc_id``, the size
    of its set, ``component_id`` (the smallest id that it reaches over links) and ``kept``, true for that one
    document. A text without words has an empty set and is linked with nothing, other empty texts included;
    equal sets are always linked. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = exchange.bucket_count(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = texts.mapInArrow(
        lambda batches: _sign(batches, width, bands, rows), "doc_id long, n_shingles long, set_name binary, bands binary"
    )
    signed = kept(signed, "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_name", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    classes = kept(classes, "names")  # read back, so that the join below can split a class with very many copies
    classed = kept(signed.drop("bands").join(classes, ["set_name", "n_shingles"], "left").drop("set_name"), "classes")

    first = classed.where("doc_id = class_id").select("doc_id")
    members = exchange.in_blocks(signed.join(first, "doc_id", "left_semi").select("doc_id", "bands"), "doc_id", buckets)
    reports = members.groupBy("block").applyInArrow(lambda table: _report_members(table, bands, buckets), exchange.REPORT)
    meetings = kept(exchange.shared_keys(reports, count=True), "meetings")
    pairs = kept(_stars(members, meetings, bands, buckets), "pairs")
    # every document that meets another is in a pair
    texts = kept(_sifted(texts, pairs.select("doc_id").union(pairs.select("hub").alias("doc_id"))), "texts")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = min(buckets, 1 + size // _GROUP_BYTES)
    placed = texts.select("doc_id", F.col("doc_id").alias("component"))
    placed = _joined(placed, kept(_confirmed(texts, pairs, width, similarity, groups), "links"))
    places = rare_shingles.places(
        texts.join(placed, "doc_id"), lambda column: shingle_sets(column, width), similarity, groups, buckets
    )
    for one_in in (FIRST_PART, 1):
        pairs = kept(rare_shingles.candidates(places, similarity, one_in), "pairs")
        placed = _joined(placed, kept(_confirmed(texts, pairs, width, similarity, groups), "links"))
        places = places.drop("component").join(placed, "doc_id")
    reached = placed.select(F.col("doc_id").alias("class_id"), "component")
    component = F.coalesce("component", "class_id", "doc_id")
    return classed.join(reached, "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Groups of near copies among all ``documents``, on sets of word pairs."""
    return near_duplicates(read_parquet(spark, table_path(folder, "documents")), width=2)
