"""Language identification by the nearest of several centroids per language.

A text becomes a vector of byte trigrams, weighted by TF-IDF and brought to length one.
The texts of each language are clustered on the sphere, so a language with several kinds
of text gets several centroids. A new text takes the language of the centroid with the
largest cosine and is rejected if it is much further away than the texts learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.hashing import seeded_hash, unit_interval
from basketry.llm import text
from basketry.session import ship_package
from basketry.sources.tables import read_parquet, table_path

UNKNOWN = "und"
FULL_TRIGRAMS = 100
_BITS = 12
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[: ord("A")] = _FOLD[ord("Z") + 1 : ord("a")] = _FOLD[ord("z") + 1 : 128] = 32
_FOLD[ord("A") : ord("Z") + 1] += 32


@dataclass
class Centroids:
    """What is learned: languages, one row per centroid, inverse document frequencies, least cosines."""

    languages: list[str]
    owner: np.ndarray
    rows: np.ndarray
    idf: np.ndarray
    least: np.ndarray


def trigram_counts(column: pa.Array):
    """For each slice of texts: the first, the last, and a row of hashed trigram counts for each."""
    data, starts = text.utf8(column)
    for a, b in text.slices(starts, most=512):
        part, cuts = _FOLD[data[starts[a] : starts[b]]], starts[a : b + 1] - starts[a]
        owner = np.repeat(np.arange(b - a), np.diff(cuts))
        code = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        slot = (code * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
        used = (owner[:-2] == owner[2:]) & (code != 0x202020)
        cells = (owner[: len(slot)][used] << _BITS) + slot[used]
        yield a, b, np.bincount(cells, minlength=(b - a) << _BITS).reshape(b - a, -1)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts, dtype=np.float32) * idf
    return weights / np.maximum(np.sqrt((weights * weights).sum(axis=1, keepdims=True)), 1e-9)


def _clusters(vectors: np.ndarray, most: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means that starts from far-apart rows."""
    centres = vectors[:1]
    while len(centres) < min(most, len(vectors)):
        centres = np.vstack((centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in np.unique(nearest)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def _packed_counts(batches):
    for batch in batches:
        for a, b, counts in trigram_counts(batch.column("text")):
            rows = [np.minimum(row, 65535).astype(np.uint16).tobytes() for row in counts]
            yield pa.record_batch({"lang": batch.column("lang").slice(a, b - a), "counts": pa.array(rows, pa.binary())})


def learn(labelled: DataFrame, per_language: int = 500, centroids: int = 4, seed: int = 5) -> Centroids:
    """Learn centroids from ``doc_id``, ``text`` and ``lang``.

    About ``per_language`` texts of each language are used, chosen by a hash of ``doc_id``; all others are
    only counted. Rows without language, and texts without a letter or a trigram, are ignored; a language that has no
    others is not learned. Repeated rows count as often as they stand there. Without any row nothing is learned, and
    every text is then rejected.
    """
    ship_package(labelled.sparkSession)
    told = F.col("text").rlike(r"\p{L}") & (F.octet_length("text") > 2) & F.col("lang").isNotNull()
    labelled = labelled.where(told).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share: Column = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(per_language / size)).otherwise(share)
    sample = labelled.where(unit_interval(seeded_hash(seed, "doc_id")) < share) if sizes else labelled
    found = sample.select("lang", "text").mapInArrow(_packed_counts, "lang string, counts binary").collect()
    found = sorted((r for r in found if any(r["counts"])), key=lambda r: (r["lang"], bytes(r["counts"])))
    size = 1 << _BITS
    counts = np.frombuffer(b"".join(r["counts"] for r in found), np.uint16).reshape(-1, size)
    counts = counts.astype(np.float32)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.05)
    vectors, names = unit_vectors(counts, idf), np.array([r["lang"] for r in found], object)
    languages = sorted(set(names))
    rows, owner, least = [np.zeros((0, size), np.float32)], [], []
    for k, lang in enumerate(languages):
        own = vectors[names == lang]
        centres = _clusters(own, centroids)
        rows.append(centres)
        owner += [k] * len(centres)
        least.append(float(np.quantile((own @ centres.T).max(axis=1), 0.01)))
    return Centroids(languages, np.array(owner, np.int64), np.vstack(rows), idf, np.array(least))


def _predict(batches, model: Centroids, slack: float):
    for batch in batches:
        readable = batch.column("readable").to_numpy(zero_copy_only=False).astype(bool)
        for a, b, counts in trigram_counts(batch.column("text")):
            names, score, far = [UNKNOWN] * (b - a), np.zeros(b - a), np.ones(b - a, bool)
            if len(model.rows):
                cosines = unit_vectors(counts, model.idf) @ model.rows.T
                best = cosines.argmax(axis=1)
                lang = model.owner[best]
                ok = readable[a:b]
                score = np.where(ok, np.clip(cosines[np.arange(b - a), best], 0, 1), 0).astype(float)
                # a few trigrams can only cover a small part of a centroid
                share = np.sqrt(np.minimum(1, counts.sum(axis=1) / FULL_TRIGRAMS))
                far = ~ok | (score < slack * share * model.least[lang])
                names = [model.languages[k] if fine else UNKNOWN for k, fine in zip(lang, ok)]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(a, b - a),
                    "lang_pred": pa.array(names, pa.string()),
                    "score": pa.array(score, pa.float64()),
                    "rejected": pa.array(far),
                }
            )


def identify(docs: DataFrame, model: Centroids, slack: float = 0.4) -> DataFrame:
    """Predict the language of each whole ``text``; other columns than ``doc_id`` and ``text`` are ignored.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the cosine) and ``rejected``. A text is rejected if its
    cosine is below ``slack`` times what 99% of the texts learned from reach, with less asked of texts under
    ``FULL_TRIGRAMS`` trigrams. A null text, or one without
    any letter, is ``und`` with score 0 and rejected. Of equal cosines the first language in order wins.
    """
    ship_package(docs.sparkSession)
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", readable)
    return rows.mapInArrow(
        lambda batches: _predict(batches, model, slack), "doc_id long, lang_pred string, score double, rejected boolean"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that is kept for measuring, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = read_parquet(spark, table_path(folder, "documents"))
    model = learn(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
