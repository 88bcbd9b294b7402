"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the stage before it kept. ``run`` writes every stage to
the shared checkpoint folder, so a lost executor never costs more than the stage at work.

``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``. Other columns pass through every stage, whatever their names; only
``copies`` is replaced by the mix. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import decontamination, language, mixing, near_dedup, secrets
from basketry.llm.components import kept
from basketry.sources.tables import read_parquet, table_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is recognised; ``lang`` stays as it was given.

    Null texts and texts without a letter go. Repeated rows share their fate.
    """
    found = language.identify(docs, language.learn(docs))
    return docs.join(found.where("rejected").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies. Null texts and texts without a word are alone and stay."""
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null texts hold none and stay; so do all where there is no benchmark."""
    leaks = decontamination.find_benchmark_items(docs, read_parquet(spark, table_path(folder, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays, also one without text. ``n_chars`` follows the text."""
    findings = secrets.scan(docs, secrets.train(secrets.practice_findings(docs)), path="source")
    cleaned = secrets.redact(docs, findings)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mix, each with the number of copies to train on. Texts without a word are not taken."""
    return docs.drop("copies").join(mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies"), "doc_id")


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("source mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_parquet(spark, table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
