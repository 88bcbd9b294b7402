"""The whole pipeline on made-up documents, and on tables with odd rows, odd columns or no rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.conftest import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, block int"
KEY = "tK9vQ2mX7pL4wZ8rB3nC6sD1fG5hJ0aE"  # made up


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    item = sentence(900, 40)
    texts = {i: sentence(i, 60 + i % 50) for i in range(200)}
    texts |= {300 + i: texts[i] + " end" for i in range(20)}  # near copies
    texts |= {400: f"{sentence(1000, 30)} {item} {sentence(1001, 30)}", 401: f'{sentence(1002, 80)} api_key = "{KEY}"'}
    texts |= {500: None, 501: "", 502: "123 456", 503: "\n"}
    rows = [(i, t, "xx", f"s{i % 3}", len(t or ""), "old", 7) for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.kept(stage(spark, docs, folder), "stage")
        left[name] = {r.doc_id: r for r in docs.collect()}
    clean = set(range(200))
    assert set(left["language ID"]) == clean | set(range(300, 320)) | {400, 401}
    assert set(left["near duplicates"]) == clean | {400, 401}
    assert set(left["benchmark decontamination"]) == clean | {401}
    assert set(left["secret scan"]) == clean | {401}
    assert KEY not in left["secret scan"][401].text and left["secret scan"][5].text == sentence(5, 65)
    assert left["source mix"] and all(r.copies > 0 for r in left["source mix"].values())


def test_empty_table(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
