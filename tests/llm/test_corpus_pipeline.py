"""The stages of the corpus pipeline on small tables; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from leadscope.llm import jobs
from pyspark.sql import functions as F

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, n_words string, n_hit string, "
          "items string, spans string, secrets string")
CLASHES = ["score", "n_words", "n_hit", "items", "spans", "secrets"]


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ter", "un", "sha", "ve"], k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean texts, insulting ones, copies, a benchmark passage, a credential and odd rows."""
    rng, folder = random.Random(1), str(tmp_path_factory.mktemp("tables"))
    texts = {i: _prose(rng, 60) for i in range(400)}
    toxic = set(range(0, 400, 4))
    for i in toxic:
        texts[i] += " grobnik" + rng.choice(["", "s", "ter"])
    passage = _prose(rng, 40)
    texts |= {1001: texts[1], 1002: texts[1] + " end", 1003: f"{passage} so", 1004: _prose(rng, 30) + " password=abcdefghijkl1",
              1005: None, 1006: ""}
    rows = [(i, t, "en", "ab"[i % 2] if i % 7 else None, len(t or ""), *CLASHES) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(400)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, toxic


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in {"documents": SCHEMA, "labels": "doc_id long, toxic int, quality int",
                         "benchmark": "item_id string, text string",
                         "pages": "page_id long, url string, html string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_stage_takes_out_what_it_should(spark, tables):
    folder, toxic = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {r.doc_id for r in docs.collect()}

    def gone(stage):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert [kept.where(F.col(c) != c).count() for c in CLASHES] == [0] * len(CLASHES)
        return everything - {r.doc_id for r in kept.collect()}

    assert len(gone(corpus_pipeline.drop_toxic) ^ toxic) < 8
    assert gone(corpus_pipeline.keep_one_of_each) == {1001, 1002}
    assert gone(corpus_pipeline.drop_contaminated) == {1003}
    assert gone(corpus_pipeline.redact_secrets) == set()
    safe = corpus_pipeline.redact_secrets(spark, docs, folder).where("doc_id = 1004").first()
    assert safe.text.endswith(" [assign]") and safe.n_chars == len(safe.text)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == [*docs.columns, "copies"] and mixed.where("copies not in (1, 2)").count() == 0


def test_pipeline_runs_on_whole_and_empty_tables(spark, tables, empty_tables):
    folder, toxic = tables
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert left and len(left & toxic) < 8 and not left & {1001, 1002, 1003, 1005, 1006}
    assert corpus_pipeline.run(spark, empty_tables).count() == 0


@pytest.mark.parametrize("job", [
    jobs.near_copies, jobs.document_quality, jobs.document_toxicity, jobs.licence_scan, jobs.page_url_verdicts, jobs.source_mix,
    jobs.page_main_text, jobs.secret_scan, jobs.benchmark_contamination, jobs.quality_rules, jobs.document_language,
    jobs.collocations], ids=lambda job: job.__name__)
def test_jobs_return_nothing_for_empty_tables(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
