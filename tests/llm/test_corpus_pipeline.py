"""Every step of the corpus pipeline on a few made-up documents; the password is invented too."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    texts[1] += " password=hunter2secret"
    texts += [texts[0], texts[2] + " more", "12 34", None]
    rows = [(i, t, None, f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_step_acts_on_what_the_last_one_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert sorted(r.doc_id for r in known.collect()) == list(range(14))
    single = corpus_pipeline.keep_one_of_each_group(spark, known, folder)
    assert sorted(r.doc_id for r in single.collect()) == list(range(12))
    clean = corpus_pipeline.redact_secrets(spark, single, folder)
    texts = {r.doc_id: r.text for r in clean.collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert [i for i in texts if texts[i] != before[i]] == [1] and "hunter2" not in texts[1]
    mixed = corpus_pipeline.mix_sources(spark, clean, folder)
    assert {r.doc_id for r in mixed.collect()} <= set(range(12))
    assert all(step.columns == docs.columns for step in (known, single, clean, mixed))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_the_whole_pipeline_encodes_the_mix(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r.n_tokens == len(r.token_ids) > 0 and r.doc_id < 12 for r in rows)
