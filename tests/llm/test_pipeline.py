"""The corpus pipeline on built rows, odd ids included."""

from __future__ import annotations

import os
import random
import tempfile

import corpus_pipeline
from souk.llm.secret_scan import scan_secrets
from souk.llm.simhash import keep_one_of_each, near_duplicates
from souk.llm.wavelet import read_token_shards

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _documents(spark):
    """Made-up texts: 60 unique ones, two of them without an id and two sharing one, and copies."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    ids = [*range(56), None, None, 2**53 + 1, 2]
    rows = list(zip(ids, texts)) + [(100, texts[0]), (2, texts[5]), (None, texts[57]), (7, texts[7])]
    return texts, spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], SCHEMA).repartition(5)


def test_one_row_of_each_text_stays(spark):
    texts, docs = _documents(spark)
    assert sorted(r["text"] for r in keep_one_of_each(docs).collect()) == sorted(texts)
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_large_ids_beside_null(spark):
    _, docs = _documents(spark)
    for result in (near_duplicates(docs.coalesce(1)), scan_secrets(docs.coalesce(1))):
        assert 2**53 + 1 in {r["doc_id"] for r in result.collect()}


def test_token_files_stay_where_asked(spark):
    _, docs = _documents(spark)
    folder = tempfile.mkdtemp(prefix="souk-test-pipeline-")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "nothing that any text holds " * 9)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    output = os.path.join(folder, "tokens")
    rows = corpus_pipeline.run(spark, folder, output).collect()
    assert 30 < len(rows) < 100
    assert sum(r["n_tokens"] for r in rows) == sum(r["n_tokens"] for r in read_token_shards(spark, output).select("n_tokens").collect())
