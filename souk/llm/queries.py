"""Queries of (spark, folder) over the text tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import divergence, language, mixing, packing, page_text, secret_scan, sharding, simhash, tiling, toxicity, vectors, wavelet
from souk.session import delete_at_exit, fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encoded_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` to shards and describe each document as read back from them.

    The tokenizer file defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names. The shards stay in
    ``folder``, which must be new; without it they are deleted when the application ends.
    """
    shards = folder or fresh_folder(spark, "token-shards")
    wavelet.write_token_shards(docs, shards, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    if not folder:
        delete_at_exit(spark, shards)
    return wavelet.document_tokens(spark, shards)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files."""
    return encoded_documents(spark, _table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark texts."""
    return tiling.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_key")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit(docs, _table(spark, folder, "labels")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets."""
    return secret_scan.scan_secrets(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language."""
    docs = _table(spark, folder, "documents")
    return language.identify_languages(docs, language.fit_languages(docs))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its sources drawn closer together in size, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard."""
    return sharding.assign_shards(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(_table(spark, folder, "pages"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and near-duplicate group."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each of them apart."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of a document, the checksum of its token ids and its place in a training sequence of 2,048.

    The tokenizer file defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")
