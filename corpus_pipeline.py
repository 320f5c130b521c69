"""From raw documents to token files: each stage works on what the one before it kept.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read again
as the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.llm import language, mixing, queries, simhash, tiling
from souk.session import materialize


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language."""
    return language.keep_identified(docs, language.fit_languages(docs))


def deduplicated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark texts."""
    return tiling.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and list the documents in them."""
    return queries.encoded_documents(spark, docs)


STAGES = [("identify languages", identified), ("drop near-duplicates", deduplicated), ("drop benchmark texts", decontaminated),
          ("mix sources", mixed), ("write token ids", tokenized)]


def run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All stages, from the ``documents`` table in ``folder``: one row for each document in the token files.

    The token files stay in ``output``, a new folder, after the session ends. Without it they go to a fresh folder
    under the checkpoint folder, which is deleted at the end of the session like the copies between stages.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        written = queries.encoded_documents(spark, docs, folder=output) if stage is tokenized and output else stage(spark, docs, folder)
        docs = materialize(written, name.replace(" ", "-"))
    return docs
