"""From raw documents to token ids: the stages of a training corpus.

``run`` applies the stages in order.  Each reads what the one before it wrote,
so a stopped run loses at most the stage it was in.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.llm import bpe, contamination, jobs, near_duplicates, pseudonyms, quality
from imageframe.llm.columns import plain_names
from imageframe.session import fresh_dir
from imageframe.sources.tables import read_table


def keeping_columns(stage):
    """A stage that returns the columns it gets, whatever further ones there are and however they are called."""

    @functools.wraps(stage)
    def applied(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        return stage(spark, plain_names(docs, "doc_id", "text", "n_chars"), data_dir).toDF(*docs.columns)

    return applied


@keeping_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    ledger = quality.rule_ledger(docs)
    return ledger.filter(quality.passes(F.col("ledger.failed"), "v1")).select(docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.one_of_each_class(docs)


@keeping_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    found = contamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.filter(F.size("overlap.hits") == 0).select(docs.columns)


@keeping_columns
def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates, and bring ``n_chars`` up to date."""
    new = pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(F.col("n_chars"))
        new = new.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return new.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers."""
    return bpe.encode_documents(docs, jobs.tokenizer_definition())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(folder := fresh_dir(spark, "corpus"))
        docs = spark.read.schema(result.schema).parquet(folder)
    return docs
