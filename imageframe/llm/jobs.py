"""The operations of this package on the tables of a folder: ``job(spark, data_dir)``.

Tokenizer files are looked for in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import secrets

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.llm import (
    bpe,
    centroids,
    contamination,
    inner_products,
    language_model,
    lexical_search,
    near_duplicates,
    passages,
    pseudonyms,
    quality,
    token_counts,
    token_files,
    toxicity,
    vectors,
)
from imageframe.llm.columns import plain_names
from imageframe.session import fresh_dir
from imageframe.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
#: The setting that holds the secret of the surrogates.
PSEUDONYM_KEY = "spark.imageframe.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The configured secret, else a new one, with which surrogates differ in each run."""
    return spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(16)


def tokenizer_definition(name: str = TOKENIZER) -> str:
    """The JSON text of a tokenizer file; it is sent to the tasks, which need no access to the folder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id's digits, modulo ``divisor``: a fixed fold of each document."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after one batch of inserts."""
    docs = read_table(spark, data_dir, "documents").withColumn("sign", F.lit(1))
    totals = token_counts.TokenTotals(spark, fresh_dir(spark, "token-totals"))
    totals.commit("initial", token_counts.count_tokens(docs, tokenizer_definition()), TOKENIZER)
    return totals.totals()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and class of near-duplicates."""
    classes = near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to token files, read them back and give each document's digest."""
    docs = read_table(spark, data_dir, "documents")
    index = token_files.write_token_files(docs, tokenizer_definition(), fresh_dir(spark, "token-files"), end_id=2)
    tokens = token_files.read_token_files(spark, index)
    return tokens.select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates; ``n_replaced`` takes the place of a column of that name."""
    docs = read_table(spark, data_dir, "documents").drop("n_replaced")
    return pseudonyms.pseudonymize(plain_names(docs, "text"), pseudonym_key(spark)).toDF(*docs.columns, "n_replaced")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements and failed rules, and whether the current policy keeps it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    failed = F.col("failed")
    return (
        quality.rule_ledger(docs)
        .select("doc_id", "ledger.*")
        .withColumn("base_failed", ~quality.passes(failed, "base"))
        .withColumn("kept", quality.passes(failed, "v1"))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    items = F.col("overlap.items")
    return found.select(
        "doc_id",
        F.col("overlap.n_words").cast("bigint").alias("n_words"),
        contamination.hit_words().alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("overlap.hits") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by add-one unigrams and by the maximum-entropy model."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_texts(docs.withColumn("held_out", id_remainder(F.col("doc_id"), 7) == 2))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages that each document shares with an earlier one."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode the ids, and give each document's digests of both."""
    definition = tokenizer_definition()
    tokens = bpe.encode_documents(read_table(spark, data_dir, "documents"), definition)
    return bpe.decode_documents(tokens, definition).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, trained on the labelled documents of two folds in three."""
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs.filter(~held_out), labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.size("sentences").alias("n_offending"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth one, in units of 1/1024."""
    rows = read_table(spark, data_dir, "embeddings").filter(vectors.finite(F.col("embedding")))
    parts = vectors.whole_parts(F.col("embedding"), 1024, 2.0**62).cast("array<bigint>")
    return inner_products.top_inner_products(rows.select("vec_id", parts.alias("embedding")), F.col("vec_id") % 100 == 0)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for the words of each benchmark item."""
    return lexical_search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def vector_clusters(spark: SparkSession, data_dir: str, clusters: int = 16, width: int = 64) -> DataFrame:
    """Every vector's cluster after three rounds, in units of 1/64, with the clusters' summed distances.

    The first centroids are the vectors whose ids have the smallest hashes.
    """
    rows = read_table(spark, data_dir, "embeddings").filter(vectors.finite(F.col("embedding")) & (F.size("embedding") == width))
    rows = rows.select("vec_id", vectors.whole_parts(F.col("embedding"), 64).alias("embedding"))
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(order.asc_nulls_last(), "embedding").limit(clusters).collect()
    start = np.array([row.embedding for row in first]).reshape(len(first), width)
    found, final = centroids.nearest_centroids(rows, start)
    found.write.parquet(folder := fresh_dir(spark, "vector-clusters"))
    found = spark.read.schema(found.schema).parquet(folder)
    sums = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final.tolist()]
    summary = spark.createDataFrame(
        [(c, sums.get(c, 0), sum(sums.values()), digest) for c, digest in enumerate(digests)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return found.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
