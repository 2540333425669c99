"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes carries a sign: +1 for an inserted document, -1 for a
deleted one, and a pair of both for a revised one (the old text or count with
-1, the new with +1).  Totals are additive, so a batch is reduced to one signed
row for each group and added; no document is ever counted twice or looked up.

The table is a folder: ``deltas/<attempt>`` holds a batch's signed totals and
``commits`` names the batches that count.  A batch becomes visible with its
commit; committing its id again changes nothing, and what a stopped attempt
left is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.llm.library_tokens import word_tokenizer

GROUP = ["source", "lang", "tokenizer_version"]
DELTAS = "source string, lang string, tokenizer_version string, documents bigint, tokens bigint"
COMMITS = "batch_id string, attempt string"


def count_tokens(changes: DataFrame, definition: str) -> DataFrame:
    """``source``, ``lang``, ``sign`` and ``n_tokens`` of every row; a null text has no tokens."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(definition).encode_texts
        for batch in batches:
            tokens = pa.array([len(ids) // 4 for ids in encode(batch["text"])], pa.int64())
            yield pa.record_batch(
                [batch["source"], batch["lang"], batch["sign"], tokens], ["source", "lang", "sign", "n_tokens"]
            )

    return changes.select(
        F.col("source").cast("string"), F.col("lang").cast("string"), F.col("sign").cast("int"), "text"
    ).mapInArrow(counted, "source string, lang string, sign int, n_tokens bigint")


class TokenTotals:
    """The totals kept in ``folder``, which all executors must see."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def commit(self, batch_id: str, counts: DataFrame, tokenizer_version: str) -> bool:
        """Add a batch of signed counts; False, and no change, if its id is committed already.

        ``counts`` has ``source``, ``lang``, ``sign`` and ``n_tokens``.  Null
        sources and languages form groups of their own; a null sign or count
        adds nothing.  One writer at a time may commit.
        """
        if not self._read(f"{self.folder}/commits", COMMITS).filter(F.col("batch_id") == batch_id).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        (
            counts.groupBy("source", "lang", F.lit(tokenizer_version).alias("tokenizer_version"))
            .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
            .write.parquet(f"{self.folder}/deltas/{attempt}")
        )
        commit = self.spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1)
        commit.write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` of every group that still has any."""
        # One small row for each batch; their deltas are all that is read.
        attempts = [row.attempt for row in self._read(f"{self.folder}/commits", COMMITS).collect()]
        paths = [f"{self.folder}/deltas/{attempt}" for attempt in attempts]
        deltas = self.spark.read.schema(DELTAS).parquet(*paths) if paths else self.spark.createDataFrame([], DELTAS)
        sums = (F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("documents", "tokens"))
        return deltas.groupBy(GROUP).agg(*sums).filter("documents != 0 or tokens != 0")
