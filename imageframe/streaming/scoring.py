"""Classifying image files as they arrive, with whatever checkpoint is newest at the time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from imageframe.operators.prepare import prepared_pixels, scale_pixels
from imageframe.operators.scoring import predict
from imageframe.sources import params as P
from imageframe.sources.images import relative_path

SCORES = "file_id bigint, path string, run_id bigint, step bigint, prediction int, confidence double"
_CHOICE = "batch bigint, run_id bigint, step bigint"


def current_checkpoint(params: DataFrame, runs: DataFrame) -> Row | None:
    """``run_id`` and ``step`` of the newest valid checkpoint of the first run that has one."""
    valid = P.checkpoint_checks(params.sparkSession, params, runs).filter(F.col("reason").isNull())
    return valid.orderBy("run_id", F.desc("step")).select("run_id", "step").first()


def _choices(spark: SparkSession, sink: str) -> dict[int, Row]:
    try:
        return {r.batch: r for r in spark.read.schema(_CHOICE).parquet(f"{sink}/_choices/*").collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def start_scoring_with_new_checkpoints(
    files: DataFrame,
    tables: Callable[[], tuple[DataFrame, DataFrame]],
    sink: str,
    checkpoint: str,
    saved: DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the class of each decodable file to ``sink``, with the checkpoint that scored it.

    ``files`` is a stream of image rows.  ``tables`` reads the checkpoint and
    run tables; it is called for every micro-batch, so a new checkpoint is
    taken up without a restart, for the files that arrive after it.  Incomplete
    and non-finite checkpoints are never used.  Files that arrive before any
    valid one wait under ``sink``, and are scored with the first; ``saved``, a
    stream of the checkpoint table, wakes the query for that even if no file
    arrives.

    Each micro-batch notes its checkpoint before it scores and writes a folder
    of its own, so a batch that is run again after a stop gives the same rows.
    Read the result with ``read_scores``.
    """
    spark = files.sparkSession
    rows = files.select("file_id", "image")
    if saved is not None:
        wake = (F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema)
        rows = rows.unionByName(saved.select(*wake))

    def write(batch: DataFrame, batch_id: int) -> None:
        choices, (params, runs) = _choices(spark, sink), tables()
        if batch_id not in choices:
            now = current_checkpoint(params, runs)
            choice = (batch_id, now.run_id if now else None, now.step if now else None)
            spark.createDataFrame([choice], _CHOICE).coalesce(1).write.mode("overwrite").parquet(f"{sink}/_choices/{batch_id}")
            choices[batch_id] = Row("batch", "run_id", "step")(*choice)
        chosen, images = choices[batch_id], batch.filter(F.col("file_id").isNotNull())
        if chosen.run_id is None:
            images.write.mode("overwrite").parquet(f"{sink}/_waiting/{batch_id}")
            return
        waited = [b for b, c in choices.items() if c.run_id is None and b < batch_id]
        if waited and batch_id == min(b for b, c in choices.items() if c.run_id is not None):
            images = images.unionByName(spark.read.schema(images.schema).parquet(*(f"{sink}/_waiting/{b}" for b in waited)))
        net = P.load_network(params, runs, chosen.run_id, chosen.step)
        crop = runs.filter(F.col("run_id") == chosen.run_id).first().crop
        named = images.withColumn("path", relative_path(F.col("image.origin")))
        scored = predict(spark, scale_pixels(prepared_pixels(named, 64 if crop == 64 else 256, more=["path"])), net)
        scored.select(
            "file_id", "path", F.lit(chosen.run_id).cast("bigint").alias("run_id"), F.lit(chosen.step).cast("bigint").alias("step"),
            "prediction", F.get("probability", "prediction").alias("confidence"),
        ).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_scores(spark: SparkSession, sink: str) -> DataFrame:
    """What has been scored so far; no rows before the first checkpoint."""
    try:
        return spark.read.schema(SCORES).parquet(f"{sink}/batch=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCORES)
