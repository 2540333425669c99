"""Structured Streaming versions of the ingest and monitoring jobs.

Every function takes a streaming DataFrame (any source: files landing in a
folder, Kafka, a table) and starts a query writing to a sink folder with its
own checkpoint folder, and returns the running query (or queries).  Restarting
with the same checkpoint resumes where the stopped query left off.

* Manifest ingest, the image catalog and image scoring are stateless
  projections into Parquet file sinks, which are exactly-once: a restart never
  writes a file twice.
* Step de-duplication checks each micro-batch against the rows already in the
  sink (partition-pruned to the batch's days), so copies are dropped however
  late they arrive and a replayed batch adds nothing twice.
* Loss windows are event-time windows with a watermark; a window is appended
  once the watermark passes its end.
* Non-finite alerts and run progress are streaming aggregates per run, merged
  into a table with one row for each run.

Rows whose ``run_id`` is null are heartbeats: they only advance event time
(they close windows) and never reach a sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from imageframe.functions.network import Network
from imageframe.operators.prepare import prepared_pixels, scale_pixels
from imageframe.operators.runlog import STEP_COLUMNS, is_finite, is_nonfinite, nonfinite_kind
from imageframe.operators.scoring import predict
from imageframe.sources.images import image_catalog, relative_path
from imageframe.sources.manifest import clean_manifest, quarantined_lines
from imageframe.sources.snapshots import commit_snapshot, latest_snapshot

#: Event-time tolerance for late step-log rows.
LATE_TOLERANCE = "6 hours"
WINDOW = "10 minutes"


def _after_watermark(condition) -> "F.Column":
    """A filter the optimizer keeps above the watermark, so every row still moves event time.

    Catalyst pushes deterministic filter conjuncts below the watermark node,
    where they would hide heartbeats from it.  Guarding the condition with an
    always-true non-deterministic test makes it one non-deterministic
    predicate, which is never pushed down.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), condition).otherwise(F.lit(False))


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by=None, trigger=None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)


def start_manifest_ingest(
    lines: DataFrame, clean_sink: str, quarantine_sink: str, checkpoint_root: str, trigger=None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse streamed manifest lines into the clean sink and the quarantine sink."""
    clean = _file_sink(clean_manifest(lines), clean_sink, f"{checkpoint_root}/clean", trigger=trigger)
    bad = _file_sink(
        quarantined_lines(lines), quarantine_sink, f"{checkpoint_root}/quarantine", trigger=trigger
    )
    return clean, bad


def start_image_catalog(files: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Catalog streamed image rows (undecodable files kept as flagged rows)."""
    return _file_sink(image_catalog(files), sink, checkpoint, trigger=trigger)


def start_image_scoring(
    files: DataFrame, net: Network, crop: int, sink: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Classify streamed image rows: ``file_id, path, prediction, confidence`` of each decodable file."""
    named = files.withColumn("path", relative_path(F.col("image.origin")))
    samples = scale_pixels(prepared_pixels(named, crop, more=["path"]))
    confidence = F.get("probability", "prediction").alias("confidence")
    scored = predict(files.sparkSession, samples, net).select("file_id", "path", "prediction", confidence)
    return _file_sink(scored, sink, checkpoint, trigger=trigger)


# ---------------------------------------------------------------- step de-dup


def _dedup_batch(spark: SparkSession, sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("run_id").isNotNull()).select(*STEP_COLUMNS).dropDuplicates()
        rows = rows.withColumn("day", F.to_date("logged_at"))
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        if not days:
            return
        try:
            existing = spark.read.parquet(sink).filter(F.col("day").isin(days))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            existing = None
        if existing is not None:
            keys = [c for c in STEP_COLUMNS if c != "loss"]
            cond = [rows[c] == existing[c] for c in keys] + [rows["loss"].eqNullSafe(existing["loss"])]
            cond.append(rows["day"] == existing["day"])
            rows = rows.join(existing, cond, "left_anti")
        rows.write.mode("append").partitionBy("day").parquet(sink)

    return write


def start_step_dedup(steps: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append each distinct step row once: copies within a batch and against the sink are dropped.

    The sink is partitioned by the day of ``logged_at``; a micro-batch reads
    only the days it touches, so the check stays small as the sink grows.
    """
    spark = steps.sparkSession
    writer = steps.writeStream.foreachBatch(_dedup_batch(spark, sink)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# ---------------------------------------------------------------- loss windows


def loss_windows(steps: DataFrame, tolerance: str = LATE_TOLERANCE, width: str = WINDOW) -> DataFrame:
    """Per run and event-time window: rows, finite rows and mean finite loss."""
    watermarked = steps.withWatermark("logged_at", tolerance)
    real = watermarked.filter(_after_watermark(F.col("run_id").isNotNull()))
    finite = is_finite(F.col("loss"))
    return (
        real.groupBy("run_id", F.window("logged_at", width))
        .agg(
            F.count("*").alias("n"),
            F.count_if(finite).alias("n_finite"),
            F.avg(F.when(finite, F.col("loss"))).alias("mean_loss"),
        )
        .select("run_id", F.col("window.start").alias("window_start"), "n", "n_finite", "mean_loss")
    )


def start_loss_windows(steps: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append each finalized ten-minute window of every run to the sink."""
    return _file_sink(loss_windows(steps), sink, checkpoint, trigger=trigger)


# ---------------------------------------------------------------- alerts


def nonfinite_alerts(steps: DataFrame) -> DataFrame:
    """Per run, the non-finite row of the smallest step (then earliest, then of the highest attempt)."""
    bad = steps.filter(F.col("run_id").isNotNull() & is_nonfinite(F.col("loss")))
    first = F.struct("step", "logged_at", (-F.col("attempt")).alias("order"), nonfinite_kind(F.col("loss")).alias("kind"))
    return bad.groupBy("run_id").agg(F.min(first).alias("first")).select(
        "run_id", "first.step", (-F.col("first.order")).alias("attempt"), "first.logged_at", "first.kind"
    )


def _first_alert(rows: DataFrame) -> DataFrame:
    """Of a run's old and new alert, the one of the smaller step."""
    first = F.min(F.struct("step", "logged_at", (-F.col("attempt")).alias("order"), "attempt", "kind")).alias("first")
    return rows.groupBy("run_id").agg(first).select("run_id", "first.step", "first.attempt", "first.logged_at", "first.kind")


def start_nonfinite_alerts(steps: DataFrame, table_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep a table with one alert for each run that has logged a non-finite loss.

    A run's alert appears with its first such row.  If a smaller step arrives
    later, however late, it takes the place of the alert, so the table never
    holds two for a run.
    """
    return _start_table_by_run(nonfinite_alerts(steps), _first_alert, table_dir, checkpoint, trigger)


# ---------------------------------------------------------------- run progress


def run_progress(steps: DataFrame) -> DataFrame:
    """Per run: largest step with its compacted loss, latest logged_at, row count."""
    loss = F.col("loss")
    rank = F.when(loss.isNull(), 0).when(F.isnan(loss), 2).otherwise(1)
    key = F.struct(
        F.col("step"), F.col("attempt"), F.col("logged_at"), rank.alias("r"),
        F.coalesce(loss, F.lit(0.0)).alias("v"), loss.alias("loss"),
    )
    return (
        steps.filter(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(F.max(key).alias("last"), F.max("logged_at").alias("last_logged_at"), F.count("*").alias("n_rows"))
        .select(
            "run_id",
            F.col("last.step").alias("last_step"),
            F.col("last.loss").alias("last_loss"),
            "last_logged_at",
            "n_rows",
        )
    )


def _later_progress(rows: DataFrame) -> DataFrame:
    """Of a run's old and new progress, the one further on; ``new`` decides at the same step."""
    last = F.max(F.struct("last_step", "new", "last_loss")).alias("last")
    return rows.groupBy("run_id").agg(last, F.max("last_logged_at").alias("last_logged_at"), F.max("n_rows").alias("n_rows")).select(
        "run_id", "last.last_step", "last.last_loss", "last_logged_at", "n_rows"
    )


def start_run_progress(steps: DataFrame, table_dir: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep a progress table with one row per run, updated in place after every micro-batch."""
    return _start_table_by_run(run_progress(steps), _later_progress, table_dir, checkpoint, trigger)


def _merge_batch(spark: SparkSession, table_dir: str, merged: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("new", F.lit(1))
        current = latest_snapshot(spark, table_dir)
        if current is not None:
            rows = rows.unionByName(current.select(*batch.columns, F.lit(0).alias("new")))
        commit_snapshot(spark, merged(rows), table_dir)

    return write


def _start_table_by_run(
    state: DataFrame, merged: Callable[[DataFrame], DataFrame], table_dir: str, checkpoint: str, trigger
) -> StreamingQuery:
    """Keep a streaming aggregate by run as a table.

    The aggregate runs in update mode; ``merged`` makes one row of what the
    table and the batch (``new`` is 1) have for a run.  Merging a batch again
    changes nothing, so one that is run again after a stop is simply merged,
    and a stream with a new checkpoint can go on with an existing table.
    """
    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(_merge_batch(state.sparkSession, table_dir, merged))
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_table_by_run(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current table of progress or alerts, or None before the first batch."""
    return latest_snapshot(spark, table_dir)
