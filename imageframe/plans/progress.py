"""What runs got out of their training data and their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.operators.reports import losses_by_epoch, without_last_points
from imageframe.operators.runlog import training_time
from imageframe.plans.runs import LATEST_POINTS_CTE
from imageframe.sources.metric_files import latest_points
from imageframe.sources.tables import read_table

#: Rows in one pass over the original training set: 1,978 steps of 32.
EPOCH_ROWS = 1978 * 32

LOSS_CURVES_BY_ROWS_SEEN_SQL = f"""WITH {LATEST_POINTS_CTE},
points AS (
  SELECT l.run_id, l.point, l.value AS loss, r.log_every::HUGEINT * r.batch_size AS spacing,
         CASE r.log_mode WHEN 'first' THEN (l.point::HUGEINT * r.log_every + 1) * r.batch_size
                         ELSE (l.point::HUGEINT + 1) * r.log_every * r.batch_size END AS since,
         r.log_mode = 'first' AND l.point = max(l.point) OVER (PARTITION BY l.run_id) AS dropped
  FROM latest l JOIN runs r USING (run_id) WHERE l.file = 'loss'
), epochs AS (
  SELECT run_id, unnest(range(((since - 1) // {EPOCH_ROWS} + 1)::BIGINT, ((since + spacing - 1) // {EPOCH_ROWS} + 1)::BIGINT)) AS epoch,
         point, loss
  FROM points WHERE NOT dropped
)
SELECT *, CASE WHEN isfinite(loss) THEN dense_rank() OVER (PARTITION BY epoch, isfinite(loss) ORDER BY loss) END::INT AS rank
FROM epochs"""

TRAINING_TIME_REPORT_SQL = """
WITH gaps AS (
  SELECT run_id, epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER (PARTITION BY run_id ORDER BY logged_at) AS gap
  FROM step_log
), times AS (
  SELECT run_id, coalesce(sum(gap) FILTER (WHERE gap <= 60000000), 0) / 1e6 AS train_seconds,
         coalesce(sum(gap) FILTER (WHERE gap > 60000000), 0) / 1e6 AS pause_seconds,
         count(*) FILTER (WHERE gap > 60000000)::BIGINT AS n_pauses
  FROM gaps GROUP BY run_id
), steps AS (
  SELECT run_id, count(DISTINCT step)::BIGINT AS n_steps, count(DISTINCT (step, attempt))::BIGINT AS n_trained
  FROM step_log GROUP BY run_id
)
SELECT run_id, name, n_steps, n_trained - n_steps AS n_repeated, train_seconds, pause_seconds, n_pauses,
       n_trained * batch_size / nullif(train_seconds, 0) AS rows_per_second
FROM steps JOIN times USING (run_id) LEFT JOIN runs USING (run_id)"""


def loss_curves_by_rows_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's loss after equal amounts of training data, with its rank among all runs.

    Runs log at different intervals and batch sizes, so points are placed by
    the rows trained on.  A curve of first losses lacks its last point, whose
    interval may be cut short.
    """
    runs = read_table(spark, data_dir, "runs").select("run_id", "log_every", "log_mode", "batch_size")
    points = latest_points(read_table(spark, data_dir, "metric_lines")).filter(F.col("file") == "loss")
    curves = points.join(runs, "run_id").withColumnRenamed("value", "loss")
    first = F.col("log_mode") == "first"
    curves = without_last_points(curves, first.cast("int"), 1)
    steps = F.expr("try_add(try_multiply(point, cast(log_every AS bigint)), cast(if(log_mode = 'first', 1, log_every) AS bigint))")
    batch = F.col("batch_size").cast("bigint")
    placed = curves.select(
        "run_id", "point", "loss", F.try_multiply(steps, batch).alias("since"), (F.col("log_every") * batch).alias("spacing")
    )
    return losses_by_epoch(placed, EPOCH_ROWS)


def training_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each run trained and stood still, what restarts repeated, and rows trained per second."""
    times = training_time(read_table(spark, data_dir, "step_log"))
    runs = read_table(spark, data_dir, "runs").select("run_id", "name", "batch_size")
    rows = (F.col("n_steps") + F.col("n_repeated")) * F.col("batch_size")
    return times.join(runs, "run_id", "left").select(
        "run_id", "name", "n_steps", "n_repeated", "train_seconds", "pause_seconds", "n_pauses",
        F.try_divide(rows.cast("double"), F.col("train_seconds")).alias("rows_per_second"),
    )
