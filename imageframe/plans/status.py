"""The state of every training run, from its log, checkpoints and result file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.operators.reports import results_to_accuracy
from imageframe.operators.runlog import is_nonfinite
from imageframe.plans.runs import COMPACTION_CTE, LATEST_POINTS_CTE, load_compacted
from imageframe.plans.scoring import CHECKPOINT_CHECK_CTE, latest_finite_checkpoint
from imageframe.sources.metric_files import latest_points
from imageframe.sources.tables import read_table

RUN_STATUS_REPORT_SQL = f"""WITH {COMPACTION_CTE}, {CHECKPOINT_CHECK_CTE}, {LATEST_POINTS_CTE},
progress AS (
  SELECT run_id, count(*) AS n_steps, max(step) AS last_step,
         bool_or(coalesce(isnan(loss) OR isinf(loss), false)) AS diverged
  FROM compacted GROUP BY run_id
), saved AS (
  SELECT run_id, max(step) AS checkpoint_step FROM checked WHERE reason IS NULL GROUP BY run_id
)
SELECT r.run_id, r.name,
       CASE WHEN p.diverged THEN 'diverged' WHEN r.ended_at IS NOT NULL THEN 'finished' ELSE 'unfinished' END AS status,
       coalesce(p.n_steps, 0)::BIGINT AS n_steps, p.last_step, s.checkpoint_step,
       v.value / CASE r.result_unit WHEN 'count' THEN 450 ELSE 1 END AS val,
       t.value / CASE r.result_unit WHEN 'count' THEN 450 ELSE 1 END AS test
FROM runs r LEFT JOIN progress p USING (run_id) LEFT JOIN saved s USING (run_id)
LEFT JOIN latest v ON v.run_id = r.run_id AND v.file = 'result' AND v.point = 0
LEFT JOIN latest t ON t.run_id = r.run_id AND t.file = 'result' AND t.point = 1"""


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run: whether it finished or diverged, how far it came, what can be restored and its accuracies.

    A run without a log, checkpoint or result file still has its row.
    """
    runs = read_table(spark, data_dir, "runs")
    progress = load_compacted(spark, data_dir).groupBy("run_id").agg(
        F.count("*").alias("n_steps"),
        F.max("step").alias("last_step"),
        F.bool_or(is_nonfinite(F.col("loss"))).alias("diverged"),
    )
    saved = latest_finite_checkpoint(spark, data_dir).select("run_id", F.col("step").alias("checkpoint_step"))
    results = results_to_accuracy(latest_points(read_table(spark, data_dir, "metric_lines")), runs)
    scores = results.groupBy("run_id").agg(
        *(F.max(F.when(F.col("split") == split, F.col("accuracy"))).alias(split) for split in ("val", "test"))
    )
    ended = F.when(F.col("ended_at").isNotNull(), "finished").otherwise("unfinished")
    joined = runs.select("run_id", "name", "ended_at")
    for part in (progress, saved, scores):
        joined = joined.join(part, "run_id", "left")
    return joined.select(
        "run_id", "name", F.when(F.col("diverged"), "diverged").otherwise(ended).alias("status"),
        F.coalesce("n_steps", F.lit(0)).cast("bigint").alias("n_steps"), "last_step", "checkpoint_step", "val", "test",
    )
