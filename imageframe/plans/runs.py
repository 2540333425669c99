"""Training-run jobs: step-log compaction and curves, metric files and run comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.operators import runlog
from imageframe.operators.reports import (
    accuracy_wide,
    aligned_loss_curves,
    best_run,
    loss_leaders,
    results_to_accuracy,
    without_last_points,
)
from imageframe.session import fresh_dir
from imageframe.sources.metric_files import curve_lines, latest_points, metric_quarantine, parse_metric_lines
from imageframe.sources.snapshots import commit_snapshot, latest_snapshot
from imageframe.sources.tables import read_table, write_table

#: Loss-curve spacing of the short (wide-network) runs and the epoch length of the long ones.
FIRST_EVERY = 197
BLOCK_EVERY = 1978

# DuckDB text of the compaction rule shared by the reference SQL below.
COMPACTION_CTE = """
compacted AS (
  SELECT run_id, step, w.attempt AS attempt, w.loss AS loss, w.logged_at AS logged_at
  FROM (
    SELECT run_id, step,
           arg_max({'attempt': attempt, 'loss': loss, 'logged_at': logged_at}, k) AS w
    FROM (SELECT *, (attempt, logged_at,
                     CASE WHEN loss IS NULL THEN 0 WHEN isnan(loss) THEN 2 ELSE 1 END,
                     coalesce(CASE WHEN isnan(loss) THEN NULL ELSE loss END, 0)) AS k
          FROM step_log)
    GROUP BY run_id, step
  )
)"""

STEP_LOG_COMPACTION_SQL = f"WITH {COMPACTION_CTE} SELECT * FROM compacted"

LOSS_HISTORY_FIRST_SQL = f"""WITH {COMPACTION_CTE}
SELECT run_id, step // 197 AS point, step, loss FROM compacted WHERE step % 197 = 0"""

LOSS_HISTORY_LAST_SQL = f"""WITH {COMPACTION_CTE}
SELECT run_id, (step + 1) // 1978 - 1 AS point, step, loss FROM compacted
WHERE (step + 1) % 1978 = 0"""

LOSS_HISTORY_EPOCH_MEAN_SQL = f"""WITH {COMPACTION_CTE}
SELECT run_id, step // 1978 AS point, count(*)::BIGINT AS n_steps,
       count(loss)::BIGINT AS n_loss, avg(loss) AS loss
FROM compacted GROUP BY run_id, step // 1978"""

RESTART_OVERLAP_REPORT_SQL = """
WITH per_step AS (
  SELECT run_id, step, count(DISTINCT attempt) AS n_att, max(attempt) AS max_att,
         count(*) - count(DISTINCT (attempt, logged_at, loss)) AS copies
  FROM step_log GROUP BY run_id, step
)
SELECT run_id, count(*) FILTER (WHERE n_att >= 2)::BIGINT AS n_relogged,
       min(step) FILTER (WHERE n_att >= 2) AS first_relogged,
       max(step) FILTER (WHERE n_att >= 2) AS last_relogged,
       max(max_att) AS max_attempt, sum(copies)::BIGINT AS n_copies
FROM per_step GROUP BY run_id HAVING count(*) FILTER (WHERE n_att >= 2) > 0"""

RUN_LOSS_SUMMARY_SQL = f"""WITH {COMPACTION_CTE},
s AS (
  SELECT run_id, count(*)::BIGINT AS n_steps, min(step) AS first_step, max(step) AS last_step,
         arg_min(step, (loss, step)) FILTER (WHERE isfinite(loss)) AS lowest_step,
         min(loss) FILTER (WHERE isfinite(loss)) AS lowest_loss
  FROM compacted GROUP BY run_id
)
SELECT s.run_id, r.name, s.n_steps, s.first_step,
       (SELECT c.loss FROM compacted c WHERE c.run_id = s.run_id AND c.step = s.first_step) AS first_loss,
       s.lowest_step, s.lowest_loss, s.last_step,
       (SELECT c.loss FROM compacted c WHERE c.run_id = s.run_id AND c.step = s.last_step) AS last_loss
FROM s LEFT JOIN runs r USING (run_id)"""

FIRST_NONFINITE_STEP_SQL = f"""WITH {COMPACTION_CTE},
nf AS (
  SELECT run_id, min(step) AS step, count(*)::BIGINT AS n_nonfinite
  FROM compacted WHERE isnan(loss) OR isinf(loss) GROUP BY run_id
)
SELECT nf.run_id, nf.step,
       (SELECT CASE WHEN isnan(c.loss) THEN 'nan' WHEN c.loss > 0 THEN 'inf' ELSE '-inf' END
        FROM compacted c WHERE c.run_id = nf.run_id AND c.step = nf.step) AS kind,
       (SELECT max(c.step) FROM compacted c
        WHERE c.run_id = nf.run_id AND c.step < nf.step AND isfinite(c.loss)) AS last_finite_step,
       nf.n_nonfinite
FROM nf"""

# DuckDB text of the metric-file parse.
METRIC_PARSE_CTE = r"""
metric_body AS (
  SELECT *, regexp_replace(line, '\r\z', '') AS body FROM metric_lines
), metric_parsed AS (
  SELECT line_id, run_id, file,
         TRY_CAST(regexp_extract(body, '^([0-9]+),', 1) AS BIGINT) AS point,
         CASE WHEN lower(regexp_extract(body, ',(.*)$', 1)) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE
              WHEN lower(regexp_extract(body, ',(.*)$', 1)) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE
              WHEN lower(regexp_extract(body, ',(.*)$', 1)) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE
              ELSE TRY_CAST(regexp_extract(body, ',(.*)$', 1) AS DOUBLE) END AS value
  FROM metric_body
  WHERE line_no > 0
    AND regexp_full_match(body, '[0-9]+,([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i)[+-]?(nan|inf|infinity))')
)"""

METRIC_FILES_INGEST_SQL = f"WITH {METRIC_PARSE_CTE} SELECT * FROM metric_parsed"

RUN_RESULTS_CTE = f"""{METRIC_PARSE_CTE},
results AS (
  SELECT m.run_id, r.name, r.preset, r.optimizer,
         CASE m.point WHEN 0 THEN 'val' ELSE 'test' END AS split,
         CASE WHEN r.result_unit = 'count' THEN m.value / 450 ELSE m.value END AS accuracy
  FROM metric_parsed m JOIN runs r USING (run_id)
  WHERE m.file = 'result' AND m.point IN (0, 1)
)"""

RUN_RESULTS_REPORT_SQL = f"WITH {RUN_RESULTS_CTE} SELECT * FROM results"

ACCURACY_WIDE_TABLE_SQL = f"""WITH {RUN_RESULTS_CTE}
SELECT preset, optimizer, count(DISTINCT run_id)::BIGINT AS n_runs,
       avg(accuracy) FILTER (WHERE split = 'val') AS val,
       avg(accuracy) FILTER (WHERE split = 'test') AS test
FROM results WHERE NOT isnan(accuracy) GROUP BY preset, optimizer"""

BEST_RUN_PER_CONFIG_SQL = f"""WITH {RUN_RESULTS_CTE},
per_run AS (
  SELECT run_id, preset, optimizer,
         max(accuracy) FILTER (WHERE split = 'test') AS test,
         max(accuracy) FILTER (WHERE split = 'val') AS val
  FROM results WHERE NOT isnan(accuracy) GROUP BY run_id, preset, optimizer
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY preset, optimizer ORDER BY test DESC, run_id) AS rn,
         count(*) OVER (PARTITION BY preset, optimizer) AS n_runs
  FROM per_run WHERE test IS NOT NULL
)
SELECT preset, optimizer, run_id, (SELECT lr FROM runs WHERE runs.run_id = ranked.run_id) AS lr,
       test, val, n_runs::BIGINT AS n_runs
FROM ranked WHERE rn = 1"""

LOSS_CURVE_REPORT_SQL = f"""WITH {METRIC_PARSE_CTE},
curves AS (
  SELECT m.run_id, r.preset, r.optimizer, r.log_mode, m.point, m.value,
         max(m.point) OVER (PARTITION BY m.run_id) AS last_point
  FROM metric_parsed m JOIN runs r USING (run_id) WHERE m.file = 'loss'
)
SELECT preset, optimizer, point,
       count(DISTINCT run_id) FILTER (WHERE isfinite(value))::BIGINT AS n_runs,
       avg(value) FILTER (WHERE isfinite(value)) AS mean_loss
FROM curves WHERE NOT (log_mode = 'first' AND point = last_point)
GROUP BY preset, optimizer, point"""


# DuckDB text that leaves one line for each point of a metric file.
LATEST_POINTS_CTE = f"""{METRIC_PARSE_CTE},
latest AS (
  SELECT p.run_id, p.file, p.point, arg_max(p.value, (l.line_no, l.line_id)) AS value
  FROM metric_parsed p JOIN metric_lines l USING (line_id) GROUP BY p.run_id, p.file, p.point
)"""

LOSS_LEADER_BY_POINT_SQL = f"""WITH {LATEST_POINTS_CTE},
curves AS (
  SELECT r.log_every, l.run_id, l.point, l.value AS loss,
         row_number() OVER (PARTITION BY l.run_id ORDER BY l.point DESC) AS place,
         (r.log_mode = 'first')::INT + (r.ended_at IS NULL)::INT AS dropped
  FROM latest l JOIN runs r USING (run_id) WHERE l.file = 'loss'
)
SELECT log_every, point, count(*)::BIGINT AS n_runs, arg_min(run_id, (loss, run_id)) AS run_id, min(loss) AS loss
FROM curves WHERE place > dropped AND isfinite(loss) GROUP BY log_every, point"""


def load_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.compact_steps(read_table(spark, data_dir, "step_log"))


def merge_step_log(spark: SparkSession, new_rows: DataFrame, table_dir: str) -> DataFrame:
    """Upsert raw step rows into the compacted history table at ``table_dir``.

    The table is a series of committed snapshots; each merge writes the next
    one, so a stopped merge leaves the previous history in force.
    """
    history = latest_snapshot(spark, table_dir)
    merged = runlog.merge_compacted(history, new_rows)
    commit_snapshot(spark, merged, table_dir)
    return latest_snapshot(spark, table_dir).select(*runlog.STEP_COLUMNS)


def step_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the step log into a history table, merging it twice to show the rerun is a no-op."""
    steps = read_table(spark, data_dir, "step_log")
    table_dir = fresh_dir(spark, "step-history")
    merge_step_log(spark, steps, table_dir)
    return merge_step_log(spark, steps, table_dir)


def loss_history_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses at every 197th step of every run."""
    return runlog.loss_every(load_compacted(spark, data_dir), FIRST_EVERY)


def loss_history_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss at the last step of every 1,978-step block of every run."""
    return runlog.loss_block_last(load_compacted(spark, data_dir), BLOCK_EVERY)


def loss_history_epoch_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean loss of every 1,978-step block of every run."""
    return runlog.loss_block_mean(load_compacted(spark, data_dir), BLOCK_EVERY)


def run_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, lowest and last loss of each run, named from the runs table."""
    summary = runlog.loss_summary(load_compacted(spark, data_dir))
    runs = read_table(spark, data_dir, "runs").select("run_id", "name")
    return summary.join(runs, "run_id", "left").select(
        "run_id", "name", "n_steps", "first_step", "first_loss", "lowest_step", "lowest_loss",
        "last_step", "last_loss",
    )


def first_nonfinite_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """First non-finite step of each diverged run and the last finite step before it."""
    return runlog.first_nonfinite(load_compacted(spark, data_dir))


def restart_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restarted runs with the range of re-logged steps and the count of exact copies."""
    return runlog.restart_overlap(read_table(spark, data_dir, "step_log"))


# ------------------------------------------------------------------ metric files


def metric_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all runs' loss and result files; write the parsed table and the quarantine."""
    lines = read_table(spark, data_dir, "metric_lines")
    out = fresh_dir(spark, "metric-files")
    write_table(parse_metric_lines(lines), f"{out}/metrics")
    write_table(metric_quarantine(lines), f"{out}/metric_quarantine")
    return spark.read.parquet(f"{out}/metrics")


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = parse_metric_lines(read_table(spark, data_dir, "metric_lines"))
    return results_to_accuracy(metrics, read_table(spark, data_dir, "runs"))


def run_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of every run: counts over 450, fractions as given."""
    return _results(spark, data_dir)


def accuracy_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean validation and test accuracy per preset and optimizer."""
    return accuracy_wide(_results(spark, data_dir))


def best_run_per_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run with the best test accuracy per preset and optimizer."""
    runs = read_table(spark, data_dir, "runs")
    return best_run(_results(spark, data_dir), runs)


def loss_curve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved loss curves aligned on point and averaged per preset and optimizer."""
    metrics = parse_metric_lines(read_table(spark, data_dir, "metric_lines"))
    return aligned_loss_curves(metrics, read_table(spark, data_dir, "runs"))


def loss_leader_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which run leads at each point of the saved loss curves; writes the shortened curves.

    A curve logged in ``first`` mode loses its last point, and so does that of
    a run that has not ended, since its last line may be cut short.
    """
    runs = read_table(spark, data_dir, "runs").select("run_id", "log_every", "log_mode", "ended_at")
    points = latest_points(read_table(spark, data_dir, "metric_lines")).filter(F.col("file") == "loss")
    curves = points.join(runs, "run_id").withColumnRenamed("value", "loss")
    dropped = (F.col("log_mode") == "first").cast("int") + F.col("ended_at").isNull().cast("int")
    curves = without_last_points(curves, dropped, 2).select("run_id", "log_every", "point", "loss")
    path = write_table(curves, fresh_dir(spark, "shortened-curves"))
    return loss_leaders(spark.read.schema(curves.schema).parquet(path))


def compare_runs(spark: SparkSession, lines: DataFrame, runs: DataFrame, out_dir: str) -> DataFrame:
    """End-to-end comparison: parse metric files once, write every report, return accuracies."""
    write_table(metric_quarantine(lines), f"{out_dir}/metric_quarantine")
    write_table(parse_metric_lines(lines), f"{out_dir}/metrics")
    metrics = spark.read.parquet(f"{out_dir}/metrics")
    results = results_to_accuracy(metrics, runs)
    write_table(results, f"{out_dir}/accuracy")
    results = spark.read.parquet(f"{out_dir}/accuracy")
    write_table(accuracy_wide(results), f"{out_dir}/accuracy_wide")
    write_table(aligned_loss_curves(metrics, runs), f"{out_dir}/loss_curves")
    return results


def run_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all runs: quarantine, accuracy table, wide table and aligned curves."""
    lines = read_table(spark, data_dir, "metric_lines")
    runs = read_table(spark, data_dir, "runs")
    return compare_runs(spark, lines, runs, fresh_dir(spark, "run-comparison"))


#: Loss curve kind -> steps between its points.
CURVE_STEPS = {"first": 197, "last": 1_978, "mean": 1_978}


def export_loss_curves(spark: SparkSession, steps: DataFrame, runs: DataFrame, out_dir: str) -> DataFrame:
    """Write the loss curve of each run that has steps as an indexed CSV file, one folder per run.

    The curve kind follows ``runs.log_mode``.  A run too short for a point has
    a file with only the header.  Returns the written lines ``run_id, line_no,
    line``.
    """
    logged = runlog.compact_steps(steps).join(runs.select("run_id", "log_mode"), "run_id")
    write_table(logged, f"{out_dir}/steps", partition_by=["log_mode"])
    logged = spark.read.schema(logged.schema).parquet(f"{out_dir}/steps")
    curves = [
        runlog.loss_history(logged.filter(F.col("log_mode") == mode), every, mode) for mode, every in CURVE_STEPS.items()
    ]
    curve = curves[0].unionByName(curves[1]).unionByName(curves[2])
    lines = curve_lines(curve, keys=logged)
    write_table(lines, f"{out_dir}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{out_dir}/lines")
    (
        lines.repartition("run_id")
        .sortWithinPartitions("run_id", "line_no")
        .select("run_id", "line")
        .write.partitionBy("run_id")
        .text(f"{out_dir}/files")
    )
    return lines


def metrics_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's loss curve in the indexed CSV layout and return its lines."""
    steps = read_table(spark, data_dir, "step_log")
    runs = read_table(spark, data_dir, "runs")
    return export_loss_curves(spark, steps, runs, fresh_dir(spark, "loss-csv"))
