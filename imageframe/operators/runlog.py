"""Training step logs: compaction, loss curves and run summaries.

A step log has one row per logged step (``run_id, step, attempt, loss,
logged_at``) in arrival order, with restarts (a second attempt re-logging
steps), exact copies, late rows and non-finite losses.  Every operator here
is a ``groupBy`` with partial aggregation or a narrow filter, keyed by
``(run_id, step)`` or ``(run_id, block)``, so a long run with many rows is
spread over many tasks rather than held by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP_COLUMNS = ["run_id", "step", "attempt", "loss", "logged_at"]
#: Into how many parts the steps of each run are split for a join.
SALTS = 64


def is_nonfinite(loss: Column) -> Column:
    """True for NaN, +inf or -inf; null for a null loss."""
    return F.isnan(loss) | (loss == float("inf")) | (loss == float("-inf"))


def is_finite(loss: Column) -> Column:
    """True for a non-null, finite loss."""
    return loss.isNotNull() & ~F.isnan(loss) & (F.abs(loss) != float("inf"))


def nonfinite_kind(loss: Column) -> Column:
    return (
        F.when(F.isnan(loss), F.lit("nan"))
        .when(loss == float("inf"), F.lit("inf"))
        .when(loss == float("-inf"), F.lit("-inf"))
    )


def compact_steps(steps: DataFrame) -> DataFrame:
    """One row per (run_id, step): highest attempt, then latest logged_at, then largest loss.

    The winner is the maximum of an ordering struct: attempt, logged_at, then
    the loss ranked null < number < NaN, then its value.  ``max`` combines
    map-side, so only one row per key and task is shuffled.
    """
    loss = F.col("loss")
    loss_rank = F.when(loss.isNull(), 0).when(F.isnan(loss), 2).otherwise(1)
    key = F.struct(
        "attempt", "logged_at", loss_rank.alias("r"), F.coalesce(loss, F.lit(0.0)).alias("v"), "loss"
    )
    best = F.max(key).alias("best")
    return steps.groupBy("run_id", "step").agg(best).select(
        "run_id", "step", "best.attempt", "best.loss", "best.logged_at"
    )


def merge_compacted(history: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Upsert new raw rows into a compacted history by (run_id, step) with the same rule.

    Compaction is idempotent and the rule is a maximum, so merging the same
    rows again, or any part of them, leaves the history unchanged.
    """
    rows = new_rows.select(*STEP_COLUMNS)
    if history is not None:
        rows = history.select(*STEP_COLUMNS).unionByName(rows)
    return compact_steps(rows)


def loss_every(compacted: DataFrame, every: int) -> DataFrame:
    """Curve of the losses at every ``every``-th step (step mod every = 0); point = step div every."""
    return compacted.filter(F.pmod("step", F.lit(every)) == 0).select(
        "run_id", F.floor(F.col("step") / every).cast("bigint").alias("point"), "step", "loss"
    )


def loss_block_last(compacted: DataFrame, every: int) -> DataFrame:
    """Curve of the loss at the last step of every ``every``-step block."""
    return compacted.filter(F.pmod(F.col("step") + 1, F.lit(every)) == 0).select(
        "run_id",
        (F.floor((F.col("step") + 1) / every) - 1).cast("bigint").alias("point"),
        "step",
        "loss",
    )


def loss_block_mean(compacted: DataFrame, every: int) -> DataFrame:
    """Mean of the non-null losses of every ``every``-step block (NaN propagates)."""
    return (
        compacted.groupBy("run_id", F.floor(F.col("step") / every).cast("bigint").alias("point"))
        .agg(
            F.count("*").alias("n_steps"),
            F.count("loss").alias("n_loss"),
            F.avg("loss").alias("loss"),
        )
    )


def loss_history(compacted: DataFrame, every: int, mode: str) -> DataFrame:
    """Reduce per-step losses to a curve ``run_id, point, loss`` by ``first``, ``last`` or ``mean``."""
    if mode == "first":
        return loss_every(compacted, every).select("run_id", "point", "loss")
    if mode == "last":
        return loss_block_last(compacted, every).select("run_id", "point", "loss")
    if mode == "mean":
        return loss_block_mean(compacted, every).select("run_id", "point", "loss")
    raise ValueError(f"unknown loss curve mode {mode!r}")


def loss_summary(compacted: DataFrame) -> DataFrame:
    """Per run: step count; first, lowest finite and last loss with their steps."""
    finite = is_finite(F.col("loss"))
    low = F.min(F.when(finite, F.struct("loss", "step"))).alias("low")
    return compacted.groupBy("run_id").agg(
        F.count("*").alias("n_steps"),
        F.min("step").alias("first_step"),
        F.min_by("loss", "step").alias("first_loss"),
        low,
        F.max("step").alias("last_step"),
        F.max_by("loss", "step").alias("last_loss"),
    ).select(
        "run_id",
        "n_steps",
        "first_step",
        "first_loss",
        F.col("low.step").alias("lowest_step"),
        F.col("low.loss").alias("lowest_loss"),
        "last_step",
        "last_loss",
    )


def first_nonfinite(compacted: DataFrame) -> DataFrame:
    """Per diverged run: first non-finite step, its kind, last finite step before it, count."""
    bad = is_nonfinite(F.col("loss"))
    firsts = (
        compacted.filter(bad)
        .groupBy("run_id")
        .agg(F.min(F.struct("step", "loss")).alias("first"), F.count("*").alias("n_nonfinite"))
        .select(
            "run_id",
            F.col("first.step").alias("step"),
            nonfinite_kind(F.col("first.loss")).alias("kind"),
            "n_nonfinite",
        )
    )
    finite = compacted.filter(is_finite(F.col("loss"))).select(
        "run_id", F.col("step").alias("f_step"), F.pmod("step", F.lit(SALTS)).cast("int").alias("salt")
    )
    # A run may hold much of the log, so its steps meet its one row in several tasks.
    salted = firsts.select("run_id", "step", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    before = (
        finite.join(salted, ["run_id", "salt"])
        .filter(F.col("f_step") < F.col("step"))
        .groupBy("run_id")
        .agg(F.max("f_step").alias("last_finite_step"))
    )
    return firsts.join(before, "run_id", "left").select(
        "run_id", "step", "kind", "last_finite_step", "n_nonfinite"
    )


def restart_overlap(steps: DataFrame) -> DataFrame:
    """Runs that re-logged steps under another attempt, with the range and copy count.

    One aggregation over all columns gives exact copies (Spark groups NaN with
    NaN and null with null); a second per (run_id, step) counts attempts.
    """
    distinct_rows = steps.groupBy(*STEP_COLUMNS).agg(F.count("*").alias("c"))
    per_step = distinct_rows.groupBy("run_id", "step").agg(
        F.countDistinct("attempt").alias("n_attempts"),
        F.max("attempt").alias("max_attempt"),
        F.sum(F.col("c") - 1).alias("copies"),
    )
    per_run = per_step.groupBy("run_id").agg(
        F.count_if(F.col("n_attempts") >= 2).alias("n_relogged"),
        F.min(F.when(F.col("n_attempts") >= 2, F.col("step"))).alias("first_relogged"),
        F.max(F.when(F.col("n_attempts") >= 2, F.col("step"))).alias("last_relogged"),
        F.max("max_attempt").alias("max_attempt"),
        F.sum("copies").cast("bigint").alias("n_copies"),
    )
    return per_run.filter(F.col("n_relogged") > 0)


def training_time(steps: DataFrame, pause: int = 60) -> DataFrame:
    """Per run: seconds of training and standing still, pauses, distinct steps and those trained again.

    The time between two rows that follow each other in ``logged_at`` is a
    pause if it is over ``pause`` seconds.  Rows are first compared within each
    hour, then the ends of the hours with each other, so that a long run is
    never sorted in one task.
    """
    at, hour = F.unix_micros("logged_at"), Window.partitionBy("run_id", "hour").orderBy("at")
    rows = steps.select("run_id", F.date_trunc("hour", "logged_at").alias("hour"), at.alias("at"))
    gap, limit = F.col("gap"), pause * 1_000_000

    def summed(gaps: DataFrame, *keys: str) -> DataFrame:
        return gaps.groupBy(*keys).agg(
            F.min("first").alias("first"), F.max("last").alias("last"),
            *(F.coalesce(F.sum(F.when(kind, gap)), F.lit(0)).alias(name) for name, kind in (("trained", gap <= limit), ("paused", gap > limit))),
            F.count_if(gap > limit).alias("pauses"),
        )

    within = summed(rows.select("run_id", "hour", F.col("at").alias("first"), F.col("at").alias("last"), (F.col("at") - F.lag("at").over(hour)).alias("gap")), "run_id", "hour")
    ends = within.withColumn("gap", F.col("first") - F.lag("last").over(Window.partitionBy("run_id").orderBy("hour")))
    between = summed(ends.select("run_id", "first", "last", "gap"), "run_id").drop("first", "last")
    total = within.groupBy("run_id").agg(*(F.sum(c).alias(f"{c}_within") for c in ("trained", "paused", "pauses")))
    attempts = steps.select("run_id", "step", "attempt").distinct().groupBy("run_id", "step").agg((F.count("*") - 1).alias("again"))
    counts = attempts.groupBy("run_id").agg(F.count("*").alias("n_steps"), F.sum("again").alias("n_repeated"))
    both = lambda c: F.col(c) + F.col(f"{c}_within")
    return counts.join(total, "run_id").join(between, "run_id").select(
        "run_id", "n_steps", "n_repeated", (both("trained") / 1e6).alias("train_seconds"),
        (both("paused") / 1e6).alias("pause_seconds"), both("pauses").alias("n_pauses"),
    )
