"""Training jobs: full-batch steps of a dense softmax classifier and network training runs.

The dense softmax jobs start from the fixed formula weights
W[i][j] = ((7i + 13j + ij) mod 17 - 8) / 16, b[j] = j / 1009 over the 64-crop
train samples, so their results are exactly reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.functions.network import UpdateRule
from imageframe.operators.features import formula_weights
from imageframe.operators.training import full_batch_steps, weight_rows
from imageframe.plans.dataset import sample_table
from imageframe.session import fresh_dir

N_PIXELS = 1024
N_CLASSES = 50
FULL_BATCH_STEPS = 3


def train_samples(spark: SparkSession, data_dir: str, crop: int = 64) -> DataFrame:
    """The train rows of the sample table, written once so every step reads them back."""
    samples = sample_table(spark, data_dir, crop, ["train"])
    path = fresh_dir(spark, f"train-samples-{crop}")
    samples.select("line_id", "label", "data").write.parquet(path)
    return spark.read.parquet(path)


def _dense_steps(spark: SparkSession, data_dir: str, rule: UpdateRule, reduction: str) -> DataFrame:
    samples = train_samples(spark, data_dir)
    w, b = formula_weights(N_PIXELS, N_CLASSES)
    result = full_batch_steps(spark, samples, w, b, rule, FULL_BATCH_STEPS, reduction)
    return weight_rows(spark, result.weights, result.bias)


def sgd_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three full-batch steps w -= 1e-3 g (mean gradient)."""
    return _dense_steps(spark, data_dir, UpdateRule("sgd", lr=1e-3), "mean")


def ema_momentum_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three full-batch averaged-momentum steps with the wide-network settings (summed gradient)."""
    rule = UpdateRule("ema_momentum", lr=1e-4, momentum=0.9, reg=3e-5)
    return _dense_steps(spark, data_dir, rule, "sum")


def momentum_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three full-batch heavy-ball steps v = 0.9 v + g, w -= 1e-4 v."""
    return _dense_steps(spark, data_dir, UpdateRule("momentum", lr=1e-4, momentum=0.9), "mean")


def decayed_momentum_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three full-batch steps v = 0.9 v - g 1e-4 / (1 + 1e-6 t), w += v."""
    rule = UpdateRule("decayed_momentum", lr=1e-4, momentum=0.9, decay=1e-6)
    return _dense_steps(spark, data_dir, rule, "mean")


#: A step size far past stability: the logits overflow within a few steps.
DIVERGENT_LR = 1e306
GUARDED_MAX_STEPS = 20


def nan_guarded_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense softmax training with a divergent step size, stopped at the first non-finite loss.

    Returns the last finite model's parameters, with the loss history and the
    reason for stopping as columns ``steps_done``, ``last_loss`` and ``stopped``.
    """
    samples = train_samples(spark, data_dir)
    w, b = formula_weights(N_PIXELS, N_CLASSES)
    rule = UpdateRule("sgd", lr=DIVERGENT_LR)
    result = full_batch_steps(
        spark, samples, w, b, rule, GUARDED_MAX_STEPS, "mean", stop_on_nonfinite=True
    )
    finite = [x for x in result.losses if x == x and abs(x) != float("inf")]
    done = len(result.losses) - (1 if result.stopped else 0)
    return weight_rows(spark, result.weights, result.bias).select(
        "*",
        F.lit(done).alias("steps_done"),
        F.lit(finite[-1] if finite else None).cast("double").alias("last_loss"),
        F.lit(result.stopped).cast("string").alias("stopped"),
    )
