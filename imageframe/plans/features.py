"""Feature jobs over the 64-crop sample table with fixed formula weights.

These jobs give the feature operators a deterministic workload: the dense
projection uses W[i][j] = ((7i + 13j + ij) mod 17 - 8) / 16 and bias j/1009,
the filter bank W[o,0,u,v] = ((o+1)(u-2) + v - 2) / 25 with bias o/10.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.operators import features as feat
from imageframe.operators.metrics import split_scores
from imageframe.plans.dataset import sample_table

N_PIXELS = 1024
N_CLASSES = 50


def formula_filters() -> tuple[np.ndarray, np.ndarray]:
    """Six 5x5 test filters W[o,0,u,v] = ((o+1)(u-2) + v - 2) / 25 and bias o/10."""
    o = np.arange(6)[:, None, None]
    u = np.arange(5)[None, :, None]
    v = np.arange(5)[None, None, :]
    w = ((o + 1) * (u - 2) + v - 2) / 25.0
    return w.reshape(6, 1, 5, 5), np.arange(6) / 10.0


def projected(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = sample_table(spark, data_dir, 64).select("line_id", "split", "label", "data")
    w, b = feat.formula_weights(N_PIXELS, N_CLASSES)
    return feat.dense_features(samples, "data", w, b, out="logits")


def dense_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty formula class scores per sample."""
    return projected(spark, data_dir).select("line_id", "split", "label", "logits")


def relu_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rectified formula class scores."""
    df = feat.activate_features(projected(spark, data_dir), "logits", "relu", out="values")
    return df.select("line_id", "values")


def sigmoid_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic formula class scores."""
    df = feat.activate_features(projected(spark, data_dir), "logits", "sigmoid", out="values")
    return df.select("line_id", "values")


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = feat.activate_features(projected(spark, data_dir), "logits", "softmax", out="probability")
    return df.withColumn("prediction", feat.argmax(F.col("probability")))


def softmax_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and the top class from the formula scores."""
    return softmax_scores(spark, data_dir).select("line_id", "probability", "prediction")


def dense_softmax_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, correct predictions and mean log loss of the formula classifier."""
    scored = softmax_scores(spark, data_dir)
    return split_scores(scored, "probability", "prediction", "label", ["split"]).select(
        "split", "n", "correct", "log_loss"
    )


def conv_filter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """6x28x28 feature maps of the formula filter bank over every sample."""
    samples = sample_table(spark, data_dir, 64).select("line_id", "data")
    w, b = formula_filters()
    out = feat.conv_features(samples, "data", (1, 32, 32), w, b, out="data")
    return out.select("line_id", F.array(F.lit(6), F.lit(28), F.lit(28)).alias("shape"), "data")


def max_pool_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """2x2 max pooling of every sample to 1x16x16."""
    samples = sample_table(spark, data_dir, 64).select("line_id", "data")
    out = feat.pool_features(samples, "data", (1, 32, 32), 2)
    return out.select("line_id", F.array(F.lit(1), F.lit(16), F.lit(16)).alias("shape"), "data")


def dropout_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable inverted dropout (keep 0.5, seed 42) over the train samples."""
    samples = sample_table(spark, data_dir, 64, ["train"])
    out = feat.dropout_features(samples.select("line_id", "data"), "data", "line_id", 0.5, 42)
    return out.select("line_id", "data", "kept")
