"""Small exact cases of the pixel, tensor, hash and update kernels."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from imageframe.functions import kernels as K
from imageframe.functions import network as N
from imageframe.functions import tensor as T
from imageframe.functions.hashing import seeded_hash
from imageframe.operators import features as feat
from imageframe.operators import runlog

G = np.arange(16).reshape(4, 4)


def test_gray_of_pure_channels():
    bgr = np.array([255, 0, 0, 0, 255, 0, 0, 0, 255], dtype=np.uint8)
    assert K.to_gray(bgr, 1, 3, 3).reshape(-1).tolist() == [29, 150, 76]


def test_gray_ignores_alpha():
    bgra = np.array([255, 0, 0, 7, 0, 255, 0, 200], dtype=np.uint8)
    assert K.to_gray(bgra, 1, 2, 4).reshape(-1).tolist() == [29, 150]


@pytest.mark.parametrize("size", [2, 3])
def test_center_crop_small_sizes(size):
    assert K.center_crop(G, size).tolist() == [[5, 6], [9, 10]]


def test_center_crop_clamps_to_image():
    assert K.center_crop(G, 6).tolist() == G.tolist()


def test_resize_rows():
    assert K.resize_cubic(np.array([[0, 32, 64, 96]]), 1, 2).tolist() == [[13, 83]]
    assert K.resize_cubic(np.array([[0, 0, 255, 255]]), 1, 2).tolist() == [[0, 255]]


def test_resize_64_to_32_uses_fixed_taps():
    row = K.resample_matrix(64, 32)[5]
    nonzero = row[row != 0]
    assert np.allclose(nonzero, np.array([-3, 19, 19, -3]) / 32)


def test_layout_change():
    out = K.hwc_to_chw(np.array([1, 2, 3, 4, 5, 6]), 1, 2, 3)
    assert out.tolist() == [1, 4, 2, 5, 3, 6]


def test_conv_and_pool():
    x = G.reshape(1, 1, 4, 4).astype(float)
    y = K.conv2d(x, np.array([[[[1, 2], [3, 4]]]], dtype=float), np.array([1.0]))
    assert y[0, 0].tolist() == [[35, 45, 55], [75, 85, 95], [115, 125, 135]]
    assert K.max_pool(x, 2)[0, 0].tolist() == [[5, 7], [13, 15]]
    nine = np.arange(9, dtype=float).reshape(1, 1, 3, 3)
    assert K.max_pool(nine, 2)[0, 0].tolist() == [[4]]


def test_sigmoid_and_softmax():
    assert np.allclose(K.sigmoid(np.array([-2.0, 0.0, 2.0])), [0.119203, 0.5, 0.880797], atol=1e-6)
    expected = [0.090031, 0.244728, 0.665241]
    assert np.allclose(K.softmax(np.array([[1.0, 2, 3]])), expected, atol=1e-6)
    assert np.allclose(K.softmax(np.array([[1001.0, 1002, 1003]])), expected, atol=1e-6)
    assert np.all(np.isfinite(K.sigmoid(np.array([-1000.0, 1000.0]))))


def test_ema_momentum_one_step():
    rule = N.UpdateRule("ema_momentum", lr=0.1, momentum=0.9, reg=0.01)
    params, vel = {"w": np.array([1.0])}, {}
    rule.step(params, {"w": np.array([2.0])}, vel, 0)
    assert vel["w"][0] == pytest.approx(0.2)
    assert params["w"][0] == pytest.approx(0.97)


def test_spark_expressions(spark):
    df = spark.createDataFrame(
        [(1, list(range(16)), [1.0, 2.0, 3.0], 2)], "id int, g array<int>, s array<double>, label int"
    )
    row = df.select(
        T.center_crop_values(F.col("g"), 4, 4, 2).alias("crop"),
        T.hwc_to_chw_values(F.array(*[F.lit(v) for v in [1, 2, 3, 4, 5, 6]]), 1, 2, 3).alias("chw"),
        feat.logistic(F.array(F.lit(-2.0), F.lit(0.0), F.lit(2.0))).alias("sig"),
        feat.argmax(F.array(F.lit(0.4), F.lit(0.4), F.lit(0.2))).alias("top"),
    ).first()
    assert row["crop"] == [5, 6, 9, 10]
    assert row["chw"] == [1, 4, 2, 5, 3, 6]
    assert row["sig"] == pytest.approx([0.119203, 0.5, 0.880797], abs=1e-6)
    assert row["top"] == 0
    soft = feat.softmax_columns(df, "s", "p").first()["p"]
    assert soft == pytest.approx([0.090031, 0.244728, 0.665241], abs=1e-6)
    onehot = feat.one_hot(spark.createDataFrame([(2,)], "label int"), "label", 4).first()["one_hot"]
    assert onehot == [0.0, 0.0, 1.0, 0.0]
    with pytest.raises(Exception):
        feat.one_hot(spark.createDataFrame([(4,)], "label int"), "label", 4).collect()


def test_pool_expression(spark):
    df = spark.createDataFrame([(list(map(float, range(16))),)], "data array<double>")
    out = feat.pool_features(df, "data", (1, 4, 4), 2).first()["data"]
    assert out == [5.0, 7.0, 13.0, 15.0]


def test_seeded_hash_values(spark):
    row = spark.range(1).select(seeded_hash(42, "draw", F.lit(0)).alias("h")).first()
    assert row["h"] == 749732219066764415
    keys = spark.range(5).select(F.col("id").alias("key"), seeded_hash(42, "row", F.col("id")).alias("h"))
    order = [r["key"] for r in keys.orderBy("h", "key").collect()]
    assert order == [3, 1, 4, 2, 0]
    draws = spark.range(8).select(F.pmod(seeded_hash(42, "draw", F.col("id")), F.lit(5)).alias("r"))
    assert [r["r"] for r in draws.collect()] == [0, 3, 4, 0, 0, 4, 4, 3]
    epoch = spark.range(5).select(F.col("id").alias("key"), seeded_hash(42, "epoch", 0, F.col("id")).alias("h"))
    assert [r["key"] for r in epoch.orderBy("h", "key").collect()] == [2, 1, 3, 0, 4]


def test_dropout_mask_first_positions(spark):
    df = spark.createDataFrame([(0, [1.0, 1.0, 1.0, 1.0])], "line_id long, data array<double>")
    out = feat.dropout_features(df, "data", "line_id", 0.5, 42).first()
    assert out["data"] == [2.0, 0.0, 2.0, 2.0]
    assert out["kept"] == 3


def test_loss_history_point_counts(spark):
    first = spark.range(24625).select(F.lit(1).alias("run_id"), F.col("id").alias("step"), F.lit(1.0).alias("loss"))
    assert runlog.loss_every(first, 197).count() == 125
    last = spark.range(989375).select(F.lit(1).alias("run_id"), F.col("id").alias("step"), F.lit(1.0).alias("loss"))
    assert runlog.loss_block_last(last, 1978).count() == 500
