"""Network training across tasks equals the same steps taken in NumPy, and written files."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from imageframe.functions import network as N
from imageframe.operators import features


def _rows(n: int, seed: int = 7):
    """Random 8-bit images with labels, made up for these tests."""
    rng = np.random.default_rng(seed)
    return [(int(rng.integers(0, 50)), bytearray(rng.integers(0, 256, 1024, np.uint8).tobytes())) for _ in range(n)]


def _arrays(rows):
    return np.stack([np.frombuffer(p, np.uint8) for _, p in rows]).reshape(-1, 1, 32, 32) / 255.0, np.array([y for y, _ in rows])


def _samples(spark, rows, held_out=0):
    """Rows with keys, the last ``held_out`` of them for validation."""
    table = [(i, y, p, i >= len(rows) - held_out) for i, (y, p) in enumerate(rows)]
    return spark.createDataFrame(table, "key int, label int, pix binary, held_out boolean")


def _shards(samples):
    """Each shard's training rows as (label, pix), in order."""
    parts = samples.filter("not held_out").withColumn("shard", F.spark_partition_id()).collect()
    return [[(r.label, r.pix) for r in parts if r.shard == shard] for shard in sorted({r.shard for r in parts})]


def _same(got, want, **tolerance):
    for name in N.PARAM_NAMES:
        np.testing.assert_allclose(got[name], want[name], **(tolerance or {"rtol": 1e-9, "atol": 1e-13}))


def test_forward_pass_equals_direct_sums():
    """A plain loop over the definition of each layer, for a ReLU and a logistic network."""
    x = np.random.default_rng(5).random((1, 1, 32, 32))
    for preset, act in (("wide_relu", lambda z: np.maximum(z, 0)), ("wide_sigmoid", lambda z: 1 / (1 + np.exp(-z)))):
        net = N.init_network(preset, 4)
        maps = x[0]
        for layer in ("conv1", "conv2"):
            w, b = net.params[f"{layer}.weight"], net.params[f"{layer}.bias"]
            side = maps.shape[1] - 4
            y = np.array([[[b[o] + (maps[:, r : r + 5, c : c + 5] * w[o]).sum() for c in range(side)] for r in range(side)] for o in range(len(w))])
            maps = act(y).reshape(len(w), side // 2, 2, side // 2, 2).max(axis=(2, 4))
        h = maps.reshape(-1)
        for layer in ("fc1", "fc2"):
            h = act(h @ net.params[f"{layer}.weight"] + net.params[f"{layer}.bias"])
        np.testing.assert_allclose(N.logits(net, x)[0], h @ net.params["fc3.weight"] + net.params["fc3.bias"], rtol=1e-10)


def test_pooling_with_stride_and_edges(spark):
    df = spark.createDataFrame([([float(i) for i in range(9)],)], "x array<double>")
    pool = lambda **how: features.pool_features(df, "x", (1, 3, 3), 2, **how).first().x
    assert pool() == [4]
    assert pool(padding="same") == [4, 5, 7, 8]
    assert pool(stride=1) == [4, 5, 7, 8]
    assert pool(stride=1, padding="same") == [4, 5, 5, 7, 8, 8, 7, 8, 8]


def test_alerts_follow_smaller_and_late_steps(spark, tmp_path):
    from imageframe.streaming import jobs

    schema = "run_id bigint, step bigint, attempt int, loss double, logged_at timestamp"
    at = lambda hour: f"2026-03-{1 + hour // 24:02d} {hour % 24:02d}:00:00"
    # Made-up logs: run 1 stays non-finite for a day, then a smaller step and a very late row arrive.
    files = [
        [(1, 50, 0, float("nan"), at(0)), (2, 5, 0, 1.0, at(0))],
        [(1, 60, 0, float("inf"), at(30)), (None, None, 0, None, at(60))],
        [(1, 40, 0, float("-inf"), at(61)), (2, 9, 0, None, at(1)), (3, 7, 0, float("inf"), at(2)), (3, 7, 1, float("nan"), at(2))],
    ]
    for n, rows in enumerate(files):
        rows = [(*r[:4], __import__("datetime").datetime.fromisoformat(r[4])) for r in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in" / str(n)))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in" / "*"))
        query = jobs.start_nonfinite_alerts(stream, str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()
        got = {r.run_id: (r.step, r.attempt, r.kind) for r in jobs.read_table_by_run(spark, str(tmp_path / "alerts")).collect()}
        assert got == ({1: (50, 0, "nan")} if n < 2 else {1: (40, 0, "-inf"), 3: (7, 1, "nan")})


def test_bootstrap_draws_in_parts_equal_one_draw(spark):
    from imageframe.operators import sampling as S

    pop = spark.range(37).withColumnRenamed("id", "key")
    whole = S.bootstrap_draws(spark, pop, "key", 96, 42, 32)
    parts = S.bootstrap_draws(spark, pop, "key", 64, 42, 32).unionByName(
        S.bootstrap_draws(spark, pop, "key", 32, 42, 32, first_draw=64)
    )
    assert sorted(whole.collect()) == sorted(parts.collect())
