"""Full-batch steps against NumPy, merges that must be idempotent, and written file layouts."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from imageframe.functions import network as N
from imageframe.operators import features as feat
from imageframe.plans import dataset, runs, training
from imageframe.session import fresh_dir
from imageframe.sources.tables import read_table


def _numpy_steps(x, y, rule, reduction, steps=3):
    w, b = feat.formula_weights(1024, 50)
    params = {"W": w.copy(), "b": b.copy()}
    vel = {}
    for t in range(steps):
        z = x @ params["W"] + params["b"]
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        d = p.copy()
        d[np.arange(len(y)), y] -= 1
        gw, gb = x.T @ d, d.sum(axis=0)
        if reduction == "mean":
            gw, gb = gw / len(y), gb / len(y)
        rule.step(params, {"W": gw, "b": gb}, vel, t)
    return params


@pytest.mark.parametrize(
    "job,rule,reduction",
    [
        (training.sgd_steps, N.UpdateRule("sgd", lr=1e-3), "mean"),
        (training.ema_momentum_steps, N.UpdateRule("ema_momentum", lr=1e-4, momentum=0.9, reg=3e-5), "sum"),
        (training.momentum_steps, N.UpdateRule("momentum", lr=1e-4, momentum=0.9), "mean"),
        (training.decayed_momentum_steps, N.UpdateRule("decayed_momentum", lr=1e-4, momentum=0.9, decay=1e-6), "mean"),
    ],
)
def test_full_batch_steps_match_numpy(spark, sf001, job, rule, reduction):
    rows = dataset.sample_table(spark, sf001, 64).filter(F.col("split") == "train").collect()
    x = np.array([r["data"] for r in rows])
    y = np.array([r["label"] for r in rows])
    want = _numpy_steps(x, y, rule, reduction)
    got = job(spark, sf001).collect()
    w = np.zeros((1024, 50))
    b = np.zeros(50)
    for r in got:
        if r["param"] == "W":
            w[r["i"], r["j"]] = r["value"]
        else:
            b[r["j"]] = r["value"]
    assert len(got) == 1024 * 50 + 50
    assert np.allclose(w, want["W"], rtol=1e-9, atol=1e-12)
    assert np.allclose(b, want["b"], rtol=1e-9, atol=1e-12)


def test_nonfinite_guard_keeps_last_finite_model(spark, sf001):
    rows = training.nan_guarded_training(spark, sf001)
    first = rows.first()
    assert first["stopped"] and first["stopped"].startswith("non-finite loss")
    values = np.array([r["value"] for r in rows.select("value").collect()])
    assert np.all(np.isfinite(values))


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    x = rng.random((3, 1, 32, 32))
    y = rng.integers(0, 50, 3)
    for preset in N.PRESETS:
        net = N.init_network(preset, 7)
        _, grads, _ = N.loss_and_gradients(net, x, y)
        for name in N.PARAM_NAMES:
            w = net.params[name]
            idx = tuple(rng.integers(0, s) for s in w.shape)
            old = w[idx]
            w[idx] = old + 1e-6
            up, _, _ = N.loss_and_gradients(net, x, y)
            w[idx] = old - 1e-6
            down, _, _ = N.loss_and_gradients(net, x, y)
            w[idx] = old
            num = (up - down) / 2e-6
            assert abs(num - grads[name][idx]) <= 1e-5 * max(1.0, abs(num))


def test_sample_refresh_equals_fresh_build(spark, sf001):
    lines = read_table(spark, sf001, "manifest_lines")
    files = read_table(spark, sf001, "image_files")
    table = fresh_dir(spark, "test-refresh")
    older_lines = lines.filter(F.col("split") != "test")
    older_files = files.filter(~F.col("image.origin").contains("/images/1"))
    dataset.refresh_samples(spark, older_lines, older_files, table)
    refreshed = dataset.refresh_samples(spark, lines, files, table)
    again = dataset.refresh_samples(spark, lines, files, table)
    fresh = dataset.sample_table(spark, sf001, 64)
    cols = dataset.SAMPLE_COLUMNS
    assert refreshed.select(*cols).exceptAll(fresh.select(*cols)).count() == 0
    assert fresh.select(*cols).exceptAll(refreshed.select(*cols)).count() == 0
    assert again.count() == refreshed.count()


def test_metrics_csv_export_layout(spark, sf001):
    lines = runs.metrics_csv_export(spark, sf001).collect()
    by_run = {}
    for r in lines:
        by_run.setdefault(r["run_id"], []).append((r["line_no"], r["line"]))
    steps = read_table(spark, sf001, "step_log").join(read_table(spark, sf001, "runs"), "run_id")
    assert set(by_run) == {r.run_id for r in steps.select("run_id").distinct().collect()}
    for run_id, rows in by_run.items():
        rows.sort()
        assert rows[0] == (0, ",0")
        assert [n for n, _ in rows] == list(range(len(rows)))
        for _, text in rows[1:]:
            point, value = text.split(",")
            assert point.isdigit()
            if value not in ("", "nan", "inf", "-inf"):
                assert repr(float(value)) == value
