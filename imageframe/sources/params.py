"""Checkpoint (parameter) tables: validation, selection, export and restore.

A checkpoint is the set of ``model_params`` rows sharing ``(run_id, step)``;
each row holds one parameter array (``layer, name, shape, data``).  Validation
is a per-checkpoint aggregation; only the one chosen checkpoint (a few
hundred kilobytes) is ever brought to the driver, to be broadcast for scoring.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.functions.network import PARAM_NAMES, PRESETS, Network, layer_of, preset_shapes

PARAM_SCHEMA = "layer int, name string, shape array<int>, data array<double>"


def expected_shapes(spark: SparkSession) -> DataFrame:
    """``preset, name, expected array<int>`` for every preset (a fixed 30-row table)."""
    rows = [
        (preset, name, list(shape))
        for preset in PRESETS
        for name, shape in preset_shapes(preset).items()
    ]
    return spark.createDataFrame(rows, "preset string, name string, expected array<int>")


def checkpoint_checks(spark: SparkSession, params: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per (run_id, step): ``n_params``, ``nonfinite`` and the first failing ``reason``.

    Checks in order: ``run`` (no runs row), ``names`` (not exactly the ten
    expected names once each), ``shape`` (a shape differs from the preset or a
    data length from the shape's product), ``nonfinite`` (NaN, infinite or
    null values).  ``reason`` is null for a valid checkpoint.
    """
    bad_value = "aggregate(data, 0L, (acc, x) -> acc + CASE WHEN x IS NULL OR isnan(x) OR abs(x) = double('inf') THEN 1L ELSE 0L END)"
    product = "aggregate(shape, 1L, (acc, s) -> acc * s)"
    meta = runs.select("run_id", "preset")
    shapes = F.broadcast(expected_shapes(spark))
    per_row = (
        params.join(meta, "run_id", "left")
        .join(shapes, ["preset", "name"], "left")
        .select(
            "run_id",
            "step",
            "name",
            "preset",
            F.size("data").cast("bigint").alias("n_values"),
            F.expr(bad_value).alias("n_bad"),
            (
                F.col("expected").isNotNull()
                & (F.col("shape") == F.col("expected"))
                & (F.size("data").cast("bigint") == F.expr(product))
            ).alias("shape_ok"),
        )
    )
    expected_names = F.array(*[F.lit(n) for n in PARAM_NAMES])
    per_ckpt = per_row.groupBy("run_id", "step").agg(
        F.sum("n_values").cast("bigint").alias("n_params"),
        F.sum("n_bad").cast("bigint").alias("nonfinite"),
        F.max(F.col("preset").isNotNull()).alias("has_run"),
        F.count("*").alias("n_rows"),
        F.sort_array(F.collect_set("name")).alias("names"),
        F.min(F.col("shape_ok").cast("int")).alias("shapes_ok"),
    )
    names_ok = (F.col("n_rows") == len(PARAM_NAMES)) & (
        F.col("names") == F.sort_array(expected_names)
    )
    reason = (
        F.when(~F.col("has_run"), F.lit("run"))
        .when(~names_ok, F.lit("names"))
        .when(F.col("shapes_ok") != 1, F.lit("shape"))
        .when(F.col("nonfinite") > 0, F.lit("nonfinite"))
    )
    return per_ckpt.select("run_id", "step", "n_params", "nonfinite", reason.alias("reason"))


def latest_valid(checks: DataFrame) -> DataFrame:
    """Per run with a valid checkpoint: the newest valid step and the checkpoint counts."""
    return (
        checks.groupBy("run_id")
        .agg(
            F.max(F.when(F.col("reason").isNull(), F.col("step"))).alias("step"),
            F.count("*").alias("n_checkpoints"),
            F.count_if(F.col("reason").isNotNull()).alias("n_invalid"),
        )
        .filter(F.col("step").isNotNull())
        .select("run_id", "step", "n_checkpoints", "n_invalid")
    )


def resumable_checkpoints(spark: SparkSession, params: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, the newest checkpoint from which training can go on, as ``latest_valid`` gives it.

    Besides valid weights it needs the update rule's running averages
    (``velocity``), finite and as long as the weights; plain ``sgd`` has none.
    """
    finite = F.forall("velocity", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = F.coalesce(finite & (F.size("velocity") == F.size("data")), F.lit(False)) | (F.col("optimizer") == "sgd")
    moving = params.join(runs.select("run_id", "optimizer"), "run_id").groupBy("run_id", "step").agg(F.bool_and(kept).alias("kept"))
    checks = checkpoint_checks(spark, params, runs).join(moving, ["run_id", "step"], "left")
    return latest_valid(checks.withColumn("reason", F.coalesce("reason", F.when(~F.col("kept"), "velocity"))))


def reference_checkpoint(checks: DataFrame) -> tuple[int, int] | None:
    """The valid checkpoint with the smallest run_id, then the smallest step."""
    row = (
        checks.filter(F.col("reason").isNull())
        .agg(F.min(F.struct("run_id", "step")).alias("k"))
        .first()
    )
    if row is None or row["k"] is None:
        return None
    return int(row["k"]["run_id"]), int(row["k"]["step"])


def checkpoint_rows(params: DataFrame, run_id: int, step: int) -> DataFrame:
    """The parameter rows of one checkpoint, in layer order."""
    return (
        params.filter((F.col("run_id") == run_id) & (F.col("step") == step))
        .select("layer", "name", "shape", "data")
        .orderBy("layer", "name")
    )


def load_network(params: DataFrame, runs: DataFrame, run_id: int, step: int) -> Network:
    """Bring one (validated) checkpoint to the driver as a Network of its run's preset."""
    preset = runs.filter(F.col("run_id") == run_id).select("preset").first()["preset"]
    rows = checkpoint_rows(params, run_id, step).collect()
    arrays = {r["name"]: np.asarray(r["data"], dtype=np.float64).reshape(r["shape"]) for r in rows}
    return Network(preset, arrays)


def load_networks(params: DataFrame, runs: DataFrame, chosen: dict[int, int]) -> dict[int, Network]:
    """Bring one validated checkpoint of each of some runs (``{run_id: step}``) to the driver, in one read."""
    steps = params.sparkSession.createDataFrame(list(chosen.items()), "run_id bigint, step bigint")
    wanted = params.filter(F.col("run_id").isin(*chosen) & F.col("step").isin(*set(chosen.values())))
    rows = wanted.join(F.broadcast(steps), ["run_id", "step"]).join(runs.select("run_id", "preset"), "run_id")
    networks: dict[int, Network] = {}
    for r in rows.select("run_id", "preset", "name", "shape", "data").collect():
        arrays = networks.setdefault(r.run_id, Network(r.preset, {})).params
        arrays[r.name] = np.asarray(r.data, dtype=np.float64).reshape(r.shape)
    return networks


def network_rows(net: Network) -> list[tuple]:
    """Parameter rows ``(layer, name, shape, data)`` of a network, in network order."""
    return [
        (layer_of(name), name, [int(s) for s in net.params[name].shape],
         [float(v) for v in net.params[name].reshape(-1)])
        for name in PARAM_NAMES
    ]


def save_model(spark: SparkSession, rows: DataFrame, path: str, preset: str) -> str:
    """Write parameter rows as Parquet, with the layer list as JSON beside them, to the new folder ``path``."""
    rows.select("layer", "name", "shape", "data").write.parquet(f"{path}/params")
    layers = [{"layer": layer_of(n), "name": n} for n in PARAM_NAMES]
    doc = json.dumps({"preset": preset, "layers": layers})
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.text(f"{path}/layers")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """Read parameter rows and the layer list written by ``save_model``."""
    rows = spark.read.parquet(f"{path}/params").select("layer", "name", "shape", "data")
    doc = json.loads(spark.read.text(f"{path}/layers").first()["value"])
    return rows, doc
