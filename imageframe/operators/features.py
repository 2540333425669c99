"""Feature transforms over a tensor table (one row per sample, no shuffle).

Cheap element-wise transforms are built-in array expressions; transforms with
many multiply-adds per row (dense projection, convolution) run as NumPy
matrix products over Arrow batches with the (small, fixed-size) weights
shipped in the task closure.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imageframe.functions import kernels as K
from imageframe.functions.hashing import HASH_RANGE, seeded_hash_sql


def one_hot(df: DataFrame, label: str, k: int | None = None, out: str = "one_hot") -> DataFrame:
    """Dense indicator vector of width ``k`` (from the data's largest label when omitted).

    A label outside ``0..k-1`` raises at run time instead of wrapping.
    """
    if k is None:
        k = int(df.agg(F.max(label)).first()[0]) + 1
    lab = F.col(label)
    checked = F.when(
        lab.isNull() | ((lab >= 0) & (lab < k)), lab
    ).otherwise(F.raise_error(F.concat(F.lit("label out of range: "), lab.cast("string"))))
    vec = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.when(i == checked, 1.0).otherwise(0.0))
    return df.withColumn(out, F.when(lab.isNotNull(), vec))


# -------------------------------------------------------------- activations


def relu(values: Column) -> Column:
    """max(0, x) per element; an exact 0 stays 0."""
    return F.transform(values, lambda x: F.when(x > 0, x).otherwise(F.lit(0.0)))


def logistic(values: Column) -> Column:
    """1 / (1 + exp(-x)) per element, without overflow for either sign."""
    return F.transform(
        values,
        lambda x: F.when(x >= 0, 1.0 / (1.0 + F.exp(-x))).otherwise(F.exp(x) / (1.0 + F.exp(x))),
    )


def softmax_columns(df: DataFrame, col: str, out: str) -> DataFrame:
    """Row softmax of an array column: exp(x - max) / sum of those exponentials.

    The row maximum and the sum are materialized as columns first, so each is
    computed once per row rather than once per element inside the lambda.
    """
    m, e, s = "__sm_max", "__sm_exp", "__sm_sum"
    return (
        df.withColumn(m, F.array_max(col))
        .withColumn(e, F.transform(col, lambda x: F.exp(x - F.col(m))))
        .withColumn(s, F.aggregate(e, F.lit(0.0), lambda acc, y: acc + y))
        .withColumn(out, F.transform(e, lambda v: v / F.col(s)))
        .drop(m, e, s)
    )


def argmax(values: Column) -> Column:
    """Zero-based index of the largest value, the lowest index on ties (as int)."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def activate_features(df: DataFrame, col: str, kind: str, out: str | None = None) -> DataFrame:
    """Apply ``relu``, ``sigmoid`` or ``softmax`` to an array column."""
    if kind == "softmax":
        return softmax_columns(df, col, out or col)
    fn = {"relu": relu, "sigmoid": logistic}[kind]
    return df.withColumn(out or col, fn(F.col(col)))


# ----------------------------------------------------------- dense projection


def formula_weights(n_in: int, n_out: int) -> tuple[np.ndarray, np.ndarray]:
    """Fixed test weights W[i][j] = ((7i + 13j + ij) mod 17 - 8) / 16 and bias b[j] = j / 1009."""
    i = np.arange(n_in)[:, None]
    j = np.arange(n_out)[None, :]
    w = (((7 * i + 13 * j + i * j) % 17) - 8) / 16.0
    b = np.arange(n_out) / 1009.0
    return w, b


def _dense_batches(batches, col: str, out: str, weights: np.ndarray, bias: np.ndarray):
    n_in = weights.shape[0]
    for batch in batches:
        x = K.list_matrix(batch.column(col), n_in)
        y = x @ weights + bias
        names = [n for n in batch.schema.names if n != col]
        cols = [batch.column(n) for n in names]
        yield pa.RecordBatch.from_arrays(cols + [K.fixed_list_array(y, pa.float64())], names + [out])


def _schema_without(df: DataFrame, drop: str, extra: str) -> str:
    keep = [f for f in df.schema.fields if f.name != drop]
    parts = [f"`{f.name}` {f.dataType.simpleString()}" for f in keep]
    return ", ".join(parts + [extra])


def dense_features(
    df: DataFrame, col: str, weights: np.ndarray, bias: np.ndarray, out: str = "logits"
) -> DataFrame:
    """Affine projection ``x W + b`` of a vector column; ``W`` is shaped [in, out].

    The input column is replaced by ``out``.
    """
    weights = np.asarray(weights, dtype=np.float64)
    bias = np.asarray(bias, dtype=np.float64)
    schema = _schema_without(df, col, f"`{out}` array<double>")
    return df.mapInArrow(lambda it: _dense_batches(it, col, out, weights, bias), schema)


# ------------------------------------------------------- convolution, pooling


def _conv_batches(batches, col, out, shape, filters, bias, stride, padding):
    c, h, w = shape
    # Unrolled patches take some 160 KB an image, so a few hundred are done at a time.
    for batch in (b.slice(i, 256) for b in batches for i in range(0, max(1, b.num_rows), 256)):
        x = K.list_matrix(batch.column(col), c * h * w).reshape(-1, c, h, w)
        if padding:
            x = np.pad(x, ((0, 0), (0, 0), (padding, padding), (padding, padding)))
        y = K.conv2d(np.ascontiguousarray(x), filters, bias)
        if stride > 1:
            y = y[:, :, ::stride, ::stride]
        flat = y.reshape(y.shape[0], -1)
        names = [n for n in batch.schema.names if n != col]
        cols = [batch.column(n) for n in names]
        yield pa.RecordBatch.from_arrays(cols + [K.fixed_list_array(flat, pa.float64())], names + [out])


def conv_features(
    df: DataFrame,
    col: str,
    in_shape: tuple[int, int, int],
    filters: np.ndarray,
    bias: np.ndarray,
    stride: int = 1,
    padding: int = 0,
    out: str = "data",
) -> DataFrame:
    """Filter bank over every image: y[o,r,c] = b[o] + sum x[i, r+u, c+v] W[o,i,u,v].

    No kernel flip, zero padding; output size (H + 2P - F) // S + 1.  ``col``
    holds the flat [C,H,W] values; ``out`` holds the flat [O,H',W'] result.
    """
    filters = np.asarray(filters, dtype=np.float64)
    bias = np.asarray(bias, dtype=np.float64)
    schema = _schema_without(df, col, f"`{out}` array<double>")
    return df.mapInArrow(
        lambda it: _conv_batches(it, col, out, in_shape, filters, bias, stride, padding), schema
    )


def pool_features(
    df: DataFrame,
    col: str,
    in_shape: tuple[int, int, int],
    size: int = 2,
    stride: int | None = None,
    padding: str = "valid",
    out: str | None = None,
) -> DataFrame:
    """Maximum of each ``size`` x ``size`` tile per channel; tiles start every ``stride`` (default ``size``) values.

    ``valid`` drops partial tiles.  ``same`` gives ceil(height / stride) rows,
    likewise columns, and lets tiles reach over the edges, where only the
    values inside count.
    """
    if padding not in ("valid", "same"):
        raise ValueError(f"unknown padding {padding!r}")
    (c, h, w), stride = in_shape, stride or size

    def tiles(length: int) -> list[list[int]]:
        if padding == "valid":
            return [list(range(i, i + size)) for i in range(0, length - size + 1, stride)]
        starts = range(0, length, stride)
        before = max(starts[-1] + size - length, 0) // 2
        return [[j for j in range(i - before, i - before + size) if 0 <= j < length] for i in starts]

    # For each output cell the positions of its tile in a channel: small, and fixed by the shape.
    cells = [[r * w + q for r in rows for q in columns] for rows in tiles(h) for columns in tiles(w)]
    table = F.from_json(F.lit(json.dumps(cells)), "array<array<int>>")
    x = F.col(col)
    channel = lambda k: F.transform(table, lambda cell: F.array_max(F.transform(cell, lambda i: F.get(x, i + k * (h * w)))))
    return df.withColumn(out or col, F.flatten(F.transform(F.sequence(F.lit(0), F.lit(c - 1)), channel)))


# ------------------------------------------------------------------ dropout


def dropout_features(
    df: DataFrame, col: str, key: str, keep_prob: float, seed: int, out: str | None = None
) -> DataFrame:
    """Repeatable inverted dropout: keep element i when H('<seed>:drop:<key>:<i>') / 2^60 < p.

    Kept values are divided by ``p``, dropped ones become 0.  Adds ``kept``,
    the number of kept positions.  The mask depends only on the seed, the row
    key and the position, so it is the same under any partitioning.
    """
    p = float(keep_prob)
    h = seeded_hash_sql(f"concat('{int(seed)}:drop:', cast(`{key}` as string), ':', cast(i as string))")
    keep = F.expr(f"transform(`{col}`, (x, i) -> {h} / {HASH_RANGE!r} < {p!r})")
    tmp = "__keep"
    res = df.withColumn(tmp, keep)
    values = F.zip_with(F.col(col), F.col(tmp), lambda x, k: F.when(k, x / p).otherwise(F.lit(0.0)))
    kept = F.size(F.filter(F.col(tmp), lambda k: k)).cast("int")
    return res.withColumn(out or col, values).withColumn("kept", kept).drop(tmp)
