"""Clusters of vectors around centroids, each vector at its nearest one, with few distances computed.

A vector remembers its distances to all centroids from the round in which they
were last computed.  Centroids move, so by the triangle inequality a distance
may have changed by as much as its centroid moved since.  The centroids of all
rounds are kept, so this is the length of the whole displacement, which is at
most the sum of the single moves and mostly far less.  Only where the loosened
distances leave open which centroid is nearest are they all computed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.llm.vectors import finite, matrix
from imageframe.session import fresh_dir

#: Share by which bounds are loosened further, since stored distances are rounded to single precision.
ROUNDING = 1e-6

STATE = "vec_id bigint, embedding array<double>, cluster int, computed int, distances array<float>"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Of every vector to every centroid; exact for whole numbers whose squares' sums stay below 2^53."""
    own = np.einsum("ij,ij->i", vectors, vectors)[:, None]
    return own - 2 * (vectors @ centroids.T) + np.einsum("ij,ij->i", centroids, centroids)


def reassign(
    vectors: np.ndarray, cluster: np.ndarray, computed: np.ndarray, distances: np.ndarray, history: np.ndarray
) -> int:
    """Bring ``cluster``, ``computed`` and ``distances`` up to the last round of ``history``.

    ``history`` holds the centroids of all rounds.  Equally near centroids go
    to the smaller number.  Returns how many vectors had to be computed again.
    """
    rows, now = np.arange(len(vectors)), len(history) - 1
    moved = np.linalg.norm(history - history[now], axis=2)[computed]
    new = computed < 0
    moved[new] = np.inf
    nearest = np.linalg.norm(vectors - history[now][cluster], axis=1) * (1 + ROUNDING)
    others = distances * (1 - ROUNDING) - moved
    others[rows, cluster] = np.inf
    unsure = new | (others.min(axis=1, initial=np.inf) <= nearest)
    squared = squared_distances(vectors[unsure], history[now])
    cluster[unsure], computed[unsure], distances[unsure] = squared.argmin(axis=1), now, np.sqrt(squared)
    return int(unsure.sum())


def _next_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; centroids of empty clusters stay."""
    k, width = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            vectors, cluster = matrix(batch["embedding"], width), batch["cluster"].to_numpy()
            for c in np.unique(cluster):
                own = vectors[cluster == c]
                total[c] += np.append(own.sum(axis=0), len(own)).astype(np.int64)
        cells = np.nonzero(total)
        yield pa.record_batch([cells[0].astype(np.int32), cells[1].astype(np.int32), total[cells]], ["cluster", "i", "value"])

    cells = state.select("embedding", "cluster").mapInArrow(summed, "cluster int, i int, value bigint")
    total = np.zeros((k, width + 1), np.int64)
    for cell in cells.groupBy("cluster", "i").agg(F.sum("value").alias("value")).collect():
        total[cell.cluster, cell.i] = cell.value
    full = total[:, width] > 0
    new = centroids.copy()
    new[full] = total[full, :width] // total[full, width:]
    return new


def nearest_centroids(vectors: DataFrame, start: np.ndarray, rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Move the centroids ``start`` for some rounds, then give every vector its nearest one.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding``, whole numbers held
    as doubles; other columns are left alone.  Returns the rows ``vec_id,
    cluster, distance`` (squared) and the final centroids.  Each round assigns
    every vector and then replaces the centroids by their vectors' means,
    rounded down.  Repeated rows count each time.  Vectors that are null, hold
    null or non-finite components or have another number of components than
    ``start`` take no part; without any centroid there are no rows.
    """
    spark, (k, width) = vectors.sparkSession, start.shape
    rows = vectors.select("vec_id", "embedding").filter(finite(F.col("embedding")) & (F.size("embedding") == width))
    if not k:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), start
    state = rows.select(
        "vec_id", "embedding", F.lit(0).alias("cluster"), F.lit(-1).alias("computed"),
        F.array_repeat(F.lit(0.0).cast("float"), k).alias("distances"),
    )
    history = start[None].astype(np.float64)
    while True:
        shared = spark.sparkContext.broadcast(history)

        def assigned(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = matrix(batch["embedding"], width)
                columns = [batch[c].to_numpy().copy() for c in ("cluster", "computed")]
                distances = matrix(batch["distances"], k)
                reassign(found, *columns, distances, shared.value)
                flat = pa.array(distances.astype(np.float32).reshape(-1))
                lists = pa.ListArray.from_arrays(np.arange(0, flat.__len__() + 1, k, dtype=np.int32), flat)
                yield pa.record_batch([batch["vec_id"], batch["embedding"], *columns, lists], batch.schema.names)

        folder = fresh_dir(spark, "clusters")
        state.mapInArrow(assigned, STATE).write.parquet(folder)
        state = spark.read.schema(STATE).parquet(folder)
        if len(history) > rounds:
            break
        history = np.concatenate([history, _next_centroids(state, history[-1])[None]])
    final = spark.sparkContext.broadcast(history[-1])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = matrix(batch["embedding"], width) - final.value[batch["cluster"].to_numpy()]
            distance = np.einsum("ij,ij->i", apart, apart).astype(np.int64)
            yield pa.record_batch([batch["vec_id"], batch["cluster"], distance], ["vec_id", "cluster", "distance"])

    result = state.select("vec_id", "embedding", "cluster").mapInArrow(measured, "vec_id bigint, cluster int, distance bigint")
    return result, history[-1].astype(np.int64)
