"""Exact search for the vectors with the highest inner products.

Vectors are sorted by length and searched from the longest down.  By the
Cauchy-Schwarz inequality no score exceeds the product of two lengths, so a
query is done with when that product falls below its k-th best score.  For the
others, vectors are rotated by the right singular vectors of a sample, which
moves most of their length into the first components: the product of these,
plus the product of the lengths that remain, bounds the score, and only pairs
whose bound reaches the k-th best score are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imageframe.llm.vectors import finite, matrix
from imageframe.session import fresh_dir

#: Components of the queries searched for at a time (32 MB in every task).
QUERY_VALUES = 4_000_000
#: Components of the rows from which the rotation is computed.
SAMPLE_VALUES = 1_000_000
#: Vectors in a run of similar length, and how many times more runs each round takes.
RUN, GROWTH = 16_384, 16
#: Pairs of a query and a vector bounded at a time.
PAIRS = 2_000_000
#: Bounds are raised by this share of the lengths' product, since rotated sums are rounded.
ROUNDING = 1e-9

NEAREST_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS x FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
)
SELECT q.vec_id AS query_id, row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.x, v.x) DESC, v.vec_id)::INT AS rank,
  v.vec_id, list_dot_product(q.x, v.x)::BIGINT AS score
FROM v q JOIN v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0 QUALIFY rank <= 10"""

FOUND = "query_row bigint, query_id bigint, score {}, vec_id bigint, row bigint"
#: Stands for a missing id while scores are ranked, so that it comes last.
NO_ID = 2**63 - 1


def _best(found: dict[str, np.ndarray], k: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Each query's k best rows, and which of them are the k-th."""
    order = np.lexsort((found["row"], found["vec_id"], -found["score"], found["query"]))
    query, place = found["query"][order], np.arange(len(order))
    new = np.append(True, query[1:] != query[:-1])[: len(order)]
    rank = place - np.maximum.accumulate(np.where(new, place, 0))
    return {name: values[order][rank < k] for name, values in found.items()}, rank[rank < k] == k - 1


def _products(queries: np.ndarray, vectors: np.ndarray, query: np.ndarray, vector: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of pairs of a query and a vector, none above ``largest``; exact for whole numbers.

    Where doubles can't hold the products of whole numbers, these are split
    into parts of 16 bits and summed with 64 bits, to whose range products are held.
    """
    few = len(query) * 16 < len(queries) * len(vectors)

    def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", a[query], b[vector]) if few else (a @ b.T)[query, vector]

    rough = product(queries.astype(float, copy=False), vectors.astype(float, copy=False))
    if queries.dtype.kind == "f":
        return rough
    if largest <= 2**53:
        return rough.astype(np.int64)
    # The highest part has the sign.  Sums may wrap on the way, which leaves results within 64 bits right.
    parts = [[(x >> shift & 0xFFFF if shift < 48 else x >> shift).astype(float) for shift in (0, 16, 32, 48)] for x in (queries, vectors)]
    exact = np.zeros(len(rough), np.int64)
    for i, j in ((i, j) for i in range(4) for j in range(4 - i)):
        exact += product(parts[0][i], parts[1][j]).astype(np.int64) << 16 * (i + j)
    exact[rough >= 2.0**63], exact[rough <= -(2.0**63)] = 2**63 - 1, 1 - 2**63
    return exact


class Search:
    """Finds the best vectors for some queries, given the scores that each must reach."""

    def __init__(self, queries: np.ndarray, rows: np.ndarray, least: np.ndarray, rotation: np.ndarray, k: int):
        self.queries, self.rows, self.least, self.rotation, self.k = queries, rows, least.copy(), rotation, k
        self.rotated = queries @ rotation
        self.length = np.linalg.norm(queries, axis=1)
        width = queries.shape[1]
        self.cuts = [cut for cut in (width // 4, width // 2) if cut]
        self.rest = [np.linalg.norm(self.rotated[:, cut:], axis=1) for cut in self.cuts]
        self.found = {n: np.empty(0, t) for n, t in (("query", int), ("score", queries.dtype), ("vec_id", int), ("row", int))}

    def add(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        length = np.linalg.norm(vectors, axis=1)
        reach = np.flatnonzero(self.length * length.max() * (1 + ROUNDING) >= self.least)
        if not len(reach):
            return
        rotated = vectors @ self.rotation
        rest = [np.linalg.norm(rotated[:, cut:], axis=1) for cut in self.cuts]
        step, new = max(1, PAIRS // len(vectors)), [self.found]
        for at in range(0, len(reach), step):
            some = reach[at : at + step]
            query, vector = self._possible(some, rotated, rest, length)
            score = _products(self.queries[some], vectors, query, vector, self.length[some].max() * length.max())
            query = some[query]
            good = (score >= self.least[query]) & (self.rows[query] != rows[vector])
            query, vector = query[good], vector[good]
            new.append({"query": query, "score": score[good], "vec_id": ids[vector], "row": rows[vector]})
        self.found, last = _best({n: np.concatenate([part[n] for part in new]) for n in self.found}, self.k)
        self.least[self.found["query"][last]] = self.found["score"][last]

    def _possible(self, some: np.ndarray, rotated: np.ndarray, rest: list[np.ndarray], length: np.ndarray):
        """Pairs of a place in ``some`` and a vector whose bounds reach the least score."""
        least = self.least[some][:, None] - ROUNDING * self.length[some][:, None] * length
        possible = self.length[some][:, None] * length >= least
        vectors, summed, done = np.arange(len(length)), 0.0, 0
        for cut, own, other in zip(self.cuts, self.rest, rest):
            summed = summed + self.rotated[some, done:cut] @ rotated[vectors, done:cut].T
            possible &= summed + own[some][:, None] * other[vectors] >= least
            left = possible.any(axis=0)
            if left.sum() * 2 < len(left):  # else copying costs more than it saves
                vectors, summed, possible, least = vectors[left], summed[:, left], possible[:, left], least[:, left]
            done = cut
        query, vector = np.nonzero(possible)
        return query, vectors[vector]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row of ``vectors`` that is a query.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding`` (doubles, or bigints
    for exact scores of type bigint); other columns are left alone.  Returns ``query_id, rank, vec_id, score``, ranks
    from 1.  Every row but the query's own is searched, also other rows with
    its id or values.  Equal scores are ranked by ``vec_id``, a missing one
    last.  Vectors that are null or hold null or non-finite components take no
    part; shorter vectors count as filled up with zeros.

    Rounds take ever more runs of vectors, from the longest down, and each
    starts from the scores that the rounds before it reached: so tasks return
    few vectors that are not among the best.  Queries are searched for in
    groups of ``QUERY_VALUES`` components, which bounds what a task holds.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.monotonically_increasing_id().alias("row"),
    ).filter(finite(F.col("embedding")))
    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("width")).first()
    width, runs = max(1, size.width), max(1, -(-size.n // RUN))
    length = F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x)
    folder = fresh_dir(spark, "vectors")
    (rows.withColumn("vec_id", F.coalesce("vec_id", F.lit(NO_ID))).withColumn("length", length)
     .repartitionByRange(runs, F.desc("length"), "row").sortWithinPartitions(F.desc("length"), "row")
     .withColumn("run", F.spark_partition_id()).write.parquet(folder))
    table = spark.read.parquet(folder)

    every = max(1, size.n * width // SAMPLE_VALUES)
    sample = table.filter(F.pmod(F.xxhash64("row"), F.lit(every)) == 0).select("embedding").toArrow()
    sample = matrix(sample["embedding"].combine_chunks(), width)
    # The singular vectors of X'X are the right singular vectors of X, the longest direction first.
    rotation = np.linalg.svd(sample.T @ sample)[0]

    queries = table.filter("is_query").select("row", "vec_id", "embedding")
    groups = -(-queries.count() * width // QUERY_VALUES)
    results = spark.createDataFrame([], FOUND.format(_component(table)))
    for group in range(groups):
        part = queries.filter(F.pmod(F.xxhash64("row"), F.lit(groups)) == group).toArrow()
        results = results.unionByName(_search_all(table, runs, part, rotation, k))
    rank = F.row_number().over(_ranking())
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").select(
        *(F.expr(f"nullif({c}, {NO_ID})").alias(c) if c.endswith("_id") else c for c in ("query_id", "rank", "vec_id", "score"))
    )


def _component(table: DataFrame) -> str:
    """The type of the components, and so of the scores."""
    return "bigint" if table.schema["embedding"].dataType.elementType.typeName() == "long" else "double"


def _ranking() -> Window:
    return Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")


def _search_all(table: DataFrame, runs: int, queries: pa.Table, rotation: np.ndarray, k: int) -> DataFrame:
    """The k best of all vectors for one group of queries, written to a table."""
    spark = table.sparkSession
    tasks, width = spark.sparkContext.defaultParallelism, len(rotation)
    component = _component(table)
    dtype = np.int64 if component == "bigint" else np.float64
    values = matrix(queries["embedding"].combine_chunks(), width, dtype)
    rows, ids = queries["row"].to_numpy(), queries["vec_id"].to_numpy()
    least, place = np.full(len(rows), -np.inf), {row: at for at, row in enumerate(rows.tolist())}
    best, first, last = None, 0, 1
    while first < runs:
        shared = spark.sparkContext.broadcast((values, rows, ids, least, rotation))

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            values, rows, ids, least, rotation = shared.value
            search = Search(values, rows, least, rotation, k)
            for batch in batches:
                if len(batch):
                    search.add(matrix(batch["embedding"], width, dtype), batch["vec_id"].to_numpy(), batch["row"].to_numpy())
            query, *found = search.found.values()
            yield pa.record_batch([rows[query], ids[query], *found], ["query_row", "query_id", "score", "vec_id", "row"])

        part = table.filter(F.col("run").between(first, last - 1))
        if last - first < tasks:
            part = part.repartition(tasks).sortWithinPartitions(F.desc("length"))
        found = part.select("embedding", "vec_id", "row").mapInArrow(searched, FOUND.format(component))
        found = found if best is None else found.unionByName(best)
        folder = fresh_dir(spark, "best-vectors")
        found.withColumn("rank", F.row_number().over(_ranking())).filter(F.col("rank") <= k).write.parquet(folder)
        best = spark.read.parquet(folder).select(found.columns)
        first, last = last, min(runs, last * GROWTH)
        if first < runs:
            reached = spark.read.parquet(folder).filter(F.col("rank") == k).select("query_row", "score").toArrow()
            for row, score in zip(reached["query_row"].to_pylist(), reached["score"].to_pylist()):
                least[place[row]] = score
    return best
