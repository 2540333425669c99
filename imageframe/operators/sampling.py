"""Repeatable sampling and batching over tables of any size.

Randomness comes from the seeded hash ``H`` of a key string, never from
``rand()``, so draws and permutations do not depend on partitioning.  Row
positions (ranks) are computed without a global single-partition window:
rows are cut into ordered buckets, each bucket is numbered by its own window,
and bucket offsets come from a small per-bucket count table (cumulative sums
over bucket counts).  Hash-ordered buckets use the top bits of ``H`` and are
therefore balanced; order-by-column buckets use a coarse prefix of the order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from imageframe.functions.hashing import seeded_hash

#: Target rows per rank bucket; a bucket is numbered by one window partition.
ROWS_PER_BUCKET = 1 << 20


def hash_bucket_bits(n_rows: int) -> int:
    """Bits of ``H`` used as the bucket, so buckets hold about ``ROWS_PER_BUCKET`` rows."""
    if n_rows <= ROWS_PER_BUCKET:
        return 0
    return min(30, math.ceil(math.log2(n_rows / ROWS_PER_BUCKET)))


def positional_rank(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    out: str = "rank",
) -> DataFrame:
    """Zero-based position of each row within its ``by`` group in ``order``.

    ``bucket`` must never decrease along ``order`` within a group.  Each
    (group, bucket) is numbered by its own window; offsets are cumulative
    bucket counts from a table with one row per (group, bucket).
    """
    b = df.withColumn("__bucket", bucket)
    counts = b.groupBy(*by, "__bucket").agg(F.count("*").alias("__n"))
    cum = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(*by, "__bucket", (F.sum("__n").over(cum) - F.col("__n")).alias("__offset"))
    within = Window.partitionBy(*by, "__bucket").orderBy(*order)
    numbered = b.withColumn("__rn", F.row_number().over(within) - 1)
    return (
        numbered.join(offsets, [*by, "__bucket"])
        .withColumn(out, (F.col("__offset") + F.col("__rn")).cast("bigint"))
        .drop("__bucket", "__offset", "__rn")
    )


def value_rank(
    df: DataFrame, by: Sequence[str], order: Sequence[str], out: str = "rank", bucket_rows: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Zero-based position of each row within its ``by`` group, in ascending ``order``, nulls last.

    The first column of ``order`` is a number.  Buckets end at its approximate
    quantiles, so they are about equally large however the numbers lie, also
    if they are hashes.
    """
    buckets = math.ceil(df.count() / bucket_rows)
    shares = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(order[0], shares, 0.1 / buckets))) if shares else []
    cut = Bucketizer(
        splits=[-math.inf, *(cuts or [0.0]), math.inf], inputCol=order[0], outputCol="__range", handleInvalid="keep"
    )
    columns = [F.col(c).asc_nulls_last() for c in order]
    bucket = F.coalesce("__range", F.lit(math.inf))
    return positional_rank(cut.transform(df), by, columns, bucket, out).drop("__range")


def hash_rank(
    df: DataFrame, key: str, seed: int, tag: str, n_rows: int, by: Sequence[str] = (), out: str = "rank",
    key_prefix: Sequence = (),
) -> DataFrame:
    """Rank rows by ``H('<seed>:<tag>:<prefix...>:<key>')`` then ``key``, from 0 within ``by``."""
    h = seeded_hash(seed, tag, *key_prefix, F.col(key))
    bits = hash_bucket_bits(n_rows)
    bucket = F.shiftright(F.col("__h"), 60 - bits) if bits else F.lit(0)
    with_h = df.withColumn("__h", h)
    ranked = positional_rank(with_h, by, [F.col("__h"), F.col(key)], bucket, out)
    return ranked.drop("__h")


def bootstrap_draws(
    spark: SparkSession,
    population: DataFrame,
    key: str,
    n_draws: int,
    seed: int,
    batch_size: int,
    draw_tag: Sequence = ("draw",),
    row_tag: str = "row",
    first_draw: int = 0,
) -> DataFrame:
    """``n_draws`` uniform draws with replacement, in batches of ``batch_size``.

    Population rows are ranked by ``H('<seed>:row:<key>')`` then key; draw
    ``d`` picks rank ``H('<seed>:<draw_tag...>:<d>') mod N``.  Returns the
    population columns plus ``draw`` and ``batch_id``; an empty population
    gives no rows.  The draw table and the ranked population meet in one
    equi-join on the rank, which spreads evenly because ranks are uniform.
    ``first_draw`` starts the draw numbers there, so a long schedule can be
    drawn in consecutive parts that together equal one draw of the whole.
    """
    n = population.count()
    if n == 0:
        return population.select(
            F.lit(0).cast("bigint").alias("draw"), F.lit(0).cast("bigint").alias("batch_id"), "*"
        ).limit(0)
    ranked = hash_rank(population, key, seed, row_tag, n)
    draws = spark.range(first_draw, first_draw + n_draws).select(
        F.col("id").alias("draw"),
        F.floor(F.col("id") / batch_size).cast("bigint").alias("batch_id"),
        F.pmod(seeded_hash(seed, *draw_tag, F.col("id")), F.lit(n)).alias("rank"),
    )
    return draws.join(ranked, "rank").drop("rank")


def epoch_permutations(
    population: DataFrame, key: str, epochs: Sequence[int], seed: int, batch_size: int, n_rows: int
) -> DataFrame:
    """A fresh permutation per epoch cut into full batches; the short remainder is dropped.

    Rows are ranked by ``H('<seed>:epoch:<e>:<key>')`` then key; ``batch_id``
    is ``rank div batch_size`` and ``position`` is ``rank mod batch_size``.
    """
    per_epoch = population.withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    h = seeded_hash(seed, "epoch", F.col("epoch"), F.col(key))
    bits = hash_bucket_bits(n_rows)
    bucket = F.shiftright(F.col("__h"), 60 - bits) if bits else F.lit(0)
    ranked = positional_rank(per_epoch.withColumn("__h", h), ["epoch"], [F.col("__h"), F.col(key)], bucket)
    keep = (n_rows // batch_size) * batch_size
    return (
        ranked.filter(F.col("rank") < keep)
        .withColumn("batch_id", F.floor(F.col("rank") / batch_size).cast("bigint"))
        .withColumn("position", F.pmod(F.col("rank"), F.lit(batch_size)).cast("int"))
        .drop("__h")
    )


def sequential_batches(
    df: DataFrame, by: Sequence[str], order: Sequence[str], batch_size: int, chunk_col: str, chunk_rows: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Consecutive batches in ``order`` within each ``by`` group, keeping the short last batch.

    ``order`` is a list of columns whose first entries form the bucket
    together with ``chunk_col div chunk_rows`` (``chunk_col`` being the last
    order column), so a long source file is numbered in several windows.
    """
    bucket = F.struct(*[F.col(c) for c in order[:-1]], F.floor(F.col(chunk_col) / chunk_rows))
    ranked = positional_rank(df, by, [F.col(c) for c in order], bucket, out="__i")
    return (
        ranked.withColumn("batch_id", F.floor(F.col("__i") / batch_size).cast("bigint"))
        .withColumn("position", F.pmod(F.col("__i"), F.lit(batch_size)).cast("int"))
        .drop("__i")
    )
