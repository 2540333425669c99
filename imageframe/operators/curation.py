"""Finding samples that people should look at: near copies across splits and likely wrong labels.

Both work on prepared 8-bit images (``pix``, 32x32), 1 KB each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imageframe.functions import kernels as K
from imageframe.operators.training import CHUNKS, chunked, summed

#: A fingerprint has 8 parts of 32 bits.  Two that differ in at most 15 bits
#: have a part that differs in at most one.
PARTS, MOST_BITS = 8, 15


def _images(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), 32, 32)


def edge_prints(images: np.ndarray) -> np.ndarray:
    """Fingerprints (n, 8) of images (n, 32, 32): where a 2x2 tile is brighter than its right neighbour.

    The last tile of a line is compared with the first.  Adding a constant to
    all grey levels changes nothing.
    """
    tiles = images.reshape(-1, 16, 2, 16, 2).sum(axis=(2, 4), dtype=np.int64)
    bits = (tiles > np.roll(tiles, -1, axis=2)).reshape(len(images), 32, PARTS)
    return np.packbits(bits.transpose(0, 2, 1), axis=2).reshape(-1).view("<i4").reshape(-1, PARTS)


def with_prints(samples: DataFrame) -> DataFrame:
    """``samples`` with the fingerprint ``print`` (8 ints) in place of ``pix``."""
    kept = [f for f in samples.schema if f.name != "pix"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "print array<int>"])

    def printed(batches):
        for batch in batches:
            prints = K.fixed_list_array(edge_prints(_images(batch["pix"])), pa.int32())
            yield pa.record_batch([*(batch[f.name] for f in kept), prints], [*(f.name for f in kept), "print"])

    return samples.mapInArrow(printed, schema)


def _differing_bits(a: str, b: str) -> Column:
    """Of each part of two fingerprints; ``bit_count`` widens an int with its sign, so that is cut off."""
    return F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))))


def near_prints(queries: DataFrame, others: DataFrame) -> DataFrame:
    """All pairs of a distinct ``print`` of either table that differ in at most 15 bits.

    Returns ``print, other, distance``.  Each part of a query's fingerprint, as
    it is and with each one of its bits flipped, meets the equal parts of the
    others, so no pair is missed and only similar ones are compared.  A pair
    that meets in several parts is kept for the first.
    """
    part, flips = F.col("part"), F.array(F.lit(0), *(F.lit(1 << i if i < 31 else -(1 << 31)) for i in range(32)))
    asked = queries.select("print").distinct().select("print", F.posexplode("print").alias("part", "own"))
    asked = asked.select("print", "part", F.explode(F.transform(flips, lambda f: F.col("own").bitwiseXOR(f))).alias("value"))
    held = others.select(F.col("print").alias("other")).distinct().select("other", F.posexplode("other").alias("part", "value"))
    pairs = asked.join(held, ["part", "value"]).withColumn("bits", _differing_bits("print", "other"))
    first = F.array_position(F.transform("bits", lambda n: n <= 1), True) - 1
    distance = F.aggregate("bits", F.lit(0), lambda total, n: total + n)
    return pairs.filter((first == part) & (distance <= MOST_BITS)).select("print", "other", distance.alias("distance"))


def near_copies(held_out: DataFrame, train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Held-out rows that train rows copy, and the fingerprints of those train rows.

    Both tables have ``line_id, label, print``.  The first result has each
    held-out row with a copy, with ``n_copies`` and the ``distance``,
    ``copy_line_id`` and ``copy_label`` of the nearest, the smallest line on
    ties; the second is ``other``.  Rows are counted by fingerprint first, so
    many copies of one image never meet each other row by row.
    """
    pairs = near_prints(held_out, train)
    groups = train.groupBy(F.col("print").alias("other")).agg(F.count("*").alias("n"), F.min(F.struct("line_id", "label")).alias("first"))
    nearest = F.min(F.struct("distance", "first.line_id", "first.label")).alias("nearest")
    found = pairs.join(groups, "other").groupBy("print").agg(F.sum("n").alias("n_copies"), nearest)
    rows = held_out.join(found, "print").drop("print").select(
        *(c for c in held_out.columns if c != "print"), "n_copies", "nearest.distance",
        F.col("nearest.line_id").alias("copy_line_id"), F.col("nearest.label").alias("copy_label"),
    )
    return rows, pairs.select("other").distinct()


def standardised(images: np.ndarray) -> np.ndarray:
    """Images as rows of mean 0 and deviation 1; even ones are all zeros."""
    x = images.reshape(len(images), -1).astype(np.float64)
    x -= x.mean(axis=1, keepdims=True)
    deviation = x.std(axis=1, keepdims=True)
    even = (images.reshape(len(images), -1) == images.reshape(len(images), -1)[:, :1]).all(axis=1)
    x[even], deviation[even] = 0.0, 1.0
    return x / deviation


def class_distances(files: DataFrame, classes: int) -> DataFrame:
    """Squared distances of every file to the mean image of each class, taken without the file itself.

    ``files`` has a row for each file: ``file_id, labels`` (distinct) and
    ``pix``.  Returns ``file_id, distances``, NaN for a class without other
    files.  Class sums are the only thing shared between tasks.
    """
    size = 32 * 32

    def members(batch: pa.RecordBatch) -> np.ndarray:
        own, labels = np.zeros((len(batch), classes)), batch["labels"]
        own[np.repeat(np.arange(len(batch)), labels.value_lengths().to_numpy()), labels.flatten().to_numpy()] = 1
        return own

    def added(batches):
        total = np.zeros((classes, size + 1))
        for batch in batches:
            if len(batch):
                x = standardised(_images(batch["pix"]))
                total += members(batch).T @ np.hstack([x, np.ones((len(x), 1))])
        yield chunked(total.reshape(-1))

    total = summed(files.select("labels", "pix").mapInArrow(added, CHUNKS))
    total = np.zeros((classes, size + 1)) if total is None else total.reshape(classes, size + 1)
    shared = files.sparkSession.sparkContext.broadcast(total)

    def measured(batches):
        sums, counts = shared.value[:, :size], shared.value[:, size]
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                x, own = standardised(_images(part["pix"])), members(part)
                n = counts - own
                with np.errstate(all="ignore"):
                    means = (sums - own[:, :, None] * x[:, None]) / n[:, :, None]
                distances = np.where(n > 0, ((x[:, None] - means) ** 2).sum(axis=2), np.nan)
                yield pa.record_batch([part["file_id"], K.fixed_list_array(distances, pa.float64())], ["file_id", "distances"])

    return files.select("file_id", "labels", "pix").mapInArrow(measured, "file_id bigint, distances array<double>")
