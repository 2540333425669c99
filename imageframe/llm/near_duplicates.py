"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Two 64-bit fingerprints that differ in at most ``t`` bits, cut into ``m``
segments on a ring, have a segment from which every chain of ``l`` consecutive
segments differs in at most ``l * t / m`` bits (Qin and Xiao, 2018).  The first
of these budgets are below one bit, so those segments must be equal: they are
the join key.  The longer chains are checked next, and the full distance last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imageframe.llm.components import connected_components
from imageframe.llm.text import lower_words
from imageframe.session import fresh_dir

BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is 1 if set in over half of their hashes.

    Shingles count as often as they occur.  A text of fewer words is one
    shingle; one without words, or null, gives 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    joined, size = b" ".join(words), min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):  # very long texts in slices
        octets = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array((fingerprint(t.as_py(), shingle) for t in batch["text"]), pa.int64())
            yield pa.record_batch([batch["doc_id"], found], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


def _rotated(column: Column, bits: int) -> Column:
    return F.shiftleft(column, bits).bitwiseOR(F.shiftrightunsigned(column, BITS - bits)) if bits else column


def fingerprint_links(distinct: DataFrame, distance: int, segments: int = 16, crowded: int = 256) -> DataFrame:
    """Links ``a``, ``b`` that join every two of the distinct ``fingerprint`` values within ``distance`` bits.

    Fingerprints that share a key are compared in pairs.  Where over
    ``crowded`` of them do and ``distance`` is 2, pairs would grow with the
    square of the group, so each is linked through the values one bit away
    instead: two fingerprints are within 2 bits exactly if they have such a
    value, or one of themselves, in common.  That gives the same components.
    """
    width = BITS // segments
    if distance < 1 or width * segments != BITS or segments <= distance:
        raise ValueError("segments must divide 64 and outnumber the distance, which is at least 1")
    equal = (segments - 1) // distance * width  # bits of the chains that may not differ at all
    x = F.col("fingerprint")
    starts = [
        F.struct(F.lit(i).alias("start"), F.shiftrightunsigned(_rotated(x, i * width), BITS - equal).alias("chain"))
        for i in range(segments)
    ]
    keyed = distinct.select("fingerprint", F.explode(F.array(*starts)).alias("key")).select("fingerprint", "key.*")
    sizes = keyed.groupBy("start", "chain").count().filter("count > 1")
    shared = keyed.join(sizes, ["start", "chain"])
    few = shared if distance != 2 else shared.filter(F.col("count") <= crowded)

    # The differing bits, turned so that the chain comes first.
    turn = F.col("start") * width
    bits = F.col("a").bitwiseXOR(F.col("b"))
    bits = F.call_function("shiftleft", bits, turn).bitwiseOR(
        F.when(turn == 0, F.lit(0)).otherwise(F.call_function("shiftrightunsigned", bits, BITS - turn))
    )
    near = F.bit_count(bits) <= distance
    for budget in range(1, distance):
        chain = ((budget + 1) * segments - 1) // distance * width  # the longest chain with this budget
        near &= F.bit_count(F.shiftrightunsigned(bits, BITS - chain)) <= budget
    left = few.select("start", "chain", x.alias("a"))
    right = few.select("start", "chain", x.alias("b"))
    links = left.join(right, ["start", "chain"]).filter((F.col("a") < F.col("b")) & near).select("a", "b")
    if distance == 2:
        many = shared.filter(F.col("count") > crowded).select("fingerprint").distinct()
        nearby = F.array(x, *(x.bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(BITS)))
        around = many.select("fingerprint", F.explode(nearby).alias("middle"))
        least = around.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("most"))
        hubs = around.join(least.filter("b < most"), "middle").filter(x != F.col("b"))
        links = links.unionByName(hubs.select(x.alias("a"), "b"))
    return links.distinct()


def with_roots(distinct: DataFrame, distance: int) -> DataFrame:
    """The rows of ``distinct``, one for each ``fingerprint``, with ``root``, the smallest one reachable over links."""
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return rooted.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_classes(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest ``doc_id`` reachable
    over links.  Texts without words share the fingerprint 0.  Repeated rows
    each give a row; null ids are passed over in the minimum, and a component
    of nothing else has a null id.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "fingerprints")
    add_fingerprints(docs, shingle).write.parquet(folder)
    prints = spark.read.schema("doc_id bigint, fingerprint bigint").parquet(folder)
    rooted = with_roots(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), distance)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_class(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, all columns kept.

    It is the row with the smallest id, nulls last; among rows with that id, a
    hash of the text decides.  Classes depend on texts alone, so ids may be
    missing or repeated.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "fingerprinted-rows")
    hashed = F.arrow_udf(lambda texts: pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64()), "bigint")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"), hashed("text").alias("fingerprint"), F.struct(*docs.columns).alias("row")
    )
    rows.write.parquet(folder)
    # Numbering happened above: from here on the row ids are read, not made again.
    rows = spark.read.schema(rows.schema).parquet(folder)
    doc_id = F.col("row.doc_id")
    order = F.struct(doc_id.isNull().alias("missing"), doc_id.alias("doc_id"), F.xxhash64("row.text").alias("text"), "row_id")
    # The first row of each fingerprint comes first, so that copies never meet in a join.
    first = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = with_roots(first, distance).groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(kept.select("first.row_id"), "row_id", "left_semi").select(*(F.col(f"row.{c}") for c in docs.columns))
