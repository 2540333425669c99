"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

All windows of benchmark words are searched for at once.  A shift table tells
for each pair of words how far the search may jump: pairs that end no window
let it skip the positions at which none can end.  Where a pair does end
windows, they are looked up by that pair and compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.llm.text import alnum_words
from imageframe.session import fresh_dir

HITS = "array<struct<first:int,last:int>>"


class PatternSearch:
    """Finds word sequences of one length; ``patterns`` maps each to what it stands for."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], list[str]]):
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shift, self.ending = {}, defaultdict(list)
        for words, names in patterns.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.furthest), length - end)
            self.ending[words[-self.block :]].append((list(words), names))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """First and last position of every occurrence, with the pattern's names."""
        at, size, length, furthest, shift = self.length - 1, len(words), self.length, self.furthest, self.shift.get
        pairs = self.block == 2
        while at < size:
            block = (words[at - 1], words[at]) if pairs else (words[at],)
            if step := shift(block, furthest):
                at += step
                continue
            found = words[at - length + 1 : at + 1]
            for pattern, names in self.ending[block]:
                if pattern == found:
                    yield at - length + 1, at, names
            at += 1


def windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct ``words`` windows (joined by spaces) of the items' texts and the ``item_id`` of each.

    An item of fewer words than ``size`` is one window; one without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = alnum_words(text)
                found = {b" ".join(words[i : i + size]).decode() for i in range(max(1, len(words) - size + 1)) if words}
                yield pa.record_batch([pa.array([item] * len(found), pa.string()), pa.array(list(found), pa.string())],
                                      ["item_id", "words"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(cut, "item_id string, words string").distinct()


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, block_windows: int = 200_000) -> DataFrame:
    """The documents' rows, all columns kept, with ``overlap``: what they share with the items.

    ``overlap`` holds ``n_words``, ``hits`` (first and last word of each
    occurrence of a window) and ``items`` (the ids of the items it comes from,
    sorted).  Null and empty texts have no words; an item without an id is
    known by the empty string.

    The items' windows go to the tasks in blocks of about ``block_windows``,
    each searched for in all documents, so no task holds more than a block
    whatever the size of the benchmark.  A window that many items share is
    kept with a list of their ids.
    """
    spark = docs.sparkSession
    grouped = windows(items, size).groupBy("words").agg(F.collect_set(F.coalesce("item_id", F.lit(""))).alias("names"))
    folder = fresh_dir(spark, "windows")
    grouped.write.parquet(folder)
    grouped = spark.read.schema(grouped.schema).parquet(folder)
    blocks = max(1, -(-grouped.count() // block_windows))
    none = F.struct(
        F.lit(None).cast("int").alias("n_words"),
        F.array().cast(HITS).alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), none.alias("overlap"))
    for block in range(blocks):
        part = grouped.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        rows = _search(rows, spark.sparkContext.broadcast([(r.words, r.names) for r in part]))
        if block + 1 < blocks:
            folder = fresh_dir(spark, "overlaps")
            rows.write.parquet(folder)
            rows = spark.read.schema(rows.schema).parquet(folder)
    return rows.select(*(F.col(f"row.{c}") for c in docs.columns), "overlap")


def _search(rows: DataFrame, patterns) -> DataFrame:
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length = defaultdict(dict)
        for text, names in patterns.value:
            words = tuple(text.encode().split(b" "))
            by_length[len(words)][words] = names
        searches = [PatternSearch(length, found) for length, found in by_length.items()]
        for batch in batches:
            overlaps = []
            for text, before in zip(batch["row"].field("text"), batch["overlap"]):
                words, before = alnum_words(text.as_py()), before.as_py()
                found = [hit for search in searches for hit in search.find(words)]
                overlaps.append({
                    "n_words": len(words),
                    "hits": before["hits"] + [{"first": first, "last": last} for first, last, _ in found],
                    "items": sorted({*before["items"], *(name for *_, names in found for name in names)}),
                })
            kind = batch.schema.field("overlap").type
            yield pa.record_batch([batch["row"], pa.array(overlaps, kind)], batch.schema.names)

    return rows.mapInArrow(searched, rows.schema)


def hit_words(overlap: str = "overlap"):
    """The number of words inside any hit, each counted once."""
    hits = F.array_sort(F.col(f"{overlap}.hits"))
    state = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("last"))
    return F.aggregate(
        hits,
        state,
        lambda s, h: F.struct(
            (s["n"] + F.greatest(F.lit(0), h["last"] - F.greatest(s["last"] + 1, h["first"]) + 1)).alias("n"),
            F.greatest(s["last"], h["last"]).alias("last"),
        ),
        lambda s: s["n"].cast("bigint"),
    )
