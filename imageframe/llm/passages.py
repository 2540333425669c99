"""Passages that documents share, also with small changes, by collinear chaining.

Every text is reduced to seeds: the least hash among each run of ``WINDOW``
five-word shingles, so that any 20 equal words share one.  Each seed that
several documents hold is matched with the first of them by id, its source,
instead of in pairs.  As the first to hold a common phrase may hold nothing
else of a passage, two seeds that span at least ``LEAST`` words make a further
seed with a source of its own.  The matches of a document with a source are chained in
the order of both texts, with costs for gaps, by means of a Fenwick tree.
Chains are then aligned word by word: a seed carries a byte for each of the
words around it, so texts need not be read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.llm.text import lower_words
from imageframe.session import fresh_dir

SHINGLE, WINDOW = 5, 16
BEFORE, AFTER = 8, 16
GAP_COST = 0.1
#: Chains shorter than this are taken for chance, those this near each other for one passage.
LEAST, NEAR = 12, 8
#: A seed is common if it has more than one in ``COMMON`` of the rows of shared seeds, so fewer than
#: ``COMMON`` seeds are.  The rows of a common seed are dealt over ``SALTS`` groups.
COMMON, SALTS = 1_000, 64
SEED = "seed bigint, doc_id bigint, word int, before bigint, after bigint, later bigint"


def over_runs(best, values: np.ndarray) -> np.ndarray:
    """``best`` (minimum or maximum) of each run of ``WINDOW`` values, a power of two, by doubling."""
    size = 1
    while size < WINDOW:
        values = best(values[:-size], values[size:])
        size *= 2
    return values


def seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and places of a text's seeds, and the bytes (seed, 24) of the words around them.

    After them come the pairs: a seed with the next one far enough on, at the place of the first.
    """
    count = len(codes) - SHINGLE + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros((0, BEFORE + AFTER), np.uint8)
    hashes = np.zeros(count, np.uint64)
    for i in range(SHINGLE):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + count]
        hashes ^= hashes >> np.uint64(29)
    if count > WINDOW:
        # A shingle is the least of some run exactly if it is the greatest of the least ones around it.
        least = over_runs(np.minimum, hashes)
        padding = np.zeros(WINDOW - 1, np.uint64)
        places = np.flatnonzero(hashes == over_runs(np.maximum, np.concatenate([padding, least, padding])))
    else:
        places = hashes.argmin(keepdims=True)
    following = np.searchsorted(places, places + LEAST - SHINGLE)
    pairs = np.flatnonzero(following < len(places))
    single = hashes[places]
    double = single[pairs] * np.uint64(0x9E3779B97F4A7C15) + single[following[pairs]]
    double ^= double >> np.uint64(29)
    found, places = np.concatenate([single, double]), np.concatenate([places, places[pairs]])
    around = np.concatenate([np.zeros(BEFORE, np.uint8), (codes >> np.uint64(56)).astype(np.uint8), np.zeros(AFTER, np.uint8)])
    offsets = np.concatenate([np.arange(BEFORE), BEFORE + SHINGLE + np.arange(AFTER)])
    # Word i stands at i + BEFORE; past the end of a text there are zeros.
    return found.view(np.int64), places.astype(np.int32), around[np.minimum(places[:, None] + offsets, len(around) - 1)]


def text_seeds(docs: DataFrame) -> DataFrame:
    """The seeds of every text that has an id; texts of under five words have none."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split(" ")[0] for part in SEED.split(", ")]
        for batch in batches:
            rows = []

            def flushed():
                ids, hashes, places, around = zip(*rows)
                wide = np.ascontiguousarray(np.concatenate(around)).view("<i8")
                owners = np.repeat(np.array(ids, np.int64), [len(h) for h in hashes])
                columns = [np.concatenate(hashes), owners, np.concatenate(places), *wide.T]
                return pa.record_batch([pa.array(c) for c in columns], names)

            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = lower_words(text.as_py())
                codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
                rows.append((doc_id.as_py(), *seeds(codes)))
                if len(rows) >= 2_000:
                    yield flushed()
                    rows = []
            if rows:
                yield flushed()

    docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter("doc_id is not null and text is not null")
    return docs.mapInArrow(found, SEED)


def chains(first: list[int], second: list[int]) -> list[list[int]]:
    """Chains of matches, best first; ``first`` must ascend.

    A chain ascends in both lists.  Each match adds the length of a shingle,
    less a cost for the words skipped since the match before it.  The Fenwick
    tree holds, over places in the second text, the best chain end so far; a
    cost linear in both places makes that end the best for all later matches.
    """
    rank = {y: i + 1 for i, y in enumerate(sorted(set(second)))}
    tree = [(0.0, -1)] * (len(rank) + 1)
    scores, previous = [], []
    for i, (x, y) in enumerate(zip(first, second)):
        best, at = (0.0, -1), rank[y] - 1
        while at > 0:
            best = max(best, tree[at])
            at &= at - 1
        reached = best[0] - GAP_COST * (x + y) if best[1] >= 0 else 0.0
        scores.append(SHINGLE + max(0.0, reached))
        previous.append(best[1] if reached > 0 else -1)
        end, at = (scores[-1] + GAP_COST * (x + y), i), rank[y]
        while at < len(tree):
            tree[at] = max(tree[at], end)
            at += at & -at
    found, used = [], [False] * len(first)
    for i in sorted(range(len(first)), key=scores.__getitem__, reverse=True):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = previous[i]
        if chain:
            found.append(chain[::-1])
    return found


def common_words(a: bytes, b: bytes) -> int:
    """Length of the longest common subsequence, a bit for each word of ``a``."""
    if a == b:
        return len(a)
    places = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        matched = row & places.get(word, 0)
        row = (row + matched | row - matched) & full
    return len(a) - row.bit_count()


def equal_words(a, b) -> int:
    """How many leading words are equal."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y or not x), min(len(a), len(b)))


def align(chain: list[tuple], similarity: float) -> Iterator[tuple[int, int, int, int, int]]:
    """First and last word (exclusive) in both texts, and the number of equal words, of a chain's parts.

    A match is its two places and the bytes around it in both texts.  Where
    less than ``similarity`` of the words are equal, as with passages around
    a text of their own, the chain is cut at the most unequal words between
    two matches, and so is each part in turn.
    """
    x, y, own, other = chain[0]
    same, unequal = [0], []  # equal words up to each match, and unequal ones before the next
    for nx, ny, next_own, next_other in chain[1:]:
        dx, dy = nx - x - SHINGLE, ny - y - SHINGLE
        if min(dx, dy) <= 0:
            equal = min(dx, dy)
        else:
            # Up to 24 of the words between are known: those after one seed and before the next.
            near_x, near_y = own[BEFORE : BEFORE + dx], other[BEFORE : BEFORE + dy]
            if max(dx, dy) > AFTER:
                near_x += next_own[max(0, BEFORE - dx + AFTER) : BEFORE]
                near_y += next_other[max(0, BEFORE - dy + AFTER) : BEFORE]
            equal = common_words(near_x, near_y)
        same.append(same[-1] + SHINGLE + equal)
        unequal.append(max(dx, dy) - equal)
        x, y, own, other = nx, ny, next_own, next_other
    unequal = np.array(unequal)
    parts = [(0, len(chain) - 1)]
    while parts:
        first, last = parts.pop()
        (x, y, own, other), (end_x, end_y, end_own, end_other) = chain[first], chain[last]
        lead = equal_words(own[BEFORE - 1 :: -1], other[BEFORE - 1 :: -1])
        tail = equal_words(end_own[BEFORE:], end_other[BEFORE:])
        a, b, c, d = x - lead, end_x + SHINGLE + tail, y - lead, end_y + SHINGLE + tail
        equal = lead + same[last] - same[first] + SHINGLE + tail
        if equal >= similarity * max(b - a, d - c):
            yield a, b, c, d, equal
        elif first < last:
            cut = first + int(unequal[first:last].argmax())
            parts += [(first, cut), (cut + 1, last)]


def alike(parts: list[tuple], words: int, similarity: float) -> Iterator[tuple]:
    """Those of neighbouring parts that together make passages of ``words`` words; others are cut at the widest gap."""
    left = [parts]
    while left:
        group = left.pop()
        start = end = group[0][0]
        same, gaps = 0.0, []
        for a, b, *_, equal in group:
            gaps.append(a - end)
            same += equal * max(0, b - max(a, end)) / (b - a)
            end = max(end, b)
        if end - start >= words:
            if same >= similarity * (end - start) or len(group) == 1:
                yield from group
            else:
                cut = gaps.index(max(gaps[1:]), 1)
                left += [group[:cut], group[cut:]]


def passages(matches: dict[int, list[tuple]], words: int, similarity: float) -> Iterator[tuple]:
    """Shared passages of one document, from its matches with each source.

    Yields source, start and length here, start and length there, and equal
    words.  Where neighbouring parts of a passage have different sources, each
    part is given if together they are long enough.  A part inside another is
    only given if it is long enough alone.
    """
    spans = []
    for source, found in matches.items():
        for chain in chains([m[0] for m in found], [m[1] for m in found]):
            for a, b, c, d, same in align([found[i] for i in chain], similarity):
                if b - a >= LEAST:
                    spans.append((a, b, source, c, d, same))
    group, end = [], 0
    for span in [*sorted(spans, key=lambda span: (span[0], -span[1], *span[2:])), None]:
        if group and (span is None or span[0] > end + NEAR):
            yield from ((source, a, b - a, c, d - c, same) for a, b, source, c, d, same in alike(group, words, similarity))
            group, end = [], 0
        if span and (span[1] > end or span[1] - span[0] >= words):
            group.append(span)
            end = max(end, span[1])


def join_by_seed(rows: DataFrame, values: DataFrame, common: DataFrame) -> DataFrame:
    """``rows`` with the row that ``values`` has for their seed; rows of ``common`` seeds are spread by document."""
    common = F.broadcast(common.select("seed", F.lit(SALTS).alias("salts")))
    salts = F.coalesce("salts", F.lit(1))
    rows = rows.join(common, "seed", "left").withColumn("salt", F.pmod(F.xxhash64("doc_id"), salts).cast("int"))
    values = values.join(common, "seed", "left").withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return rows.drop("salts").join(values.drop("salts"), ["seed", "salt"]).drop("salt")


def shared_passages(docs: DataFrame, words: int = 40, similarity: float = 0.8) -> DataFrame:
    """Passages of about ``words`` words or more that an earlier document holds too.

    One row for each: ``doc_id``, ``source_id``, ``start`` and ``n_words`` in
    the document, ``source_start`` and ``source_words`` in the source, and
    ``n_equal`` words.  ``source_id`` is the smallest id of a document with
    those words, so a passage of n documents gives about n - 1 rows, and
    documents with a passage in common are linked through its source.  Edges
    may fall up to eight words short.  Rows without an id or text have no
    passages; rows that share an id count as one document.
    """
    spark = docs.sparkSession
    found = text_seeds(docs)
    folder = fresh_dir(spark, "shared-seeds")
    sources = found.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"), F.count("*").alias("uses")
    )
    sources.filter("source_id < last").drop("last").write.parquet(f"{folder}/sources")
    sources = spark.read.schema("seed bigint, source_id bigint, uses bigint").parquet(f"{folder}/sources")
    total = sources.agg(F.sum("uses")).first()[0] or 0
    common = sources.filter(F.col("uses") * COMMON > total)
    shared = join_by_seed(found, sources.drop("uses"), common)
    shared.write.parquet(f"{folder}/rows")
    shared = spark.read.schema(shared.schema).parquet(f"{folder}/rows")
    own = F.struct("word", "before", "after", "later")
    there = shared.filter("doc_id = source_id").groupBy("seed").agg(F.min(own).alias("there"))
    matches = (
        join_by_seed(shared.filter("doc_id > source_id"), there, common)
        .select("doc_id", "source_id", "word", "before", "after", "later",
                *(F.col(f"there.{c}").alias(f"source_{c}") for c in ("word", "before", "after", "later")))
        .repartition("doc_id")
        # Of several places for one word a chain can take only one, as places there must ascend.
        .sortWithinPartitions("doc_id", "source_id", "word", F.desc("source_word"))
    )

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                columns = [batch[c].to_pylist() for c in ("doc_id", "source_id", "word", "source_word")]
                sides = (
                    np.stack([batch[p + c].to_numpy() for c in ("before", "after", "later")], axis=1).astype("<i8").tobytes()
                    for p in ("", "source_")
                )
                own, other = ([side[i : i + 24] for i in range(0, len(side), 24)] for side in sides)
                yield from zip(*columns, own, other)

        names = ["doc_id", "source_id", "start", "n_words", "source_start", "source_words", "n_equal"]
        output = []
        for doc_id, group in groupby(rows(), lambda row: row[0]):
            # Seeds and pairs of seeds often give the same match.
            matches = {s: list({m[2:4]: m[2:] for m in part}.values()) for s, part in groupby(group, lambda row: row[1])}
            output += [(doc_id, *passage) for passage in passages(matches, words, similarity)]
            if len(output) > 10_000:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*output)], names)
                output = []
        if output:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*output)], names)

    return matches.mapInArrow(
        aligned,
        "doc_id bigint, source_id bigint, start bigint, n_words bigint, source_start bigint, source_words bigint, n_equal bigint",
    )
