"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a token is that of its class, given the tokens before it,
times that of the token within its class.

* Classes are runs of the words' last two bytes, cut so that each class has
  about the same share of all tokens; the end of a text is a class of its own.
* The softmax over classes has three features, hashed into buckets: the last
  token, the one before it (a skip feature), and both together.  Tasks take
  gradient steps on their own texts from shared weights, and after each round
  the weights become the average over tasks, by tokens.
* The softmax within a class has a bias for each word.  Its best weights are
  known without descent: the word's share of its class, less what is set
  aside for words never seen (the share of words seen once).

Words that make up at least one in ``COMMON`` of all tokens, of which there
can be no more than ``COMMON``, are sent to every task with their counts.  The
counts of all others meet their occurrences in a join.
"""

from __future__ import annotations

import bisect
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.llm.text import lower_words
from imageframe.session import fresh_dir

#: Stands for the end of a text; no word can hold a line break.
END = b"\n"
COMMON = 1_000_000
LONGEST = 64
SLICE_CHARS = 4_000_000
ROWS_PER_CHUNK = 512


def tokens(text: str | None) -> list[bytes]:
    return [*lower_words(text), END]


def in_slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The tokens of each text, a few million characters at a time."""
    part, size = [], 0
    for text in texts:
        part.append(tokens(text := text.as_py()))
        size += len(text or "")
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and ``count`` over all tokens of the column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def flushed():
            return pa.record_batch(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "count"]
            )

        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens(text.as_py()))
                if len(counts) > 500_000:
                    yield flushed()
                    counts.clear()
        yield flushed()

    return texts.select("text").mapInArrow(counted, "word binary, count bigint").groupBy("word").agg(
        F.sum("count").alias("count")
    )


@dataclass
class Model:
    """What tasks need to score tokens; ``weights`` has a row for each feature bucket."""

    tokens: int
    distinct: int
    cuts: list[bytes]
    known: np.ndarray
    unseen: np.ndarray
    weights: np.ndarray
    common: dict[bytes, int] = field(default_factory=dict)

    def word_class(self, word: bytes) -> int:
        """0 for the end of a text, else the run that the word's ending falls into."""
        return 0 if word == END else 1 + bisect.bisect_right(self.cuts, word[:-3:-1])

    def features(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Buckets (token, feature) of the contexts; before a text's start stands the code 0."""
        buckets = len(self.weights) // 3
        last = np.concatenate([[0], codes[:-1]]).astype(np.uint64)
        last[starts] = 0
        before = np.concatenate([[0], last[:-1]]).astype(np.uint64)
        before[starts] = 0
        both = (last * np.uint64(0x9E3779B1) + before * np.uint64(0x85EBCA77)) >> np.uint64(13)
        found = np.stack([last % buckets, before % buckets + buckets, both % buckets + 2 * buckets], axis=1)
        return found.astype(np.int64)

    def class_probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights[features[:, 0]]
        scores += self.weights[features[:, 1]]
        scores += self.weights[features[:, 2]]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def indexed(model: Model, texts: list[list[bytes]]):
    """Distinct words, each token's place among them, its class, its context and the texts' starts."""
    flat = [word for text in texts for word in text]
    words = list(set(flat))
    place = dict(zip(words, range(len(words))))
    at = np.fromiter(map(place.__getitem__, flat), np.int32, len(flat))
    starts = np.cumsum([0, *map(len, texts[:-1])])
    codes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))[at]
    endings = [word[-2:] for word in words]
    class_of = {ending: model.word_class(ending) for ending in set(endings)}
    classes = np.fromiter(map(class_of.__getitem__, endings), np.int32, len(words))
    return words, at, classes, model.features(codes, starts), starts


def fit_counts(counts: DataFrame, classes: int, buckets: int) -> Model:
    """The count-based parts of the model; its class weights are all zero."""
    # At most 65,793 endings of up to two bytes, whatever the number of words.
    ending = F.when(F.length("word") < 3, F.col("word")).otherwise(F.expr("substring(word, length(word) - 1, 2)"))
    rows = counts.groupBy(ending.alias("ending"), (F.col("word") == F.lit(END)).alias("is_end")).agg(
        F.sum("count").alias("n"), F.count("*").alias("distinct"), F.count_if(F.col("count") == 1).alias("once")
    ).collect()
    total = sum(r.n for r in rows)
    cuts, mass = [], 0
    inner = sorted((bytes(r.ending)[::-1], r) for r in rows if not r.is_end)
    step = sum(r.n for _, r in inner) / (classes - 1)
    for ending, r in inner:
        if mass >= step * (len(cuts) + 1) and len(cuts) < classes - 2:
            cuts.append(ending)
        mass += r.n
    weights = np.zeros((3 * buckets, classes), np.float32)
    model = Model(total, sum(r.distinct for r in rows), cuts, np.zeros(classes), np.zeros(classes), weights)
    size, once = np.zeros(classes), np.zeros(classes)
    for r in rows:
        at = 0 if r.is_end else model.word_class(bytes(r.ending))
        size[at] += r.n
        once[at] += r.once
    share = (once + 0.5) / (size + 1)
    share[0] = 1e-9  # every text ends
    model.unseen = np.log10(share)
    model.known = np.log10((1 - share) / np.maximum(size, 1))
    return model


def descend(model: Model, features: np.ndarray, classes: np.ndarray, rate: float, batch: int = 16_384) -> None:
    """Gradient steps on the class weights, in place, over consecutive batches of tokens."""
    size, width = model.weights.shape
    buckets = size // 3
    for at in range(0, len(classes), batch):
        part, true = features[at : at + batch], classes[at : at + batch]
        slope = model.class_probabilities(part)
        slope[np.arange(len(true)), true] -= 1
        # A bucket met n times moves by its mean slope times the root of n.
        step = rate / np.sqrt(np.maximum(np.bincount(part.ravel(), minlength=size), 1))
        keys, sums = part.T - np.arange(0, size, buckets)[:, None], np.empty((width, 3, buckets))
        for row, slopes in zip(sums, slope.T.astype(np.float64)):
            for feature in range(3):
                row[feature] = np.bincount(keys[feature], slopes, buckets)
        model.weights -= (sums.reshape(width, size) * step).T


def train_round(texts: DataFrame, model: Model, rate: float) -> None:
    """Let every task descend from the model's weights, then take the average by tokens."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    shape = model.weights.shape

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = shared.value, 0
        own.weights = (start := own.weights).copy()
        for batch in batches:
            for part in in_slices(batch["text"]):
                _, at, classes, features, _ = indexed(own, part)
                descend(own, features, classes[at], rate)
                seen += len(at)
        found, own.weights = own.weights, start
        if seen:
            chunks = range(0, shape[0], ROWS_PER_CHUNK)
            sums = [(found[i : i + ROWS_PER_CHUNK] * np.float32(seen)).tobytes() for i in chunks]
            yield pa.record_batch([pa.array(chunks, pa.int64()), pa.array(sums, pa.binary()), pa.array([seen] * len(sums))],
                                  ["chunk", "total", "n"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = {}, Counter()  # a part of one model, however many tasks add to it
        for batch in batches:
            for chunk, total, n in zip(*(batch[c].to_pylist() for c in ("chunk", "total", "n"))):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(total, np.float32).astype(np.float64)
                seen[chunk] += n
        means = [(totals[c] / seen[c]).astype(np.float32).tobytes() for c in totals]
        yield pa.record_batch([pa.array(totals.keys(), pa.int64()), pa.array(means, pa.binary())], ["chunk", "mean"])

    sums = texts.select("text").mapInArrow(trained, "chunk bigint, total binary, n bigint")
    means = sums.repartition(8, "chunk").mapInArrow(summed, "chunk bigint, mean binary").collect()
    for row in means:
        mean = np.frombuffer(row["mean"], np.float32).reshape(-1, shape[1])
        model.weights[row.chunk : row.chunk + len(mean)] = mean
    shared.destroy()


def score_texts(
    docs: DataFrame, held_out: str = "held_out", classes: int = 32, buckets: int = 4096, rounds: int = 2, rate: float = 0.05
) -> DataFrame:
    """Train on the rows where the boolean column ``held_out`` is false, and score all rows.

    Returns for each row ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one unigrams) and ``score`` (by
    the model).  A null text is empty, and a null ``held_out`` counts as false.
    An unseen word stands for all unseen words of its class.  Reading ``docs``
    twice must give its rows in the same order, as tables in files do.
    """
    spark = docs.sparkSession
    out = F.coalesce(F.col(held_out), F.lit(False))
    docs = docs.select(F.col("doc_id"), "text", out.alias("held_out"))
    train = docs.filter(~F.col("held_out"))
    folder = fresh_dir(spark, "word-counts")
    count_words(train).write.parquet(folder)
    counts = spark.read.schema("word binary, count bigint").parquet(folder)
    model = fit_counts(counts, classes, buckets)
    part = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for turn in range(rounds):  # each text takes part in one round
        train_round(train.filter(F.coalesce(part, F.lit(0)) == turn), model, rate)

    common = (F.col("count") * COMMON >= model.tokens) & (F.length("word") <= LONGEST)
    model.common = {bytes(r.word): r["count"] for r in counts.filter(common).toLocalIterator()}
    shared = spark.sparkContext.broadcast(model)
    floor = math.log10(model.tokens + model.distinct + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = ["row_id", "doc_id", "held_out", "word", "class", "n", "n_known", "base", "score"]
        for batch in batches:
            done = 0
            for texts in in_slices(batch["text"]):
                words, at, kinds, features, starts = indexed(own, texts)
                seen = np.fromiter((own.common.get(w, 0) for w in words), np.int64, len(words))
                known = seen > 0
                inside = np.where(known, own.known[kinds] + np.log10(np.maximum(seen, 1)), 0.0)
                base = np.where(known, np.log10(seen + 1) - floor, 0.0)
                score = inside[at]
                for i in range(0, len(at), 65_536):
                    chances = own.class_probabilities(features[i : i + 65_536])
                    true = kinds[at[i : i + 65_536]]
                    score[i : i + 65_536] += np.log10(np.maximum(chances[np.arange(len(true)), true], 1e-30))
                per_text = [np.add.reduceat(x, starts) for x in (known[at].astype(np.int64), base[at], score)]
                # The other words, once for each text that has them.
                text_of = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
                rare = ~known[at]
                pairs, times = np.unique(text_of[rare] * np.int64(len(words)) + at[rare], return_counts=True)
                owner, word = np.divmod(pairs, len(words))
                zeros = np.zeros(len(pairs))
                rows = batch.slice(done, len(texts))
                ids = rows["row_id"].to_numpy()
                # A text's own row has a key that no word can equal, so that these rows spread out.
                keys = [b"\n" + int(i).to_bytes(8, "little", signed=True) for i in ids] + [words[i] for i in word.tolist()]
                both = pa.array(np.concatenate([np.arange(len(texts)), owner]))
                sizes = np.array([len(t) for t in texts])
                joined = lambda own_rows, others: pa.array(np.concatenate([own_rows, others]))
                yield pa.record_batch([
                    rows["row_id"].take(both), rows["doc_id"].take(both), rows["held_out"].take(both),
                    pa.array(keys, pa.binary()), joined(np.full(len(texts), -1, np.int32), kinds[word]),
                    joined(sizes, times), joined(per_text[0], zeros.astype(np.int64)),
                    joined(per_text[1], zeros), joined(per_text[2], zeros),
                ], names)
                done += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.withColumn("row_id", F.monotonically_increasing_id()).mapInArrow(
        scored,
        f"row_id bigint, doc_id {id_type}, held_out boolean, word binary, class int, n bigint, "
        "n_known bigint, base double, score double",
    )
    joined = parts.join(counts.filter(~common), "word", "left")
    count, n, word_row = F.coalesce("count", F.lit(0)), F.col("n"), F.col("class") >= 0
    table = lambda values: F.get(F.array(*map(F.lit, values.tolist())), F.col("class"))
    inside = F.when(count > 0, table(model.known) + F.log10(count)).otherwise(table(model.unseen))
    return joined.groupBy("row_id").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("held_out").alias("held_out"),
        F.sum(F.when(word_row, 0).otherwise(n)).alias("n_tokens"),
        F.sum(F.when(word_row & (count > 0), n).otherwise(F.col("n_known"))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.sum(F.when(word_row, n * (F.log10(count + 1) - floor)).otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.when(word_row, n * inside).otherwise(F.col("score"))).alias("score"),
    ).drop("row_id")
