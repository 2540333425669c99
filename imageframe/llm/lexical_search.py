"""Ranked search for words: the documents that score highest for the words of each item.

A document's score sums an impact for each word of the item that it holds.  In
a block of documents every word has an impact list, the documents by falling
impact.  The Best Position Algorithm reads the lists of an item's words from
the top and looks each new document up in all of them, which gives its score
and marks its positions as seen.  A list's best position is the last one before
which all have been seen.  No unseen document can score more than the sum of
the impacts at the best positions, so the search of a block ends as soon as
that sum is below the k-th best score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imageframe.llm.text import alnum_words, small_batches
from imageframe.session import fresh_dir

#: Words of items searched for at a time.
ITEM_WORDS = 1_000_000
#: Postings (a word of an item in a document) in a block of documents.
BLOCK = 1_000_000
#: Positions first read from each list; every further step reads twice as many.
FIRST_STEP = 16

TOP_DOCUMENTS_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents
), size AS (
  SELECT count(*)::BIGINT AS documents, sum(len(words))::BIGINT AS total FROM d WHERE len(words) > 0
), held AS (
  SELECT row, doc_id, len(words) AS n, word, count(*) AS tf
  FROM (SELECT row, doc_id, words, unnest(words) AS word FROM d) GROUP BY ALL
), weights AS (
  SELECT word, floor(1000 * ln((2 * any_value(documents) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM held, size GROUP BY word
), wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word
  FROM benchmark
), scores AS (
  SELECT item_id, doc_id, row,
    sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * documents) // total))))::BIGINT AS score
  FROM wanted JOIN held USING (word) JOIN weights USING (word), size GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""

POSTINGS = "doc_id bigint, n bigint, words array<int>, counts array<int>"


class ImpactLists:
    """The words of a block of documents: by word with falling impact, and by document for direct access.

    Postings are given in the order of documents and, within one, of words.
    """

    def __init__(self, document: np.ndarray, word: np.ndarray, impact: np.ndarray, n_words: int):
        self.n_words = n_words
        order = np.lexsort((document, -impact, word))
        self.document, self.impact = document[order], impact[order]
        self.starts = np.searchsorted(word[order], np.arange(n_words + 1))
        self.keys = document * n_words + word
        self.position = np.empty(len(order), np.int64)
        self.position[order] = np.arange(len(order))
        self.seen = np.zeros(len(order), bool)

    def look_up(self, documents: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents' scores for ``words``, and the positions of all their postings."""
        wanted = documents[:, None] * self.n_words + words
        at = np.minimum(np.searchsorted(self.keys, wanted.reshape(-1)), len(self.keys) - 1).reshape(wanted.shape)
        held = self.keys[at] == wanted
        at = self.position[at]
        return np.where(held, self.impact[at], 0).sum(axis=1), at[held]

    def best(self, words: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores for ``words`` (sorted), if at least ``least``.

        Equal scores go to the earlier document.
        """
        start, end = self.starts[words], self.starts[words + 1]
        words, start, end = words[start < end], start[start < end], end[start < end]
        documents, scores, marked = np.empty(0, np.int64), np.empty(0, np.int64), []
        best, step = start.copy(), FIRST_STEP
        while len(words):
            read = np.concatenate([self.document[a : min(a + step, b)] for a, b in zip(best, end)])
            score, positions = self.look_up(new := np.unique(read), words)
            fresh = ~np.isin(new, documents) & (score >= least)
            self.seen[positions] = True
            marked.append(positions)
            documents, scores = np.append(documents, new[fresh]), np.append(scores, score[fresh])
            if len(scores) > k:
                kept = np.lexsort((documents, -scores))[:k]
                documents, scores = documents[kept], scores[kept]
            if len(scores) == k:
                least = max(least, int(scores.min()))
            for i, (a, b) in enumerate(zip(best, end)):
                while a < b and self.seen[a]:
                    ahead = self.seen[a : min(a + 2 * step, b)]
                    a += len(ahead) if ahead.all() else int(ahead.argmin())
                best[i] = a
            # Positions before ``best`` are seen, so its impact bounds what no document seen so far has.
            open_lists = best < end
            if self.impact[best[open_lists]].sum() < least:
                break
            step *= 2
        for positions in marked:
            self.seen[positions] = False
        order = np.lexsort((documents, -scores))
        return documents[order], scores[order]


def _count_words(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of words, and how often it holds each numbered one."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in small_batches(batches):
            totals, found = [], []
            for text in batch["text"]:
                words = alnum_words(text.as_py())
                totals.append(len(words))
                found.append(np.unique(np.fromiter((n for n in map(number.get, words) if n is not None), np.int32), return_counts=True))
            ends = np.cumsum([0, *(len(words) for words, _ in found)], dtype=np.int32)
            lists = [
                pa.ListArray.from_arrays(ends, np.concatenate([part[i] for part in found]).astype(np.int32)) for i in (0, 1)
            ]
            yield pa.record_batch([batch["doc_id"], pa.array(totals, pa.int64()), *lists], ["doc_id", "n", "words", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(counted, POSTINGS).filter("n > 0")


def _document_frequencies(postings: DataFrame, n_words: int) -> np.ndarray:
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            total += np.bincount(batch["words"].flatten().to_numpy(), minlength=n_words)
        held = np.flatnonzero(total)
        yield pa.record_batch([held.astype(np.int32), total[held]], ["word", "n"])

    found = postings.select("words").mapInArrow(summed, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(n_words, np.int64)
    total[found["word"].to_numpy()] = found["n"].to_numpy()
    return total


def word_weight(documents: int, holding: int) -> int:
    """Of a word that ``holding`` of all documents hold: the rarer, the higher."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` (bigint) and ``text``, ``items`` has ``item_id``
    and ``text``; other columns are left alone.  Words are runs of digits,
    letters and non-ASCII characters, A-Z in lower case; each of an item's
    words counts once.  The impact of a word that a document of n words holds
    tf times is ``w * (10^9 tf div (1000 tf + 8 m))`` with the word's weight w and
    ``m = 10 + 90 n N div L``, where N documents have L words.  Ranks start at 1, equal scores are ranked
    by ``doc_id``, a missing one last.  Null and empty texts have no words:
    such documents aren't counted, and such items have no rows.  A repeated
    document or item counts as one of its own.

    Items are searched for in groups of about ``ITEM_WORDS`` words, each in all
    documents, so no task holds more than a group and a block of documents.
    """
    spark = docs.sparkSession

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted({w.decode() for w in alnum_words(text.as_py())}) for text in batch["text"]]
            yield pa.record_batch([batch["item_id"], batch["item"], pa.array(words, pa.list_(pa.string()))], ["item_id", "item", "words"])

    kind = items.schema["item_id"].dataType.simpleString()
    numbered = items.select("item_id", F.monotonically_increasing_id().alias("item"), "text")
    folder = fresh_dir(spark, "item-words")
    numbered.mapInArrow(split, f"item_id {kind}, item bigint, words array<string>").filter(F.size("words") > 0).write.parquet(folder)
    queries = spark.read.parquet(folder)
    groups = -(-(queries.agg(F.sum(F.size("words"))).first()[0] or 0) // ITEM_WORDS)
    found = spark.createDataFrame([], "item bigint, doc_id bigint, score bigint")
    for group in range(groups):
        part = queries.filter(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).select("item", "words").collect()
        found = found.unionByName(_search_group(docs, {r.item: r.words for r in part}, k))
    ranking = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= k)
    return ranked.join(queries.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def _search_group(docs: DataFrame, items: dict[int, list[str]], k: int) -> DataFrame:
    """The k best documents of every block for some items."""
    spark = docs.sparkSession
    numbers = {word.encode(): i for i, word in enumerate(sorted({word for words in items.values() for word in words}))}
    folder = fresh_dir(spark, "postings")
    _count_words(docs, numbers).write.parquet(folder)
    postings = spark.read.schema(POSTINGS).parquet(folder)
    size = postings.agg(F.count("*").alias("documents"), F.sum("n").alias("words")).first()
    holding = _document_frequencies(postings, len(numbers))
    weights = np.array([word_weight(size.documents, n) for n in holding.tolist()], np.int64)
    wanted = {item: np.unique([numbers[word.encode()] for word in words]) for item, words in items.items()}
    shared = spark.sparkContext.broadcast((weights, wanted))
    documents, total = size.documents, size.words

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value
        least = Counter()  # the k-th best score of the blocks so far
        for block in _blocks(batches):
            block = block.sort_by([("doc_id", "ascending")])
            lists = block["words"].combine_chunks()
            word, count = lists.flatten().to_numpy(), block["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            if not len(word):
                continue
            n = np.array([90 * x * documents // total for x in block["n"].to_pylist()], np.int64)
            document = np.repeat(np.arange(len(block)), lists.value_lengths().to_numpy())
            impact = weights[word] * (1_000_000_000 * count // (1000 * count + 8 * (10 + n[document])))
            impacts, rows = ImpactLists(document, word.astype(np.int64), impact, len(weights)), []
            for item, words in wanted.items():
                best, scores = impacts.best(words, k, max(1, least[item]))
                rows += zip([item] * len(best), best.tolist(), scores.tolist())
                if len(best) == k:
                    least[item] = int(scores[-1])
            item, best, score = zip(*rows) if rows else ((), (), ())
            ids = block["doc_id"].combine_chunks().take(pa.array(best, pa.int64()))
            yield pa.record_batch([pa.array(item, pa.int64()), ids, pa.array(score, pa.int64())], ["item", "doc_id", "score"])

    return postings.mapInArrow(searched, "item bigint, doc_id bigint, score bigint")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Documents gathered until they have ``BLOCK`` postings."""
    held, size = [], 0
    for batch in small_batches(batches, 1000):
        held.append(batch)
        size += len(batch["words"].flatten())
        if size >= BLOCK:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
