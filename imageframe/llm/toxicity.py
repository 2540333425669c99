"""Toxic documents and their offending sentences, by multiple-instance learning.

Only documents are labelled.  A document is toxic if any of its sentences is:
its score is the noisy-or of the sentences' scores, ``1 - (1 - leak) * prod(1 -
p)``, where ``leak`` stands for labels that no sentence explains.  Descent on
the documents' labels therefore trains a logistic score of sentences, which
also tells where a document offends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.llm.text import alnum_words

SENTENCE = re.compile(r"[^.!?\n]+")
SENTENCES = "array<struct<start:int,length:int,score:double>>"


def sentences(text: str | None) -> list[tuple[int, int, set[bytes]]]:
    """Start, length and distinct words of each sentence that has words."""
    spans = ((m.start(), m.end() - m.start(), set(alnum_words(m[0]))) for m in SENTENCE.finditer(text or ""))
    return [span for span in spans if span[2]]


@dataclass
class SentenceModel:
    """``weights`` of the words that matter; any other word weighs nothing."""

    weights: dict[bytes, float]
    bias: float
    leak: float

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """A text's score and those of its sentences that are likelier toxic than not."""
        clean, offending, weight = 0.0, [], self.weights.get
        for start, length, words in sentences(text):
            total = self.bias + sum(weight(w, 0.0) for w in words)
            clean -= np.logaddexp(0.0, total) if total > -30 else 0.0
            if total > 0:
                offending.append({"start": start, "length": length, "score": float(1 / (1 + np.exp(-total)))})
        return float(1 - (1 - self.leak) * np.exp(clean)), offending


def telling(toxic: np.ndarray, texts: np.ndarray, share: float) -> np.ndarray:
    """Which words occur in toxic texts more often than chance explains, given how many words are tried.

    ``toxic`` and ``texts`` count the toxic and all texts with each word;
    ``share`` is that of toxic texts.  The test is the likelihood ratio.
    """
    clean, part = texts - toxic, toxic / np.maximum(texts, 1e-9)
    ratio = toxic * np.log(np.maximum(part, 1e-9) / share) + clean * np.log(np.maximum(1 - part, 1e-9) / (1 - share))
    return (part > share) & (ratio > 5 + np.log(max(1, len(texts))))


def fit_sentences(
    documents: list[tuple[str | None, int]], times: list[int] | None = None, steps: int = 200, rate: float = 0.2
) -> SentenceModel:
    """Train on texts with labels 0 or 1, using the words that tell toxic texts.

    ``times`` says how many copies each text stands for, one if not given.

    Copies would count as evidence again and again, so a text weighs the less,
    the more texts share its typical sentence.  Without both labels every text
    scores the share of label 1.
    """
    labels = np.array([label for _, label in documents], float)
    times = np.ones(len(labels), int) if times is None else np.array(times, int)
    if not 0 < labels.sum() < len(labels):
        return SentenceModel({}, -30.0, float(np.average(labels, weights=times)) if len(labels) else 0.0)
    places, copies, bags = {}, {}, []
    for (text, _), n in zip(documents, times.tolist()):
        found = sentences(text)
        marks = [xxhash.xxh64_intdigest(b" ".join(sorted(words))) for _, _, words in found]
        for mark in set(marks):
            copies[mark] = copies.get(mark, 0) + n
        bag = []
        for _, _, words in found:
            bag.append(np.fromiter((places.setdefault(w, len(places)) for w in words), np.int32, len(words)))
        bags.append((bag, marks))
    shares = times * np.array([1 / np.median([copies[m] for m in marks]) if marks else 1.0 for _, marks in bags])
    among = np.zeros((2, len(places)))
    for (bag, _), share, label in zip(bags, shares, labels.astype(int)):
        if bag:
            among[label, np.unique(np.concatenate(bag))] += share
    kept = telling(among[1], among.sum(axis=0), shares @ labels / shares.sum())
    column = np.cumsum(kept) - 1
    owner, sentence, word, at = [], [], [], 0
    for i, (bag, _) in enumerate(bags):
        for words in bag:
            words = column[words[kept[words]]]
            owner.append(i)
            sentence.append(np.full(len(words), at, np.int32))
            word.append(words.astype(np.int32))
            at += 1
    owner, sentence, word = np.array(owner), np.concatenate(sentence), np.concatenate(word)

    size = int(kept.sum())
    theta = np.concatenate([np.zeros(size), [-10.0, -3.0]])  # word weights, sentence bias, logit of the leak
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[size] + np.bincount(sentence, theta[word], at)
        leak = 1 / (1 + np.exp(-theta[-1]))
        clean = np.log1p(-leak) - np.bincount(owner, np.logaddexp(0, z), len(labels))
        toxic = np.maximum(-np.expm1(clean), 1e-12)
        pull = shares * (1 - labels - labels * np.exp(clean) / toxic)
        slope = pull[owner] / (1 + np.exp(-z))
        gradient = np.concatenate([np.bincount(word, slope[sentence], size), [slope.sum(), pull.sum() * leak]])
        gradient /= shares.sum()
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-5)
        theta -= move
        theta[size] = min(theta[size], -10.0)  # a long text of plain sentences stays clean
    names = np.array(list(places), object)[kept]
    weights = {names[i]: float(theta[i]) for i in np.flatnonzero(theta[:size])}
    return SentenceModel(weights, float(theta[size]), float(1 / (1 + np.exp(-theta[-1]))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000, characters: int = 100_000_000) -> SentenceModel:
    """Train on the labelled documents: at most ``sample`` different texts, chosen by a hash of the text.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``; rows without either are left out, and a null text counts as
    empty.  Copies with the same label count as one text that weighs more.  A
    text that would bring the sample over ``characters`` characters is passed
    over.  Texts are chosen by their hashes and lengths alone, and only the
    chosen ones are read.
    """
    spark, mark = docs.sparkSession, F.xxhash64("text").alias("mark")
    labels = labels.filter("label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    narrow = docs.select("doc_id", mark, F.coalesce(F.length("text"), F.lit(0)).alias("length")).join(labels, "doc_id")
    texts = narrow.groupBy("mark", "label").agg(F.count("*").alias("times"), F.min("doc_id").alias("doc_id"), F.min("length").alias("length"))
    chosen, total = [], 0
    for row in texts.orderBy("mark", "label").limit(sample).collect():
        if total + row.length <= characters:
            chosen.append(row)
            total += row.length
    if not chosen:
        return fit_sentences([])
    wanted = F.broadcast(spark.createDataFrame([(row.doc_id, row.mark) for row in chosen], narrow.select("doc_id", "mark").schema).distinct())
    read = docs.select("doc_id", "text", mark).join(wanted, ["doc_id", "mark"]).dropDuplicates(["mark"]).select("mark", "text").toArrow()
    text = dict(zip(read["mark"].to_pylist(), read["text"].to_pylist()))
    return fit_sentences([(text[row.mark], row.label) for row in chosen], [row.times for row in chosen])


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the offending ``sentences`` of every row.

    ``sentences`` has the start, length and score of each.  A text without
    words, or null, scores the model's leak.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            scores, found = zip(*(model.score(text.as_py()) for text in batch["text"])) if len(batch) else ((), ())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(found, kind)],
                ["doc_id", "score", "sentences"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double, sentences {SENTENCES}")
