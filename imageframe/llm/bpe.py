"""Byte-pair encoding and decoding with the vocabulary of a public tokenizer.

A word starts as a doubly linked list of byte symbols.  A priority queue holds
the merges that neighbouring symbols allow, the lowest rank first and the
leftmost of equal rank; a merge whose symbols have changed since it was queued
is stale and is skipped.  Decoding looks up the ids' vocabulary strings and
joins them.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from imageframe.llm.text import RecentValues, small_batches, space_separated

#: Contractions, letter runs, single numerals and runs of other characters.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairEncoder:
    """Encodes and decodes as a tokenizer file of the lower-case, word-end kind describes.

    ``definition`` is the file's JSON text.  Special tokens in a text become
    their own ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*vocab.items(), *self.special.items()]}
        self.inner = [vocab[c] for c in byte_characters()]
        self.final = [vocab[c + end] for c in byte_characters()]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.splitter = pre_tokenizers.Split(Regex(PIECES), "isolated")
        self.find_pieces = regex.compile(PIECES).findall
        self.pieces = RecentValues(lambda new: map(self.merge, new), size=100_000)
        self.words = RecentValues(lambda new: map(self.word_ids, new))

    def merge(self, piece: str) -> bytes:
        """The ids of one piece, as little-endian unsigned 32-bit integers."""
        data, merges = piece.encode(), self.merges
        ids = [self.inner[b] for b in data[:-1]] + [self.final[data[-1]]]
        last = len(ids) - 1
        if last:
            left, right = list(range(-1, last)), list(range(1, last + 2))
            queue = []
            for i in range(last):
                if found := merges.get((ids[i], ids[i + 1])):
                    queue.append((found[0], i, found[1]))
            heapq.heapify(queue)
            while queue:
                _, i, merged = heapq.heappop(queue)
                j = right[i]
                if ids[i] is None or j > last:
                    continue
                now = merges.get((ids[i], ids[j]))
                if now is None or now[1] != merged:
                    continue  # stale: one of the two has merged with another symbol
                ids[i], ids[j] = merged, None
                right[i] = after = right[j]
                if after <= last:
                    left[after] = i
                    if found := merges.get((merged, ids[after])):
                        heapq.heappush(queue, (found[0], i, found[1]))
                if (before := left[i]) >= 0 and (found := merges.get((ids[before], merged))):
                    heapq.heappush(queue, (found[0], before, found[1]))
            ids = [i for i in ids if i is not None]
        return np.array(ids, "<u4").tobytes()

    def word_ids(self, word: str) -> bytes:
        """The ids of a run of characters without white space."""
        if word.isprintable():
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
            return b"".join(self.pieces.look_up(self.find_pieces(word)))
        # Characters unknown to Python may be letters in the library's version of Unicode.
        pieces = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word))
        return b"".join(self.pieces.look_up([piece for piece, _ in pieces]))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if "<|" not in text:
            return b"".join(self.words.look_up(space_separated(text)))
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special
            else b"".join(self.words.look_up(space_separated(part)))
            for part in self.cut.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, joined by spaces as the file's missing decoder asks."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> BytePairEncoder:
    """One encoder for each Python worker, so that its caches outlive a task."""
    return BytePairEncoder(definition)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row: little-endian unsigned 32-bit integers in a binary.

    A null or empty text has no ids, repeated rows each give a row, and other
    columns of ``docs`` are left out.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in small_batches(batches):
            ids = pa.array((encode(text.as_py()) for text in batch["text"]), pa.binary())
            yield pa.record_batch([batch["doc_id"], ids], ["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, token_ids binary")


def decode_documents(tokens: DataFrame, definition: str) -> DataFrame:
    """``tokens`` with the column ``decoded``: the text of ``token_ids``, null where they are null."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(definition).decode
        for batch in small_batches(batches):
            texts = (decode(ids.as_py()) if ids.is_valid else None for ids in batch["token_ids"])
            yield pa.record_batch(
                [batch["doc_id"], batch["token_ids"], pa.array(texts, pa.string())],
                ["doc_id", "token_ids", "decoded"],
            )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(
        decoded, f"doc_id {kind}, token_ids binary, decoded string"
    )
