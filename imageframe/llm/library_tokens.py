"""Encoding with the tokenizers library, each distinct word once per worker.

The supported tokenizer files drop white space and never let a token span it,
so a text's ids are those of its words in order.  Corpora repeat most words,
which makes this several times faster than passing whole texts.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from imageframe.llm.text import RecentValues, space_separated

#: Bytes of text whose words are looked up together.
SLICE_BYTES = 8_000_000
#: Texts with these are encoded alone: the start of a special token, ASCII separators, and combining marks,
#: some of which only join small letters.
ALONE = "<\\||[\\x1c-\\x1f\u0300-\u036f]"


class WordTokenizer:
    """``encode`` gives a text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each Spark task
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        spec, vocab = json.loads(definition), self.library.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for s, i in vocab.items() if s.endswith(spec["model"]["end_of_word_suffix"])]] = True
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.known = RecentValues(self.encode_words, size=400_000)

    def encode_letters(self, words: list[str]) -> dict[str, bytes]:
        """The ids of runs of letters, many to a text; a few words may be left out."""
        parts, found = [words[at : at + 500] for at in range(0, len(words), 500)], {}
        texts = self.library.encode_batch_fast([" ".join(part) for part in parts], add_special_tokens=False)
        for part, text in zip(parts, texts):
            ids = np.array(text.ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) * 4 + 4).tolist()
            if len(ends) == len(part):  # else some letter became several marks in lower case
                found.update(zip(part, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
        return found

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word; punctuation after letters makes tokens of its own."""
        heads = {word: word.rstrip(string.punctuation) for word in words if not word.isalpha()}
        letters = {word for word in words if word not in heads}
        letters.update(head for head in heads.values() if head.isalpha())
        known = self.encode_letters(list(letters))
        tails = {word: word[len(head) :] if head in known else word for word, head in heads.items()}
        tails.update((word, word) for word in letters.difference(known))
        others = list(set(tails.values()))
        got = self.library.encode_batch_fast(others, add_special_tokens=False)
        rest = {word: np.array(found.ids, "<u4").tobytes() for word, found in zip(others, got)}
        for word, tail in tails.items():
            known[word] = rest[tail] if tail == word else known[heads[word]] + rest[tail]
        return list(map(known.__getitem__, words))

    def words(self, text: str | None) -> list[str]:
        if not text:
            return []
        if not self.special.search(text):
            return space_separated(text)
        # A special token may stand inside a word, which the library cuts there.
        return [word for part in self.special.split(text) for word in space_separated(part)]

    def encode_texts(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of each text, in order.

        Arrow splits and groups the words of many texts at once, and only
        distinct ones are looked up here, in lower case as the tokenizers want it.
        """
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
        start = 0
        while start < len(texts):
            end = 1 + int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_BYTES))
            part = pc.fill_null(texts.slice(start, end - start), "")
            alone = pc.match_substring_regex(part, ALONE)
            lists = pc.utf8_split_whitespace(pc.ascii_lower(pc.if_else(alone, "", part)))
            words = lists.flatten().dictionary_encode()
            ids = pa.array(self.known.look_up(words.dictionary.to_pylist()), pa.binary()).take(words.indices)
            bounds = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy(), dtype=np.int64))[lists.offsets.to_numpy()].tolist()
            data = memoryview(ids.buffers()[2] or b"")
            for i, odd in enumerate(alone.to_pylist()):
                yield self.encode(part[i].as_py()) if odd else bytes(data[bounds[i] : bounds[i + 1]])
            start = end

    def encode(self, text: str | None) -> bytes:
        """The ids of one text."""
        return b"".join(self.known.look_up(self.words(text)))


@functools.lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that its cache outlives a task."""
    return WordTokenizer(definition)
