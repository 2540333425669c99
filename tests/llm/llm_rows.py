"""Made-up documents, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, word string, row string, key string"


def prose(seed: int, words: int) -> str:
    """Made-up sentences, the same for the same seed."""
    draw = random.Random(seed)
    syllables = ["an", "to", "re", "li", "mo", "ber", "üng", "ción", "sta", "vel"]
    out = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) + draw.choice(["", "", "", ",", ".\n"]) for _ in range(words)]
    return " ".join(out)


def document_rows() -> list[tuple]:
    texts = {i: prose(i, 30 + 7 * i) for i in range(40)}
    texts |= {
        40: None, 41: "", 42: " \n\t ", 43: "one", 44: "two words", 45: texts[3], 46: texts[3] + " more", 47: texts[3],
        48: "x" * 5000, 49: "same line\n" * 400, 50: "日本語 Ünï 😀 \x1c\x1d q\x0bz", 51: prose(51, 30_000),
        52: "# $ % & | <a> * " * 40, 53: texts[7].upper(), 54: "a b c " * 3,
    }
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), "clash", "clash", "clash") for i, t in texts.items()]
    # Repeated rows, a repeated id with another text, and nulls everywhere.
    return [*rows, rows[5], rows[5], (6, prose(99, 80), None, None, None, None, None, None), (None, texts[9], None, None, None, None, None, None), (None,) * 8]
