"""Splitting texts into words inside Spark tasks, and a cache of bounded size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

#: Maps the bytes A-Z to a-z and leaves all others, so UTF-8 text stays valid.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: As ASCII_LOWER, with every ASCII byte that is neither a digit nor a letter made a space.
ALNUM_LOWER = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in ASCII_LOWER)

#: Unicode white space.  ``str.split`` also splits at the four control characters below.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def lower_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case, as UTF-8."""
    return text.encode().translate(ASCII_LOWER).split() if text else []


def alnum_words(text: str | None) -> list[bytes]:
    """Runs of ASCII digits, ASCII letters (in lower case) and non-ASCII characters, as UTF-8."""
    return text.encode().translate(ALNUM_LOWER).split() if text else []


def space_separated(text: str) -> list[str]:
    """Runs of characters that are not Unicode white space."""
    if any(c in text for c in _SEPARATORS):
        return [x for x in _SPACE.split(text) if x]
    return text.split()


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is made of a batch stays small too."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


class RecentValues:
    """Values of a function of a string, kept for the strings seen recently.

    At most ``2 * size`` values are held: when the newer half is full, the
    older half is dropped.  Strings over ``longest`` characters are never kept.
    """

    def __init__(self, of_all: Callable[[list[str]], Iterable], size: int = 200_000, longest: int = 64):
        self.of_all, self.size, self.longest = of_all, size, longest
        self.newer, self.older = {}, {}

    def look_up(self, keys: list[str]) -> list:
        """The values of ``keys``, in order; those not held are computed in one call."""
        newer = self.newer
        missing = []
        for key in set(keys).difference(newer):
            value = self.older.get(key)
            if value is None:
                missing.append(key)
            else:
                newer[key] = value
        if missing:
            newer.update(zip(missing, self.of_all(missing)))
        found = list(map(newer.__getitem__, keys))
        for key in missing:
            if len(key) > self.longest:
                del newer[key]
        if len(newer) >= self.size:
            self.older, self.newer = newer, {}
        return found
