"""Token counts by a tokenizer file, also for texts too long to encode at once.

A huge text is encoded in overlapping windows with the place of each token.
Two neighbouring windows are spliced where both start a token right after
white space: a tokenizer that never joins text across white space encodes
what follows such a place alike, whatever stood before.  Where an overlap has
no such place it is widened, and in the end the window itself, so a text
without any white space is still counted right.

Shorter texts are cut at white space, too, and each distinct word is encoded
once per worker.  Tokenizers that keep white space in their tokens get whole
texts instead.

Counting runs as a map over the rows, without a shuffle.  A null text counts
as empty; an empty text has no tokens.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of a window, and by how many windows overlap at first.
WINDOW, OVERLAP = 32_768, 512
#: Words whose counts a worker remembers before it forgets the older half.
REMEMBERED = 600_000

SPACES = " \t\n\r\x0b\f"


def _places(starts: np.ndarray, text: str, begin: int) -> set[int]:
    """Where, in the whole text, a token starts right after white space of this window."""
    return {int(p) for p in np.unique(starts) if p > begin and text[p - 1] in SPACES}


def count_spliced(text: str, starts_of, window: int = WINDOW, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``; ``starts_of`` gives the sorted starts of a piece's tokens."""

    def encoded(begin: int, size: int) -> np.ndarray:
        return starts_of(text[begin : begin + size]) + begin

    # Tokens before ``counted`` are in ``total``.
    total, counted, begin, size = 0, 0, 0, window
    starts = encoded(begin, size)
    while begin + size < len(text):
        end, width, splice = begin + size, overlap, None
        while splice is None and width < size:
            following = end - width
            more = encoded(following, window + width)
            shared = _places(starts[starts > following], text, following) & _places(more[more < end], text, following)
            splice = max((p for p in shared if p > counted), default=None)
            width *= 2
        if splice is None:
            size *= 2
            starts = encoded(begin, size)
            continue
        total += int(np.searchsorted(starts, splice) - np.searchsorted(starts, counted))
        counted, begin, size, starts = splice, following, end - following + window, more
    return total + len(starts) - int(np.searchsorted(starts, counted))


class Counter(dict):
    """Number of tokens by UTF-8 word, from a tokenizer file."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        cut = self.tokenizer.pre_tokenizer
        self.by_word = cut is not None and [piece for piece, _ in cut.pre_tokenize_str("a b\nc")] == ["a", "b", "c"]
        self.older: dict[bytes, int] = {}

    def starts_of(self, text: str) -> np.ndarray:
        offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets
        return np.fromiter((start for start, _ in offsets), "i8", len(offsets))

    def __missing__(self, word: bytes) -> int:
        n = self.older.get(word)
        if n is None:
            n = len(self.tokenizer.encode(word.decode(), add_special_tokens=False))
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        if len(word) < 60:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if len(text) > WINDOW:
            return count_spliced(text, self.starts_of)
        if self.by_word:
            return sum(map(self.__getitem__, text.encode().split()))
        return len(self.tokenizer.encode(text, add_special_tokens=False))


@functools.lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """One counter per file and worker process."""
    return Counter(path)


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens (long) of ``text`` by the tokenizer file at ``path``, without added special tokens."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        count = counter(path).count
        return pa.array([count(x.as_py() or "") for x in texts], pa.int64())

    return counts(text)
