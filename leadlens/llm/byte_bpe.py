"""Byte-level BPE by a rank file: text to token ids and back.

A text is cut into pre-tokens by a split pattern, and each is encoded alone.
The pairs of neighbouring symbols wait in a queue with one bucket per merge
rank.  A bitmap of bitmaps marks the ranks in use, so the next rank is found
by three find-first-set steps however many pairs wait.  Symbols form a linked
list; an entry whose pair is gone is skipped when its turn comes.  The work
for one pre-token thus grows nearly in proportion to its length, also for a
text of megabytes without a single break.

Encoding runs as a map over the rows, without a shuffle.  A null text gives a
null result, an empty one no ids.
"""

from __future__ import annotations

import array
import base64
import functools
import itertools
import re
from collections.abc import Iterable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions, words, numbers and signs with the space before them; white space otherwise.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of non-space with the space before them, and white space otherwise.  Cutting a
#: text at these first leaves all pre-tokens whole, and most runs occur again and again.
#: The four ASCII separators count as white space in Python's ``re`` only.
RUNS = r"""\x20?[\S\x1C-\x1F]+|[^\S\x1C-\x1F]+(?![\S\x1C-\x1F])|[^\S\x1C-\x1F]+"""

#: Runs whose ids a worker remembers before it forgets the older half.
REMEMBERED = 1_600_000
#: Runs of one text that are held at once.
AT_ONCE = 500_000

BITS = [1 << i for i in range(1024)]


class Codec(dict):
    """Ids of runs, as packed 32-bit integers, by their text; computed when first asked for."""

    def __init__(self, path: str, pattern: str) -> None:
        import regex

        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, self.ranks))
        self.split = regex.compile(pattern).findall
        self.runs = re.compile(RUNS if pattern == PATTERN else r"(?s).+")
        self.older: dict[str, bytes] = {}
        # The rank queue: 256 ranks to a group, a bit for each rank and for each group in use.
        self.groups = [0] * (len(self.tokens) // 256 + 1)
        self.waiting: dict[int, list[int]] = {}

    def __missing__(self, run: str) -> bytes:
        ids = self.older.get(run)
        if ids is None:
            pieces = self.split(run)
            if len(pieces) > 1:
                ids = b"".join(map(self.__getitem__, pieces))
            else:
                data = run.encode()
                rank = self.ranks.get(data)
                ids = array.array("i", self.merge(data) if rank is None else [rank]).tobytes()
            if len(run) > 60:
                return ids
        if len(self) >= REMEMBERED // 2:
            self.older.clear()
            self.older = dict(self)
            self.clear()
        self[run] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token that is not a token itself.

        A symbol starts at its position and ends where the next one starts.
        ``pair[at]`` is the rank of the symbol at ``at`` with the next one;
        an entry of the queue that no longer equals it is stale.
        """
        rank_of, longest, n = self.ranks.get, self.longest, len(piece)
        groups, waiting, bits, top = self.groups, self.waiting, BITS, 0
        # Past both ends lies a place that no pair reaches.
        after, before, pair = [*range(1, n + 1), n + longest], [*range(-1, n)], [-1] * (n + 1)
        changed: Iterable[int] = range(n - 1)
        while True:
            for at in changed:
                end = after[after[at]]
                rank = rank_of(piece[at:end]) if end <= n and end - at <= longest else None
                if rank is None:
                    pair[at] = -1
                    continue
                pair[at] = rank
                if rank in waiting:
                    heappush(waiting[rank], at)
                else:
                    waiting[rank] = [at]
                    group = rank >> 8
                    groups[group] |= bits[rank & 255]
                    top |= bits[group]
            while top:
                group = (top & -top).bit_length() - 1
                used = groups[group]
                rank = group << 8 | (used & -used).bit_length() - 1
                places = waiting[rank]
                at = heappop(places)
                if not places:
                    del waiting[rank]
                    groups[group] = used = used & (used - 1)
                    if not used:
                        top &= top - 1
                if pair[at] == rank:
                    break
            else:
                break
            gone = after[at]
            after[at] = behind = after[gone]
            pair[gone] = -1
            before[behind] = at
            left = before[at]
            changed = (left, at) if left >= 0 else (at,)
        ids, at = [], 0
        while at < n:
            ids.append(rank_of(piece[at : after[at]]))
            at = after[at]
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if len(text) <= AT_ONCE:
            return b"".join(map(self.__getitem__, self.runs.findall(text)))
        runs = (m[0] for m in self.runs.finditer(text))
        return b"".join(b"".join(map(self.__getitem__, part)) for part in iter(lambda: list(itertools.islice(runs, AT_ONCE)), []))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def codec(path: str, pattern: str = PATTERN) -> Codec:
    """One codec per file and worker process."""
    return Codec(path, pattern)


def _lists(packed: list[bytes | None]) -> pa.Array:
    """Packed ids as a column of integer lists."""
    sizes = np.fromiter((len(x) // 4 if x else 0 for x in packed), "i8", len(packed))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("i4")
    values = pa.array(np.frombuffer(b"".join(x or b"" for x in packed), "<i4"))
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array([x is None for x in packed]))


def encode(text: Column, path: str, pattern: str = PATTERN) -> Column:
    """Token ids (array of int) of ``text`` by the rank file at ``path``."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        known = codec(path, pattern)
        return _lists([None if t is None else known.encode(t) for t in (x.as_py() for x in texts)])

    return ids(text)


def decode(ids: Column, path: str, pattern: str = PATTERN) -> Column:
    """The bytes (binary) that ``ids`` stand for."""

    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        known = codec(path, pattern)
        return pa.array([known.decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.binary())

    return data(ids)
