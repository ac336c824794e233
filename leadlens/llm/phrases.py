"""Phrases whose words occur together more often than apart, per language.

Every task counts runs of up to three words in a trie: a node per first word,
and below it one hash container of the words that follow, which bursts into a
node with a container per second word once it is large.  A run is stored
once, with its words after the first; counts of shorter phrases are sums over
subtrees.  When a trie holds too many entries, its largest subtrees leave the
task as sorted runs.  Spark then merges the runs of a phrase, which all carry
the same first words.

Most words and runs of words are rare, so runs of every length are counted first, by
hash.  A table of bits, of fixed size, tells which can be frequent; runs are
cut before others, as no phrase that contains them can be a candidate.  The
hashes travel sorted, three bytes each, in one row per part of the table.

Texts are cut into pieces at punctuation and line ends, A-Z are lower-cased,
and words lie between spaces and tabs.  A null text is empty, and a null
language is ``und``.  Texts are read in slices, so their length doesn't matter.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import scratch_path

LONGEST = 3
#: A container with more entries bursts.
BURST = 4096
#: Entries and words that a trie may hold before subtrees leave it.
ENTRIES = 250_000
WORDS = 200_000
#: The table of frequent runs has two to this power of bits.
PAIR_BITS = 27
#: Bits of a hash that tell runs with the same place in the table apart.
APART_BITS = 9
#: Low bits of place and hash that travel; the others number the parts of the table.
PACKED_BITS = 24
#: Runs that a task holds before it passes on their hashes.
RUNS = 5_000_000
#: Rows whose texts are taken from a batch at once, as counting copies them several times.
ROWS = 1000
#: Bytes of text that are counted at once.
SLICE = 1 << 20

SEPARATORS = b".,;:!?\n\v\f\r"
LOWER = bytes.maketrans(bytes(range(65, 91)) + SEPARATORS + b"\t", bytes(range(97, 123)) + b"\n" * len(SEPARATORS) + b" ")
BREAK = 0
#: The id of all words that are too rare to count.
RARE = 1
#: Bits for the id of a word in a run; ids stay below WORDS and the words of one slice.
ID_BITS = 21
ID = (1 << ID_BITS) - 1


class _Ids(dict):
    """Ids of words in order of first sight, with the hash of every word.

    Given the bits of ``frequent`` runs, rare words share an id and are not held.
    """

    def __init__(self, frequent: np.ndarray | None = None) -> None:
        super().__init__({b"\n": BREAK, b" ": RARE})
        self.hashes = array("Q", [0, 0])
        self.frequent = None if frequent is None else memoryview(frequent)

    def __missing__(self, word: bytes) -> int:
        key = xxhash.xxh64_intdigest(word)
        if self.frequent is not None:
            at = key >> 1 & (1 << PAIR_BITS) - 1
            if not self.frequent[at >> 3] >> (at & 7) & 1:
                return RARE
        self[word] = found = len(self)
        self.hashes.append(key)
        return found


def _slices(text: bytes) -> Iterator[list[bytes]]:
    """The words of a folded text, about a million bytes at a time, with the breaks between pieces."""
    at = 0
    while at < len(text):
        end = len(text) if at + SLICE >= len(text) else text.find(b" ", at + SLICE)
        end = len(text) if end < 0 else end
        yield [w for w in text[at:end].replace(b"\n", b" \n ").split(b" ") if w]
        at = end


def _keys(ids: _Ids, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A hash for every word and whether it is one, and a hash for every two neighbours and whether both are words."""
    hashes = np.frombuffer(ids.hashes, "u8")[numbers]
    words = numbers != BREAK
    mixed = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xD6E8FEB86659FD93)
    return hashes >> np.uint64(1), words, mixed >> np.uint64(1), words[:-1] & words[1:]


def _triple_keys(keys: np.ndarray, pair_keys: np.ndarray) -> np.ndarray:
    """A hash for every three neighbours, from those of the words and of two neighbours."""
    return (pair_keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + keys[2:]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(1)


def _has_bit(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = (keys & np.uint64((1 << PAIR_BITS) - 1)).astype("i8")
    return ((table[at >> 3] >> (at & 7).astype("u1")) & 1).astype(bool)


class PhraseTrie:
    """Counts of runs of up to three words, with a bounded number of entries."""

    def __init__(self, frequent: np.ndarray | None = None) -> None:
        """``frequent``: bits of the runs to count; without it all are."""
        self.frequent = frequent
        self._reset()

    def _reset(self) -> None:
        self.ids = _Ids(self.frequent)
        self.nodes: dict[int, dict] = {}
        self.burst: set[int] = set()
        self.sizes: Counter = Counter()
        self.tail: list[int] = []
        self.words = 0

    def add(self, text: bytes) -> Iterator[tuple[list[bytes], list[int]]]:
        """Count a text; gives the sorted runs that have to leave."""
        for words in _slices(text):
            self._count(self.tail + [self.ids[w] for w in words])
            if sum(self.sizes.values()) > ENTRIES or len(self.ids) > WORDS:
                yield from self.spill(everything=len(self.ids) > WORDS)
        self._count([*self.tail, BREAK, BREAK])
        self.tail = []

    def _count(self, ids: list[int]) -> None:
        """Count the runs that start at all ids but the last two, which stay for the next slice."""
        self.tail = ids[-2:]
        self.words += len(ids[:-2]) - ids[:-2].count(BREAK)
        if len(ids) < 3:
            return
        numbers = np.array(ids)
        counted = numbers > RARE
        pairs = counted[:-1] & counted[1:]
        triples = pairs[:-1] & pairs[1:]
        if self.frequent is not None:
            keys, _, pair_keys, _ = _keys(self.ids, numbers)
            pairs &= _has_bit(self.frequent, pair_keys)
            triples = pairs[:-1] & pairs[1:] & _has_bit(self.frequent, _triple_keys(keys, pair_keys))
        runs = numbers[:-2] << 2 * ID_BITS | np.where(pairs[:-1], numbers[1:-1], BREAK) << ID_BITS | np.where(triples, numbers[2:], BREAK)
        runs, counts = np.unique(runs[counted[:-2]], return_counts=True)
        nodes, burst, sizes = self.nodes, self.burst, self.sizes
        for run, n in zip(runs.tolist(), counts.tolist()):
            first, key = run >> 2 * ID_BITS, run & (1 << 2 * ID_BITS) - 1
            container = nodes.get(first)
            if container is None:
                container = nodes[first] = {}
            if first in burst:
                container, key = container.setdefault(key >> ID_BITS, {}), key & ID
            if key in container:
                container[key] += n
            else:
                container[key] = n
                sizes[first] += 1
                if len(container) > BURST and first not in burst:
                    self._burst(first)

    def _burst(self, first: int) -> None:
        apart: dict[int, dict] = {}
        for key, n in self.nodes[first].items():
            apart.setdefault(key >> ID_BITS, {})[key & ID] = n
        self.nodes[first] = apart
        self.burst.add(first)

    def spill(self, everything: bool) -> Iterator[tuple[list[bytes], list[int]]]:
        """Take out whole subtrees, the largest first, until half of the entries are left.

        With ``everything`` goes the number of words, as the count of the empty phrase.
        """
        words = list(self.ids)
        left = 0 if everything else ENTRIES // 2
        held = sum(self.sizes.values())
        for first, size in self.sizes.most_common():
            if held <= left:
                break
            held -= size
            yield self._run(words, first)
            del self.sizes[first]
        if everything:
            yield [b""], [self.words]
            tail = [words[i] for i in self.tail]
            self._reset()
            self.tail = [self.ids[w] for w in tail]

    def _run(self, words: list[bytes], first: int) -> tuple[list[bytes], list[int]]:
        """The phrases of one subtree, sorted, with their counts."""
        node = self.nodes.pop(first)
        if first in self.burst:
            self.burst.discard(first)
            rows = ((b, c, n) for b, container in node.items() for c, n in container.items())
        else:
            rows = ((key >> ID_BITS, key & ID, n) for key, n in node.items())
        counts: Counter = Counter()
        head = words[first]
        for b, c, n in rows:
            counts[head] += n
            if b != BREAK:
                pair = head + b" " + words[b]
                counts[pair] += n
                if c != BREAK:
                    counts[pair + b" " + words[c]] += n
        phrases = sorted(counts)
        return phrases, [counts[p] for p in phrases]


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, a few at a time."""
    for batch in batches:
        yield from (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS))


def _packed(hashes: list[np.ndarray], least: int) -> pa.RecordBatch:
    """The hashes by part of the table, each as often as it was seen but ``least`` times at most."""
    keys = np.concatenate(hashes)
    apart = keys >> np.uint64(PAIR_BITS) & np.uint64((1 << APART_BITS) - 1)
    keys &= np.uint64((1 << PAIR_BITS) - 1)
    keys <<= np.uint64(APART_BITS)
    keys |= apart
    keys.sort()
    needed = np.ones(len(keys), bool)
    needed[least:] = keys[least:] != keys[:-least]
    keys = keys[needed]
    parts, starts = np.unique(keys >> np.uint64(PACKED_BITS), return_index=True)
    packed = np.ascontiguousarray(keys.astype("<u4").view("u1").reshape(-1, 4)[:, :3])
    offsets = (np.append(starts, len(keys)) * 3).astype("i4")
    rows = pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
    return pa.RecordBatch.from_arrays([pa.array(parts.astype("i4")), rows], ["part", "hashes"])


def _bits_of_part(rows: pa.Table, least: int) -> pa.Table:
    """One part of the table: a bit for every hash that its rows hold ``least`` times or more."""
    packed = np.frombuffer(b"".join(rows["hashes"].to_pylist()), "u1").reshape(-1, 3)
    keys = np.zeros((len(packed), 4), "u1")
    keys[:, :3] = packed
    keys = keys.view("<u4").ravel()
    keys.sort()
    last = keys[least - 1 :]
    often = last[last == keys[: len(last)]]
    bits = np.zeros(1 << PACKED_BITS - APART_BITS, bool)
    bits[often >> APART_BITS] = True
    found = [np.packbits(bits, bitorder="little").tobytes()] if len(often) else []
    return pa.table({"part": rows["part"][: len(found)], "bits": pa.array(found, pa.binary())})


def frequent_pairs(docs: DataFrame, least: int, text: str = "text") -> np.ndarray:
    """Bits of the hashes of all words, pairs and triples of words that occur ``least`` times or more.

    Rarer ones may share a bit with them, but no frequent one lacks its own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, size = _Ids(), [], 0
        for batch in _rows_of(batches):
            tail = [BREAK, BREAK]
            for words in _slices(b"\n".join(batch.column(0).to_pylist()).translate(LOWER)):
                sequence = tail + [ids[w] for w in words]
                keys, words_here, pair_keys, pairs = _keys(ids, np.array(sequence))
                # The first two were the last of the slice before.
                hashes += [keys[2:][words_here[2:]], pair_keys[1:][pairs[1:]], _triple_keys(keys, pair_keys)[pairs[:-1] & pairs[1:]]]
                size += 3 * len(words)
                tail = sequence[-2:]
                if len(ids) > WORDS:
                    known = list(ids)
                    ids = _Ids()
                    tail = [ids[known[i]] for i in tail]
                if size > RUNS:
                    yield _packed(hashes, least)
                    hashes, size = [], 0
        if hashes:
            yield _packed(hashes, least)

    texts = docs.select(F.col(text).cast("binary").alias("text")).where("text is not null")
    packed = texts.mapInArrow(count, "part int, hashes binary")
    parts = packed.groupBy("part").applyInArrow(lambda rows: _bits_of_part(rows, least), "part int, bits binary")
    table = np.zeros(1 << PAIR_BITS - 3, "u1")
    for row in parts.toLocalIterator():  # the table in parts of 4 KB
        bits = np.frombuffer(row["bits"], "u1")
        table[row["part"] * len(bits) :][: len(bits)] = bits
    return table


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", frequent: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, n): how often every phrase of one to three words occurs in the texts of a language.

    The empty phrase has the number of words.  Given the bits of
    ``frequent`` runs, only those are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}

        def rows(name: str, runs) -> Iterator[pa.RecordBatch]:
            phrases, counts = [], []
            for more, n in runs:
                phrases += more
                counts += n
                if len(phrases) > 50_000:
                    yield batch_of(name, phrases, counts)
                    phrases, counts = [], []
            if phrases:
                yield batch_of(name, phrases, counts)

        def batch_of(name: str, phrases: list[bytes], counts: list[int]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([name] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "n"])

        for batch in _rows_of(batches):
            texts: dict[str, list[bytes]] = {}
            for name, whole in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(name, []).append(whole)
            for name, wholes in texts.items():
                if name not in tries:
                    if len(tries) >= 8:  # a table with many languages: the oldest trie makes room
                        oldest = next(iter(tries))
                        yield from rows(oldest, tries.pop(oldest).spill(everything=True))
                    tries[name] = PhraseTrie(frequent)
                yield from rows(name, tries[name].add(b"\n".join(wholes).translate(LOWER)))
        for name, trie in tries.items():
            yield from rows(name, trie.spill(everything=True))

    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")).where("text is not null")
    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


#: a^2 / (l r) in millionths, rounded down; the products are exact.
SCORE = "(1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"


def _words(phrase: Column) -> Column:
    return F.split(phrase, " ")


def find_collocations(docs: DataFrame, least: int = 10, within: int = 50, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts occur together than apart.

    Candidates are phrases of two or three words that occur ``least`` times or
    more.  Cut in two parts, a phrase scores a^2 / (l r) in millionths, from
    the counts of phrase and parts; the worst cut counts.  A candidate is left
    out if a longer one around it occurs at least ``within`` percent as often.
    """
    path = scratch_path(docs.sparkSession, "phrases")
    counted = count_phrases(docs, text, lang, frequent_pairs(docs, least, text)).withColumn("k", F.when(F.col("phrase") == "", 0).otherwise(F.size(_words(F.col("phrase")))))
    # Parts occur at least as often as their phrase, so rarer ones are not needed.
    counted.where((F.col("n") >= least) | (F.col("k") == 0)).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    totals = stored.where("k = 0").select("lang", F.col("n").alias("n_words"))
    frequent = stored.where(F.col("k") > 0)
    candidates = frequent.where("k > 1").select("lang", "phrase", "k", F.col("n").alias("a"))

    words = _words(F.col("phrase"))
    cuts = F.transform(
        F.sequence(F.lit(1), F.col("k") - 1),
        lambda at: F.struct(at.alias("at"), F.array_join(F.slice(words, F.lit(1), at), " ").alias("first"), F.array_join(F.slice(words, at + 1, F.col("k")), " ").alias("rest")),
    )
    cut = candidates.select("lang", "phrase", "a", F.inline(cuts))
    left = frequent.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", F.expr(SCORE))
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "at", "l", "r")).alias("worst"))

    around = candidates.where("k = 3").select("lang", F.col("a").alias("around"), F.explode(F.array(F.array_join(F.slice(words, 1, 2), " "), F.array_join(F.slice(words, 2, 2), " "))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = worst.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < within * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "worst.l", "worst.r", F.col("n_words").alias("n"), "worst.score")
