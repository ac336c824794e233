"""Log probability of texts under a class-based model of words.

Words are put into classes by exchange: a word moves to the class where its
neighbours' classes tell most about each other, judged by the counts of
all pairs of words.  The probability of a word is that of its class after the
class before it, times the word's share of its class.

Every word of the training texts counts, in a stored table that grows with
them.  Words of at least one in ``FREQUENT`` tokens, of which there can be no
more than that, get classes and are known to every task; the others share a
class of their own, and their counts are joined.  Texts are read in slices,
so their length doesn't matter.

A-Z are lower-cased; words lie between ASCII white space, and each text ends
with one more token.  A null text is empty.  Without training texts every
token has probability one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.session import cut_lineage, scratch_path

#: There are at most this many frequent words.
FREQUENT = 1 << 20
CLASSES = 64
PASSES = 8
#: Share of the words that may move in one pass: they judge each other by counts that their moves change.
MOVING = 0.5
#: Weight of a class's overall share beside what was seen after the class before.
PRIOR = 20.0

END, RARE = 0, 1
SLICE = 1 << 20
SPACES = b"\t\n\v\f\r"
FOLD = bytes.maketrans(bytes(range(65, 91)) + SPACES, bytes(range(97, 123)) + b" " * len(SPACES))
#: Different words, or word pairs, that a task holds before it passes on their counts.
HELD = 400_000
#: Words whose move is judged in one group.
GROUP = 1024


def word_slices(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about a million bytes at a time."""
    at = 0
    while at < len(text):
        end = at + SLICE
        # A slice ends at white space of any kind.
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        yield [w for w in text[at:end].translate(FOLD).split(b" ") if w]
        at = end


def _texts(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts; the empty word stands for the ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            counts[b""] += batch.num_rows
            for whole in batch.column(0).to_pylist():
                for words in word_slices(whole):
                    counts.update(words)
                    if len(counts) > HELD:
                        yield flush()
                        counts.clear()
        yield flush()

    return _texts(docs, text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Ids of the frequent words, most frequent first, after those of the end and of all other words."""

    def __init__(self, words: list[str], counts: list[int], ends: int) -> None:
        self.words = words
        self.counts = np.array([ends, 0, *counts], "i8")

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {w.encode(): i for i, w in enumerate(self.words, RARE + 1)}

    def __getstate__(self) -> dict:
        return {"words": self.words, "counts": self.counts}


def _pairs(docs: DataFrame, vocabulary: Vocabulary, text: str) -> DataFrame:
    """(a, b, n): how often word b follows word a, texts beginning after an end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = vocabulary.ids

        def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
            # The first id of a part repeats the last of the part before.
            keys = np.concatenate([p[:-1] << 32 | p[1:] for p in parts])
            keys, n = np.unique(keys, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array((keys >> 32).astype("i4")), pa.array((keys & 0xFFFFFFFF).astype("i4")), pa.array(n)], ["a", "b", "n"])

        parts, size = [], 0
        for batch in batches:
            for whole in batch.column(0).to_pylist():
                last = END
                for words in word_slices(whole):
                    part = np.array([last, *[ids.get(w, RARE) for w in words]], "i8")
                    last = int(part[-1])
                    parts.append(part)
                    size += len(part)
                    if size > 10 * HELD:
                        yield counted(parts)
                        parts, size = [], 0
                parts.append(np.array([last, END], "i8"))
        if parts:
            yield counted(parts)

    return _texts(docs, text).mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _h(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_classes(word: np.ndarray, slot: np.ndarray, n: np.ndarray, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that each word fits best, from the class counts around it.

    ``table`` counts pairs of classes.  Entries say that word number ``word``
    was ``n`` times beside the class in ``slot``: after it, or before it for
    slots beyond the table's width.  They are sorted by word, and every word
    has some; ``own`` has its present class.  A word fits by how much the log
    likelihood of all pairs rises when it joins, its own counts being taken out
    of its present class first.
    """
    classes = table.shape[0] - 2
    beside = np.concatenate([table[:, :classes], table.T[:, :classes]])
    logs, sizes = _h(beside), table.sum(axis=1)[:classes]
    gain = _h(beside[slot] + n[:, None]) - logs[slot]
    entry, present = np.arange(len(slot)), own[word]
    gain[entry, present] = logs[slot, present] - _h(np.maximum(beside[slot, present] - n, 0))
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    fit = np.add.reduceat(gain, starts, axis=0)
    total = np.bincount(word, n * (slot < len(table)), len(own))
    size = _h(sizes + total[:, None]) - _h(sizes)
    at = np.arange(len(own))
    size[at, own] = _h(sizes[own]) - _h(np.maximum(sizes[own] - total, 0))
    return (fit - 2 * size).argmax(axis=1)


class ClassModel:
    """Classes of the frequent words, and how classes follow each other."""

    def __init__(self, vocabulary: Vocabulary, classes: np.ndarray, table: np.ndarray, tokens: int, distinct: int) -> None:
        self.vocabulary, self.classes, self.tokens = vocabulary, classes, tokens
        # Each known word, and all unknown ones together, count once more than seen.
        self.weight = tokens + distinct + 1
        counts = vocabulary.counts + 1.0
        counts[RARE] = self.weight - counts.sum() + counts[RARE]
        share = np.bincount(classes, counts, len(table)) / self.weight
        share = np.where(share > 0, share, 1.0)
        follows = (table + PRIOR * share) / (table.sum(axis=1, keepdims=True) + PRIOR)
        #: By how much the class before changes the log probability of a class.
        self.change = np.log10(follows / share)
        self.logs = np.log10(vocabulary.counts + 1.0)


def likelihood(table: np.ndarray) -> float:
    """How much the class before tells of a class, over all counted pairs."""
    return _h(table).sum() - _h(table.sum(axis=0)).sum() - _h(table.sum(axis=1)).sum()


def _class_table(pairs: DataFrame, of: np.ndarray, k: int) -> tuple[DataFrame, np.ndarray]:
    """Pairs with the classes of both words, and the counts of class pairs."""
    classes = pairs.sparkSession.createDataFrame(pd.DataFrame({"id": np.arange(len(of), dtype="i4"), "class": of}))
    first, second = (F.broadcast(classes.select(F.col("id").alias(w), F.col("class").alias(f"class_{w}"))) for w in "ab")
    known = pairs.join(first, "a").join(second, "b")
    table = np.zeros((k + 2, k + 2))
    for r in known.groupBy("class_a", "class_b").agg(F.sum("n").alias("n")).collect():
        table[r["class_a"], r["class_b"]] = r["n"]
    return known, table


def learn(docs: DataFrame, text: str = "text", classes: int = CLASSES, passes: int = PASSES) -> tuple[ClassModel, DataFrame]:
    """The model of the texts, and the stored counts of all their words."""
    spark = docs.sparkSession
    path = scratch_path(spark, "word_counts")
    count_words(docs, text).write.parquet(path)
    counts = spark.read.parquet(path)
    tokens, distinct, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.max(F.when(F.col("word") == "", F.col("n")))).first()
    frequent = counts.where((F.col("n") * FREQUENT >= tokens) & (F.col("word") != "")).toPandas().sort_values(["n", "word"], ascending=[False, True])
    vocabulary = Vocabulary(frequent["word"].tolist(), frequent["n"].tolist(), ends or 0)

    # The most frequent words start with a class each, the others in the last one.
    of = np.concatenate([[classes, classes + 1], np.minimum(np.arange(len(frequent)), classes - 1)]).astype("i4")
    pairs_path = scratch_path(spark, "word_pairs")
    _pairs(docs, vocabulary, text).write.parquet(pairs_path)
    pairs = spark.read.parquet(pairs_path)
    known, table = _class_table(pairs, of, classes)
    share = MOVING
    for turn in range(passes if len(frequent) else 0):
        moved = of.copy()
        for word in _moves(known, of, table, turn, share):
            moved[word["id"]] = word["class"]
        then, result = _class_table(pairs, moved, classes)
        if likelihood(result) >= likelihood(table):
            of, known, table, share = moved, then, result, min(MOVING, 2 * share)
        else:  # too many words moved to one place at once
            share /= 2
    return ClassModel(vocabulary, of, table, tokens, distinct), counts


def _moves(known: DataFrame, of: np.ndarray, table: np.ndarray, turn: int, share: float) -> list:
    """New classes of a share of the words, judged in groups of GROUP words."""
    width = len(table)
    beside = F.array(F.struct(F.col("b").alias("id"), F.col("class_a").alias("slot")), F.struct(F.col("a").alias("id"), (F.col("class_b") + width).alias("slot")))
    around = known.select("n", F.inline(beside)).where((F.col("id") > RARE) & (F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(1000)) < 1000 * share)).groupBy("id", "slot").agg(F.sum("n").alias("n"))

    def judge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, word = np.unique(group["id"], return_inverse=True)
        return pd.DataFrame({"id": ids, "class": best_classes(word, group["slot"].to_numpy(), group["n"].to_numpy(float), of[ids], table)})

    return around.groupBy(F.floor(F.col("id") / GROUP).alias("of")).applyInPandas(judge, "id int, class int").collect()  # FREQUENT rows at most


def read_texts(texts: pa.Array, model: ClassModel) -> pa.Array:
    """Tokens of each text, what its frequent words and its classes add to the log probability, and its other words.

    The other words of a text are packed at once: as objects, those of
    thousands of texts would take many times the memory.
    """
    ids = model.vocabulary.ids
    known = model.vocabulary.counts > 0
    sums, sizes, word, times = [], [0], [pa.array([], pa.binary())], [pa.array([], pa.int64())]
    for whole in texts:
        n, seen, logs, changes, last = 1, int(known[END]), model.logs[END], 0.0, model.classes[END]
        others: Counter = Counter()
        for words in word_slices(whole.as_py()):
            part = np.array([ids.get(w, RARE) for w in words], "i8")
            others.update(w for w in words if w not in ids)
            of = np.concatenate([[last], model.classes[part]])
            changes += model.change[of[:-1], of[1:]].sum()
            last = of[-1]
            n += len(part)
            seen += int(known[part].sum())
            logs += model.logs[part].sum()
        sums.append((n, seen, logs, changes + model.change[last, model.classes[END]]))
        sizes.append(len(others))
        if others:
            word.append(pa.array(others.keys(), pa.binary()))
            times.append(pa.array(others.values(), pa.int64()))
    pairs = pa.StructArray.from_arrays([pa.concat_arrays(word).cast(pa.string()), pa.concat_arrays(times)], ["word", "times"])
    columns = [pa.array([row[i] for row in sums], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
    others_of = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pairs)
    return pa.StructArray.from_arrays([*columns, others_of], ["n_tokens", "n_known", "words", "classes", "others"])


def _read(text: Column, model: ClassModel) -> Column:
    """What :func:`read_texts` finds in a column of texts."""

    @F.arrow_udf("n_tokens long, n_known long, words double, classes double, others array<struct<word: string, times: long>>")
    def read(texts: pa.Array) -> pa.Array:
        return read_texts(texts, model)

    return read(F.coalesce(text, F.lit("")).cast("binary"))


def score(docs: DataFrame, model: ClassModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, and for each row:

    n_tokens, n_known (tokens seen in training), base_score (log10 probability
    by word counts alone) and score (by classes and words).
    """
    kept = [c for c in docs.columns if c != text]
    read = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), _read(F.col(f"`{text}`"), model).alias("found"))
    read = cut_lineage(read.select("row", "found.*", F.monotonically_increasing_id().alias("row_id")))
    others = read.select("row_id", F.inline("others")).join(counts, "word").groupBy("row_id")
    others = others.agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_words"))
    joined = read.join(others, "row_id", "left")
    base = F.col("words") + F.coalesce("more_words", F.lit(0.0)) - F.col("n_tokens") * F.lit(log10(model.weight))
    return joined.select(
        "row.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        base.alias("base_score"),
        (base + F.col("classes")).alias("score"),
    )
