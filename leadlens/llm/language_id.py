"""Language of a text by character models with interpolated Kneser-Ney smoothing.

The models count runs of four characters per language, over all labelled
texts.  Letters are folded to lower case and everything else to one blank.  A
run's key holds its characters at 16 bits each, so the shorter runs that
smoothing needs are parts of the key; the keys of all languages lie in one
sorted array beside a row of probabilities.  A text gets the language with
the lowest cross-entropy per character.

The cross-entropies of the labelled texts give a limit for each language; a
text beyond it is marked as not like anything learned.

A text that is null or has no letter gets ``und``.  Labels are never read when
a text is judged.  If no labelled text has a letter, every text gets ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
#: Share of a language's own labelled texts whose cross-entropy is within its limit.
WITHIN_LIMIT = 0.999
UNKNOWN = "und"
#: Characters that are turned into keys at once.
AT_ONCE = 1_000_000
#: How sharply differences in bits per character tell in the score.
SHARPNESS = 6.0

BLANK = 32


def _folded() -> np.ndarray:
    """Lower-case letter or blank for every 16-bit character code; longer codes fold to the last one."""
    letters = (chr(i) for i in range(0xFFFF))
    return np.array([(ord(c.lower()[0]) & 0xFFFF) if c.isalpha() else BLANK for c in letters] + [0xFFFF], "u8")


FOLD = _folded()


def run_keys(text: str) -> Iterator[np.ndarray]:
    """Keys of all runs of four characters, the text preceded by blanks; blanks after a blank are left out."""
    tail = np.full(ORDER - 1, BLANK, "u8")
    for at in range(0, len(text), AT_ONCE):
        codes = np.frombuffer(text[at : at + AT_ONCE].encode("utf-32-le", "surrogatepass"), "<u4")
        chars = np.concatenate([tail, FOLD[np.minimum(codes, 0xFFFF)]])
        tail = chars[-(ORDER - 1) :]
        keys = chars[:-3] << np.uint64(48) | chars[1:-2] << np.uint64(32) | chars[2:-1] << np.uint64(16) | chars[3:]
        yield keys[(chars[3:] != BLANK) | (chars[2:-1] != BLANK)]


def count_runs(texts: DataFrame) -> DataFrame:
    """``lang``, ``run`` and ``n`` of the labelled texts (text, lang): every run, however rare.

    Every task sums up its own runs first, so what is shuffled depends on the
    alphabet and not on the length of the texts.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}

        def summed(lang: str) -> pa.RecordBatch:
            runs, n = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs.view("i8")), pa.array(n, pa.int64())], ["lang", "run", "n"])

        for batch in batches:
            for text, lang in zip(*batch.columns):
                for keys in run_keys(text.as_py()):
                    waiting.setdefault(lang.as_py(), []).append(keys)
            for lang in [x for x, keys in waiting.items() if sum(map(len, keys)) > AT_ONCE]:
                yield summed(lang)
        for lang in list(waiting):
            yield summed(lang)

    counted = texts.select("text", "lang").where("text is not null and lang is not null").mapInArrow(tally, "lang string, run long, n long")
    return counted.groupBy("lang", "run").agg(F.sum("n").alias("n"))


class Models:
    """Smoothed models of all languages over shared sorted keys."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        self.langs = sorted(counts)
        if not counts:
            return
        #: By length of run: sorted runs and their discounted shares; sorted contexts and the mass they leave to shorter runs.
        self.levels = [self._level(length, counts) for length in range(1, ORDER + 1)]
        self.letters = len(self.levels[0][0]) + 1
        self.runs = self.levels[-1][0]
        self.bits = -np.log2(self.shares(self.runs)).astype("f4")

    def _level(self, length: int, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
        found = []
        for lang in self.langs:
            runs, n = counts[lang]
            if length < ORDER:
                # How many different characters stand before the run.
                longer = np.unique(runs & np.uint64((1 << 16 * (length + 1)) - 1))
                runs, n = np.unique(longer & np.uint64((1 << 16 * length) - 1), return_counts=True)
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, which, kinds = np.unique(runs >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(which, n)
            found.append((runs, (n - discount) / total[which], contexts, discount * kinds / total))
        runs = np.unique(np.concatenate([f[0] for f in found]))
        contexts = np.unique(np.concatenate([f[2] for f in found]))
        shares, left = np.zeros((len(runs), len(found))), np.ones((len(contexts), len(found)))
        for i, (own, share, own_contexts, mass) in enumerate(found):
            shares[np.searchsorted(runs, own), i] = share
            left[np.searchsorted(contexts, own_contexts), i] = mass
        return runs, shares, contexts, left

    def shares(self, keys: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Probability of each run's last character after the others, a column per language."""
        if not length:
            return np.full((len(keys), len(self.langs)), 1 / self.letters)
        runs, shares, contexts, left = self.levels[length - 1]
        keys = keys & np.uint64((1 << 16 * length) - 1)
        at = np.minimum(np.searchsorted(runs, keys), len(runs) - 1)
        own = np.where((runs[at] == keys)[:, None], shares[at], 0.0)
        before = keys >> np.uint64(16)
        at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
        mass = np.where((contexts[at] == before)[:, None], left[at], 1.0)
        return own + mass * self.shares(keys, length - 1)

    def entropies(self, text: str) -> np.ndarray | None:
        """Bits per character in each language, or None for a text without letters."""
        total, n, letters = np.zeros(len(self.langs)), 0, False
        for keys in run_keys(text):
            at = np.minimum(np.searchsorted(self.runs, keys), len(self.runs) - 1)
            known = self.runs[at] == keys
            total += self.bits[at[known]].sum(axis=0, dtype="f8")
            if not known.all():
                total -= np.log2(self.shares(keys[~known])).sum(axis=0)
            n += len(keys)
            letters = letters or bool(((keys & np.uint64(0xFFFF)) != BLANK).any())
        return total / n if letters and any(map(str.isalpha, text)) else None

    def judge(self, text: str | None) -> dict:
        bits = None if text is None or not self.langs else self.entropies(text)
        if bits is None:
            return {"lang": UNKNOWN, "bits": None, "score": 0.0}
        best = int(bits.argmin())
        return {"lang": self.langs[best], "bits": float(bits[best]), "score": float(1 / np.exp2(SHARPNESS * (bits[best] - bits)).sum())}


def learn(texts: DataFrame) -> Models:
    """Models of the languages in ``texts`` (text, lang).

    The counts of all runs must fit into the memory of the driver, and the
    models into that of each Python worker.
    """
    table = count_runs(texts).toArrow()
    if not table.num_rows:
        return Models({})
    langs = table["lang"].combine_chunks().dictionary_encode()
    which = langs.indices.to_numpy()
    runs, n = table["run"].to_numpy().view("u8"), table["n"].to_numpy()
    counts = {}
    for i, lang in enumerate(langs.dictionary.to_pylist()):
        own = which == i
        order = np.argsort(runs[own])
        counts[lang] = (runs[own][order], n[own][order])
    return Models(counts)


def identify(text: Column, models: Models) -> Column:
    """``lang``, ``bits`` per character and ``score`` (0 to 1) of ``text``."""
    kind = pa.struct([("lang", pa.string()), ("bits", pa.float64()), ("score", pa.float64())])

    @F.arrow_udf("lang string, bits double, score double")
    def judged(texts: pa.Array) -> pa.Array:
        return pa.array([models.judge(x.as_py()) for x in texts], kind)

    return judged(text)


def mark_unlike(judged: DataFrame) -> DataFrame:
    """Add ``like_learned``: whether the text's bits per character are within the limit of its language.

    ``judged`` has lang, bits and the boolean ``learned_from``, and must be a
    stored table.  A language has one limit, and ``und`` is never within it.
    """
    limits = judged.where("learned_from and bits is not null").groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("bits", WITHIN_LIMIT, 10_000).alias("limit"))
    # One row per learned language.
    return judged.join(F.broadcast(limits), F.col("lang") == F.col("of"), "left").withColumn("like_learned", F.coalesce(F.col("bits") <= F.col("limit"), F.lit(False))).drop("of", "limit")
