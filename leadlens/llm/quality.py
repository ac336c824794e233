"""Quality rules on documents, tightened for hosts where many documents fail.

Every document is measured and tested against fixed rules: too few words,
repeated passages, mostly repeated lines, and symbols strewn over the text.
The failures are counted per host, and each host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to the hosts
themselves, so a host with three documents is not judged on three documents.
On a host whose shrunk rate is well above that of the corpus, documents that
come close to a limit of repetition are rejected too; clean documents stay
whatever their host.

A null text counts as empty: it has no words and fails.  Documents without a
host form one host of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.rows import WORD, words_of

#: Words of the window whose repetition counts.
WINDOW = 8
MIN_WORDS = 20
#: Largest share of words in repeated windows, in percent: for all hosts, and for hosts that often fail.
MAX_REPEATED, STRICT_REPEATED = 30, 15
#: Largest share of lines that equal an earlier line, in percent: for all hosts, and for hosts that often fail.
MAX_DUP_LINES, STRICT_DUP_LINES = 50, 30
#: Largest number of symbols per hundred words.  Tables drawn with bars stay below it.
MAX_SYMBOLS = 50
#: Symbols per hundred characters that are never too many: scripts without blanks have few, long words.
FEW_SYMBOLS = 5
#: A host often fails if its odds of failing are this many times those of the corpus.
BAD_HOST_ODDS = 2

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _paired(step: int):
    """A function that hashes each element together with the one ``step`` places on."""

    def pairs(h: Column) -> Column:
        n = F.greatest(F.size(h) - step, F.lit(0))
        return F.zip_with(F.slice(h, F.lit(1), n), F.slice(h, F.lit(1 + step), n), lambda a, b: F.xxhash64(a, b))

    return pairs


def _window_hashes(words: Column) -> Column:
    """A hash of each run of eight words, from those of runs of one, two and four."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = _bound(hashes, _paired(step))
    return hashes


def _words_covered(hashes: Column) -> Column:
    """Number of words inside windows whose hash occurs more than once."""
    in_order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        again = F.filter(s, lambda x, j: x.h.eqNullSafe(F.get(s, j - 1).h) | x.h.eqNullSafe(F.get(s, j + 1).h))
        return F.array_sort(F.transform(again, lambda x: x.i))

    return F.aggregate(
        _bound(in_order, starts),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a.n + i + WINDOW - F.greatest(a.end, i)).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a.n,
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES`` and ``n_lines`` to ``docs``; columns of these names are replaced.

    word_chars: characters in words.  n_symbols: characters of ``#*$%&|<>``.
    n_lines: lines with a word.  n_dup_lines: those that equal an earlier line.
    n_repeat_words: words in runs of eight words that occur again in the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(WORD))
    found = docs.withColumn("__words", words_of(F.col(text)))
    found = found.withColumns({"__windows": _window_hashes(F.col("__words")), "__lines": lines})
    return found.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"),
            "n_lines": F.size("__lines").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), _words_covered(F.col("__windows"))).otherwise(0).cast("long"),
        }
    ).drop("__words", "__windows", "__lines")


def fails_basics() -> Column:
    """Too short, or made of repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def fails() -> Column:
    """The rules that hold on every host."""
    symbols = (100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words")) & (100 * F.col("n_symbols") > FEW_SYMBOLS * F.col("word_chars"))
    return fails_basics() | symbols | (100 * F.col("n_dup_lines") > MAX_DUP_LINES * F.col("n_lines"))


def nearly_fails() -> Column:
    """The rules that hold on hosts whose documents often fail."""
    return (100 * F.col("n_repeat_words") > STRICT_REPEATED * F.col("n_words")) | (100 * F.col("n_dup_lines") > STRICT_DUP_LINES * F.col("n_lines"))


def host_verdicts(measured: DataFrame, host: str) -> DataFrame:
    """One row per host: ``host``, ``n_docs``, ``n_failed``, ``rate`` (shrunk) and ``often_fails``.

    The prior's mean and strength come from the mean and variance of the
    failure rate over documents and hosts (method of moments, less the
    variance that chance gives to hosts of this size); if all hosts are alike,
    the strength is that of a thousand documents.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(F.count(F.lit(1)).alias("n_docs"), F.count_if(fails()).alias("n_failed"))
    moments = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        (F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")) / F.sum("n_docs")).alias("square"),
        (F.count(F.lit(1)) / F.sum("n_docs")).alias("chance"),
    )
    alike = F.col("mean") * (1 - F.col("mean"))
    beyond = F.col("square") - F.col("mean") * F.col("mean") - alike * F.col("chance")
    strength = F.when(beyond > 1e-9, F.least(F.greatest(alike * (1 - F.col("chance")) / beyond - 1, F.lit(1.0)), F.lit(1000.0))).otherwise(1000.0)
    # The prior is one row.
    rated = hosts.join(F.broadcast(moments.select("mean", strength.alias("strength"))))
    rated = rated.withColumn("rate", (F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength")))
    often = F.col("rate") * (1 - F.col("mean")) > BAD_HOST_ODDS * F.col("mean") * (1 - F.col("rate"))
    return rated.select("host", "n_docs", "n_failed", "rate", often.alias("often_fails"))


def judge(measured: DataFrame, verdicts: DataFrame, host: str) -> DataFrame:
    """Add ``base_failed`` (too short or repeated passages), ``host_rate`` and ``kept`` to measured documents."""
    hosts = verdicts.select(F.col("host").alias("__host"), F.col("rate").alias("host_rate"), "often_fails")
    judged = measured.join(hosts, F.col(host).eqNullSafe(F.col("__host")), "left")
    strict = F.coalesce(F.col("often_fails"), F.lit(False)) & nearly_fails()
    return judged.withColumns({"base_failed": fails_basics(), "kept": ~fails() & ~strict}).drop("__host", "often_fails")


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, unchanged.

    The corpus is measured twice, once for the hosts and once for the
    documents: measuring costs less than storing every text again.
    """
    row = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"), F.col(host).alias("host"))
    verdicts = host_verdicts(measure(row.select("text", "host")), "host")
    return judge(measure(row), verdicts, "host").where("kept").select("doc.*")
