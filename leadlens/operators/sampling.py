"""Seeded sampling and the exact stratified train/test split.

Both order rows by a seeded 64-bit hash of the whole row, so the outcome depends only on the seed and the
rows, never on partitioning.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.schema import LABEL

# Copies of one row that a task writes out at a time.
COPIES_AT_ONCE = 100_000


def row_hash(df: DataFrame, seed: int):
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def sample_n(df: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, seeded.

    A top-n by (hash, row): each task keeps at most n rows.
    """
    cols = df.columns
    return df.withColumn("__h", row_hash(df, seed)).orderBy("__h", *cols).limit(n).select(*cols)


def split_quotas(class_counts: dict, test_size: float) -> dict:
    """Test rows per class: ceil(p N) in total, shared by largest remainder.

    Class c gets floor(T N_c / N); leftover rows go to the largest
    fractional parts, ties to the smaller class value.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {}
    p = Fraction(str(test_size))
    t = math.ceil(p * n)
    base = {c: (t * k) // n for c, k in class_counts.items()}
    rem = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), c))
    for c in rem[: t - sum(base.values())]:
        base[c] += 1
    return base


def _cut_at(hashed: DataFrame, label: str, quotas: dict) -> dict:
    """Per class, the row hash at which the quota falls and the copies of it that still fit.

    The hash is found sixteen bits at a time, each time by counting the rows
    that share the bits found so far; a class that fits whole has no cut.
    """
    found = {c: (0, quota) for c, quota in quotas.items()}
    for bits in (16, 32, 48, 64):
        same = F.lit(bits == 16)
        for c, (leading, _) in found.items():
            same = same | (F.col(label).eqNullSafe(F.lit(c)) & (F.shiftright("__h", min(80 - bits, 63)) == leading))
        counts: dict = {c: {} for c in found}
        for r in hashed.where(same).groupBy(label, F.shiftright("__h", 64 - bits).alias("leading")).agg(F.count(F.lit(1)).alias("n")).collect():
            counts.get(r[label], {})[r["leading"]] = r["n"]
        for c, (_, fits) in list(found.items()):
            del found[c]
            for leading, n in sorted(counts[c].items()):
                if n > fits:
                    found[c] = (leading, fits)
                    break
                fits -= n
    return found


def stratified_split(df: DataFrame, label: str = LABEL, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Every row plus ``split`` ('train' or 'test'), classes in proportion.

    The test rows of a class are those with the smallest seeded row hash.
    Counting hashes gives the one at which the quota is reached; every other
    row is then placed by comparing its hash with a number, without a shuffle.
    Copies of the row at the cut are counted, and as many as still fit go to
    the test part; they cannot be told apart, so they are written out again
    from their count.
    """
    cols = df.columns
    hashed = df.withColumn("__h", row_hash(df, seed))
    # Rows are hashed once for all counts, which need no other column.
    narrow = hashed.select(label, "__h").persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r[label]: r["n"] for r in narrow.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    cuts = _cut_at(narrow, label, split_quotas(counts, test_size))
    narrow.unpersist()
    # A class without a cut goes to the test part whole.
    cut, fit = F.lit(None).cast("long"), F.lit(0).cast("long")
    for c, (h, n) in cuts.items():
        own = F.col(label).eqNullSafe(F.lit(c))
        cut, fit = F.when(own, F.lit(h)).otherwise(cut), F.when(own, F.lit(n)).otherwise(fit)
    marked = hashed.withColumn("__cut", cut)
    at_cut = F.coalesce(F.col("__h") == F.col("__cut"), F.lit(False))
    placed = marked.where(~at_cut).select(*cols, F.when(F.col("__h") > F.col("__cut"), "train").otherwise("test").alias("split"))

    # One row per class, but for rows whose hashes collide.
    edge = marked.where(at_cut).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    before = F.coalesce(F.sum("__n").over(Window.partitionBy(label).orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    edge = edge.withColumn("__test", F.greatest(F.least(fit - before, F.col("__n")), F.lit(0)))
    blocks = edge.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(__n - 1) div {COPIES_AT_ONCE}"))).alias("__block")).repartition("__block", label)
    last = F.least((F.col("__block") + 1) * COPIES_AT_ONCE, F.col("__n")) - 1
    copies = blocks.select(*cols, "__test", F.explode(F.sequence(F.col("__block") * COPIES_AT_ONCE, last)).alias("__k"))
    return placed.unionByName(copies.select(*cols, F.when(F.col("__k") < F.col("__test"), "test").otherwise("train").alias("split")))


def split_summary(split: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows, share and conversion rate of each part of a split."""
    per = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg(label).alias("conversion_rate"))
    # Two rows: the share window is bounded.
    return per.select(
        "split", "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"), "conversion_rate"
    )
