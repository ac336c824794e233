"""Reading corpus tables, and giving rows an identity and a running total."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.session import scratch_path

#: A word is a run of characters other than these ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

OTHER_SPACES = "\t\n\x0b\f\r"

#: Rows that one task numbers or sums in one window partition.
ROWS_PER_BUCKET = 20_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))


def words_of(text: Column) -> Column:
    """The words of a text, in order; splitting at one plain character is the fastest split."""
    spaced = F.coalesce(text, F.lit(""))
    for space in OTHER_SPACES:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def keyed(docs: DataFrame, **columns: Column | str) -> DataFrame:
    """``row_id`` plus the named columns of ``docs``.

    Ids may repeat or be null in a corpus, so operators that bring results
    back to rows use ``row_id``.  It holds for one scan only: callers that use
    it twice store the result first.
    """
    return docs.select(F.monotonically_increasing_id().alias("row_id"), *[F.expr(f"`{c}`").alias(n) if isinstance(c, str) else c.alias(n) for n, c in columns.items()])


def numbered(docs: DataFrame) -> DataFrame:
    """A stored copy of ``docs``: ``row_id``, and the whole row as ``doc``.

    Spark cuts a scan into partitions by the executors at hand, so ids given
    in two scans need not agree once an executor is lost.  Operators that
    bring results back to whole rows read both from this copy.
    """
    path = scratch_path(docs.sparkSession, "rows")
    docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("doc")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def fields(rows: DataFrame, **columns: str) -> DataFrame:
    """``row_id`` plus the named columns of the rows that ``numbered`` stored."""
    return rows.select("row_id", *[F.col("doc").getField(c).alias(n) for n, c in columns.items()])


def running_total(df: DataFrame, group: list[str], order: list[str], value: Column, name: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``order`` must start with a column holding a uniform 64-bit hash.  Rows
    are cut into hash ranges of about ``rows_per_bucket`` rows, so a group of
    any size is summed by many tasks; the totals of the ranges before a range
    are added to the running sum inside it.  ``df`` is read three times:
    pass a stored table.
    """
    ranges = max(1, -(-df.count() // rows_per_bucket))
    position = F.col(order[0]).cast("double") / F.lit(2.0**64) + 0.5
    cut = df.withColumns({"__range": F.least(F.floor(position * ranges), F.lit(ranges - 1)), "__value": value.cast("long")})
    before = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cut.groupBy(*group, "__range")
        .agg(F.sum("__value").alias("__sum"))
        .select(*[F.col(g).alias(f"__{g}") for g in group], F.col("__range").alias("__r"), F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    )
    inside = Window.partitionBy(*group, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn("__inside", F.coalesce(F.sum("__value").over(inside), F.lit(0)))
    same = F.col("__range") == F.col("__r")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"__{g}"))
    return summed.join(offsets, same).select(*df.columns, (F.col("__inside") + F.col("__offset")).alias(name))
