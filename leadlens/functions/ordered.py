"""Running totals and exact quantiles without a single-task global window.

A window with no partition key runs in one task.  Instead, rows are cut into
buckets that are contiguous in the sort order.  Per-bucket totals form a
small table whose prefix sums are broadcast back as offsets, and the running
sum inside each bucket is an ordinary partitioned window.  The broadcast
table has at most ``groups x buckets`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import cut_lineage

BUCKET = "__bucket"


def _cols(xs) -> list:
    return [xs] if isinstance(xs, (str, Column)) else list(xs)


def in_ranges(df: DataFrame, key: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``df``, stored in ranges of ``key`` within the groups, with the number of each row's range as ``__bucket``.

    The number never falls as ``key`` rises, and equal keys share a range.
    Spark draws the ranges as it does for a sort: there are as many as shuffle
    partitions, or fewer for a small table, so tasks keep their size when the
    table and the cluster grow.
    """
    return cut_lineage(df.repartitionByRange(*group_cols, key).withColumn(BUCKET, F.spark_partition_id()))


def running_totals(
    df: DataFrame,
    order_cols,
    weights: Sequence[str],
    group_cols: Sequence[str] = (),
    bucket: str = BUCKET,
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``weights`` within each group.

    Rows are ordered by ``bucket`` and then ``order_cols``, which should make
    the order total so the result does not depend on partitioning.  Adds
    one ``<prefix><weight>`` column per weight; the bucket column is kept.
    """
    group_cols = list(group_cols)
    order_cols = _cols(order_cols)
    totals = df.groupBy(*group_cols, bucket).agg(*[F.sum(w).alias(f"__t_{w}") for w in weights])
    before = Window.partitionBy(*group_cols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        bucket,
        *[F.coalesce(F.sum(f"__t_{w}").over(before), F.lit(0)).alias(f"__o_{w}") for w in weights],
    )
    inside = Window.partitionBy(*group_cols, bucket).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = df.join(F.broadcast(offsets), [*group_cols, bucket])
    return joined.select(
        *df.columns,
        *[(F.col(f"__o_{w}") + F.sum(w).over(inside)).alias(f"{prefix}{w}") for w in weights],
    )


# Rank error of the sketch that brackets a quantile: n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# About how many rows suggest where a quantile lies, before all rows are counted.
GUIDING_ROWS = 200_000


def exact_quantiles(long_df: DataFrame, probs: Sequence[float], group: str = "column_name", value: str = "value") -> DataFrame:
    """Exact, linearly interpolated quantiles per group of a long table.

    For each group with n non-null, non-NaN values, quantile p is the value
    at 0-based position p*(n-1) of the sorted values, interpolated between
    its neighbours.  Returns ``group, n, q0, q1, ...`` (one column per p);
    groups without values are absent.

    A mergeable sketch gives two values that surely lie below and above each
    quantile.  Values below the bracket are only counted; those inside it, about
    one in a thousand, are counted per distinct value and ranked.  So no task
    holds or sorts a whole column, however large it is.
    """
    v = F.col(value).cast("double")
    clean = long_df.where(v.isNotNull() & ~F.isnan(v)).select(group, v.alias("__v"))
    margin = 4 / SKETCH_ACCURACY
    edges = [min(max(p + side * margin, 0.0), 1.0) for p in map(float, probs) for side in (-1, 1)]
    sketch = clean.groupBy(F.col(group).alias("__of")).agg(
        F.count(F.lit(1)).alias("n"), F.min("__v").alias("__min"), F.max("__v").alias("__max"), F.percentile_approx("__v", edges, SKETCH_ACCURACY).alias("__e")
    )
    # In a short column a margin of ranks is less than one value: take all of it.
    short = F.col("n") <= SKETCH_ACCURACY
    brackets = F.array(
        *[
            F.struct(
                F.lit(i).alias("p"),
                (F.lit(float(p)) * (F.col("n") - 1)).alias("at"),
                F.when(short, F.col("__min")).otherwise(F.col("__e")[2 * i]).alias("lo"),
                F.when(short, F.col("__max")).otherwise(F.col("__e")[2 * i + 1]).alias("hi"),
            )
            for i, p in enumerate(probs)
        ]
    )
    # One row per group: the groups are columns or classes, so their number is set by the schema.
    near = clean.join(F.broadcast(sketch.select("__of", "n", brackets.alias("__b"))), F.col(group) == F.col("__of")).select(group, "n", "__v", F.inline("__b"))
    # All values below a bracket count as one entry before it.
    inside = F.when(F.col("__v") >= F.col("lo"), F.col("__v"))
    counted = near.where(F.col("__v") <= F.col("hi")).groupBy(group, "n", "p", "at", inside.alias("__v")).agg(F.count(F.lit(1)).alias("__w"))
    in_order = Window.partitionBy(group, "p").orderBy(F.asc_nulls_first("__v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("__hi", F.sum("__w").over(in_order) - 1).withColumn("__lo", F.col("__hi") - F.col("__w") + 1)

    def value_at(place: Column) -> Column:
        return F.max(F.when(place.between(F.col("__lo"), F.col("__hi")), F.col("__v")))

    k0 = F.floor("at")
    picked = ranked.groupBy(group, "n", "p", "at").agg(value_at(k0).alias("__v0"), value_at(F.ceil("at")).alias("__v1"))
    q = F.col("__v0") + (F.col("at") - k0) * (F.col("__v1") - F.col("__v0"))
    return picked.groupBy(group, "n").agg(*[F.max(F.when(F.col("p") == i, q)).alias(f"q{i}") for i in range(len(probs))])


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of whole columns, as :func:`exact_quantiles` gives them for their long form.

    The rows are never unfolded.  Some of them suggest a narrow bracket around
    each quantile; counting all values below and inside it tells whether the
    quantile lies there, and if not, the bracket is opened to all values.  Only
    values inside a bracket are then ranked, so the suggestion decides the time
    that this takes and never the result.
    """
    spark = df.sparkSession
    numbers = [F.col(c).cast("double") for c in columns]
    values = df.select(*[F.when(~F.isnan(v), v).alias(f"v{i}") for i, v in enumerate(numbers)])
    *sizes, rows = values.agg(*[F.count(v) for v in values.columns], F.count(F.lit(1))).first()
    some = values.sample(min(1.0, GUIDING_ROWS / max(rows, 1)), 42)
    margin = 1 / 1000 + 3 / math.sqrt(GUIDING_ROWS)  # the sketch's error and six standard errors of a median's rank
    edges = [min(max(p + side * margin, 0.0), 1.0) for p in map(float, probs) for side in (-1, 1)]
    guide = some.agg(*[F.percentile_approx(v, edges, 1000) for v in values.columns]).first()
    brackets = [
        (i, k, float(p) * (n - 1), *(guide[i][2 * k : 2 * k + 2] if guide[i] else (-math.inf, math.inf)))
        for i, n in enumerate(sizes) if n for k, p in enumerate(probs)
    ]
    found, unsettled = {}, []
    bounds = [F.count_if(bound) for i, _, _, lo, hi in brackets for bound in (F.col(f"v{i}") < lo, F.col(f"v{i}") <= hi)]
    counts = values.agg(*bounds).first() if bounds else ()
    for j, (i, k, at, lo, hi) in enumerate(brackets):
        below, reached = counts[2 * j], counts[2 * j + 1]
        if not below <= math.floor(at) <= math.ceil(at) < reached:
            below, lo, hi = 0, -math.inf, math.inf
        if lo == hi:
            found[i, k] = (lo, lo)
        else:
            unsettled.append((i, k, at, lo, hi, below))
    if unsettled:
        inside = [F.col(f"v{i}").between(lo, hi) for i, _, _, lo, hi, _ in unsettled]
        entries = F.array(*[F.struct(F.lit(j).alias("j"), F.when(held, F.col(f"v{u[0]}")).alias("v")) for j, (u, held) in enumerate(zip(unsettled, inside))])
        counted = values.where(reduce(or_, inside)).select(F.inline(entries)).where("v IS NOT NULL").groupBy("j", "v").agg(F.count(F.lit(1)).alias("w"))
        # One row per bracket: their number is set by the schema.
        places = spark.createDataFrame([(j, u[5], math.floor(u[2]), math.ceil(u[2])) for j, u in enumerate(unsettled)], "j int, below long, k0 long, k1 long")
        in_order = Window.partitionBy("j").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = counted.join(F.broadcast(places), "j").withColumn("last", F.sum("w").over(in_order) + F.col("below") - 1)
        picked = [F.max(F.when(F.col(k).between(F.col("last") - F.col("w") + 1, F.col("last")), F.col("v"))).alias(k) for k in ("k0", "k1")]
        found |= {unsettled[r["j"]][:2]: (r["k0"], r["k1"]) for r in ranked.groupBy("j").agg(*picked).collect()}
    quantiles: dict = {}
    for i, k, at, *_ in brackets:
        low, high = found[i, k]
        quantiles.setdefault(i, []).append(low + (at - math.floor(at)) * (high - low))
    schema = ", ".join(["column_name string", "n long", *[f"q{k} double" for k in range(len(probs))]])
    return spark.createDataFrame([(columns[i], sizes[i], *own) for i, own in quantiles.items()], schema)


def unpivot_columns(df: DataFrame, columns: Sequence[str], cast: str = "double", keep: Sequence[str] = ()) -> DataFrame:
    """Long ``(column_name, value)`` table of the given columns."""
    return df.select(
        *keep,
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value")) for c in columns])
        ),
    )
