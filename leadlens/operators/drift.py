"""How far the features of incoming leads have moved from those of the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.ordered import BUCKET, in_ranges, running_totals
from leadlens.functions.parsing import names_column
from leadlens.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from leadlens.session import cut_lineage


def _cells(df: DataFrame, columns: tuple, kind: str, *keep) -> DataFrame:
    """Long table of the present cells of some columns."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns])
    long = df.select(*keep, F.inline(cells)).where(F.col("value").isNotNull())
    return long.where(~F.isnan("value")) if kind == "double" else long


def _value_counts(incoming: DataFrame, leads: DataFrame, columns: tuple, kind: str) -> DataFrame:
    """Per column and value: its rows in ``leads`` (``base``) and in each month (``months``, a short list)."""
    base = _cells(leads, columns, kind).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    new = _cells(incoming, columns, kind, "month").groupBy("column_name", "value", "month").agg(F.count(F.lit(1)).alias("n"))
    both = base.withColumn("month", F.lit(None).cast("date")).unionByName(new)
    known = F.col("month").isNotNull()
    return both.groupBy("column_name", "value").agg(
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("base"),
        F.collect_list(F.when(known, F.struct("month", "n"))).alias("months"),
    )


def _with_sizes(per_month: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the number of values of the month and of leads; both tables have a row per column (and month)."""
    of_leads = counts.groupBy("column_name").agg(F.sum("base").alias("n_base"))
    of_month = counts.select("column_name", F.inline("months")).groupBy("column_name", "month").agg(F.sum("n").alias("n_month"))
    sized = per_month.join(F.broadcast(of_leads), "column_name").join(F.broadcast(of_month), ["column_name", "month"])
    return sized.withColumn("n_base", F.nullif("n_base", F.lit(0)))


def numeric_drift(incoming: DataFrame, leads: DataFrame, columns: tuple = NUMERIC_FEATURES) -> DataFrame:
    """Greatest distance between the cumulative shares of a month's values and of the values of leads.

    Between two incoming values only the share of leads moves, and it only
    grows, so the greatest distance lies at an incoming value or just before one.
    """
    counts = in_ranges(_value_counts(incoming, leads, columns, "double"), "value", ["column_name"])
    of_leads = running_totals(counts, "value", ["base"], ["column_name"])
    monthly = of_leads.select("column_name", "value", BUCKET, "base", "cum_base", F.inline("months"))
    both = _with_sizes(running_totals(monthly, "value", ["n"], ["column_name", "month"]), counts)
    at = F.abs(F.col("cum_n") / F.col("n_month") - F.col("cum_base") / F.col("n_base"))
    before = F.abs((F.col("cum_n") - F.col("n")) / F.col("n_month") - (F.col("cum_base") - F.col("base")) / F.col("n_base"))
    return both.groupBy("month", "column_name").agg(F.max(F.greatest(at, before)).alias("drift"))


def categorical_drift(incoming: DataFrame, leads: DataFrame, columns: tuple = CATEGORICAL_FEATURES) -> DataFrame:
    """Half the summed distance between the shares of each value in a month and in leads."""
    counts = cut_lineage(_value_counts(incoming, leads, columns, "string"))
    both = _with_sizes(counts.select("column_name", "base", F.inline("months")), counts)
    apart = F.sum(F.abs(F.col("n") / F.col("n_month") - F.col("base") / F.col("n_base")))
    # Values of leads that the month lacks count with their whole share.
    absent = (F.max("n_base") - F.sum("base")) / F.max("n_base")
    return both.groupBy("month", "column_name").agg(((apart + absent) / 2).alias("drift"))


def feature_drift(accepted: DataFrame, leads: DataFrame) -> DataFrame:
    """Per month of arrival and feature: cells, missing cells, and drift against ``leads``.

    ``accepted`` holds typed batch lines with their header; lines of files
    that lack a column don't count for it.  Drift lies between 0 (equal
    distributions) and 1, and is null where either side has no values.
    """
    incoming = accepted.select(F.trunc("received_at", "month").alias("month"), "header", *FEATURES)
    cells = [
        F.struct(F.lit(c).alias("column_name"), names_column(F.col("header"), c).alias("named"), F.col(c).isNull().alias("empty"))
        for c in FEATURES
    ]
    counts = (
        incoming.select("month", F.inline(F.array(*cells)))
        .groupBy("month", "column_name")
        .agg(F.count_if("named").alias("cells"), F.count_if(F.col("named") & F.col("empty")).alias("missing"))
    )
    drift = numeric_drift(incoming, leads).unionByName(categorical_drift(incoming, leads))
    return counts.join(drift, ["month", "column_name"], "left").select("month", "column_name", "cells", "missing", "drift")
