"""Bring leads up to date from dropped bulk lines: newer values for known leads, new rows for new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.schema import FEATURES, LEADS_SCHEMA

NEWEST = ("received_at", "file_name", "line_no")
NEW, UPDATED, UNCHANGED = "new", "updated", "unchanged"


def latest_cells(accepted: DataFrame) -> DataFrame:
    """Per ``lead_id`` of the accepted lines, each feature's value in the newest line that has one.

    So a lead's values may come from several lines, and an empty cell erases
    nothing.  Each value is a maximum, which Spark combines before the shuffle:
    a lead with very many lines costs no task more than another.
    """
    cells = {c: F.max(F.when(F.col(c).isNotNull(), F.struct(*NEWEST, F.col(c).alias("value")))) for c in FEATURES}
    found = accepted.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(*[cell.alias(c) for c, cell in cells.items()])
    return found.select("lead_id", *[F.col(c)["value"].alias(c) for c in FEATURES])


def as_unchanged(leads: DataFrame) -> DataFrame:
    """A lead table's rows, repeats kept, marked as not changed yet."""
    return leads.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEADS_SCHEMA], F.lit(UNCHANGED).alias("change"))


def apply_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """``stored`` with the values of ``updates`` put in, plus a row for each lead that it lacks.

    Every stored row of a lead is updated.  An added row has no sales rep and
    no outcome, and stays marked as new when it is updated again.
    """
    new_values = updates.select("lead_id", F.struct(*FEATURES).alias("__new"))
    joined = stored.join(new_values, "lead_id", "left")
    touched = F.col("__new").isNotNull() & (F.col("change") != NEW)
    changed = {c: F.coalesce(F.col("__new")[c], F.col(c)) for c in FEATURES} | {"change": F.when(touched, UPDATED).otherwise(F.col("change"))}
    known = joined.withColumns(changed).select(*stored.columns)
    added = updates.join(stored.select("lead_id"), "lead_id", "left_anti").withColumn("change", F.lit(NEW))
    return known.unionByName(added, allowMissingColumns=True)
