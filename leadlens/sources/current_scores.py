"""The stored table of current scores: one row per lead, the newest numeric score winning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.features import present
from leadlens.session import lasting_path
from leadlens.sources import keyed_table

COLUMNS = ("lead_id", "run_id", "model_name", "lead_score", "scored_at")
NEWEST = ("scored_at", "run_id", "lead_score")


def path_for(spark: SparkSession, tables_dir: str) -> str:
    """Where the current scores of the leads in ``tables_dir`` are kept."""
    return lasting_path(spark, tables_dir, "current_scores")


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    return keyed_table.read(spark, path)


def upsert(spark: SparkSession, path: str, new_scores: DataFrame) -> DataFrame:
    """Merge new score rows into the table and return it; null and NaN scores are ignored.

    A score without a time stands in until any run scores the lead.
    """
    return keyed_table.upsert(spark, path, new_scores.where(present("lead_score")).select(*COLUMNS), "lead_id", NEWEST)
