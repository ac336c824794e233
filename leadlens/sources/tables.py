"""Parquet tables of the lead-scoring workload, read by name from a folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.session import compile_wide_rows

TABLES = ("leads", "lead_batches", "lead_files", "lead_requests", "lead_scores", "model_runs", "feature_importances")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan ``<tables_dir>/<name>.parquet``.

    Column pruning and filters reach the Parquet scan through Catalyst, so
    callers select only what they need.
    """
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    return with_session_timestamps(df)


def version_of(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A text that changes with the files of the named tables; they are listed, not read."""
    paths = [os.path.join(tables_dir, f"{name}.parquet") for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    row = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("v")).first()
    return f"{(row['v'] or 0) & (2**64 - 1):016x}"


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other fault is raised: taking a storage error for an empty table would
    repeat or lose work that is already recorded.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def with_session_timestamps(df: DataFrame) -> DataFrame:
    """Read wall-clock (UTC) timestamps as Spark ``timestamp`` values.

    Parquet files written without a time-zone flag load as
    ``timestamp_ntz``; the tables hold UTC times, so with the session time
    zone set to UTC the cast keeps every value.
    """
    casts = {
        f.name: F.col(f.name).cast("timestamp")
        for f in df.schema.fields
        if isinstance(f.dataType, T.TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    compile_wide_rows(spark)
    return read_table(spark, tables_dir, "leads")


def lead_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    compile_wide_rows(spark)
    return read_table(spark, tables_dir, "lead_batches")


def lead_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    compile_wide_rows(spark)
    return read_table(spark, tables_dir, "lead_files")


def lead_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    compile_wide_rows(spark)
    return read_table(spark, tables_dir, "lead_requests")


def lead_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lead_scores")


def model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_runs")


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_importances")
