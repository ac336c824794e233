"""Advise on new leads as their files arrive.

The stream reads batch lines from a watched folder, takes each line once,
fills whatever a lead lacks, scores it and adds the one-lead advice.  Spark's
checkpoint holds the progress and the keys of the lines seen, and the file
sink commits each micro-batch as a whole, so a restart neither loses nor
repeats a lead.  No line is too late, so the keys are kept for good; they are
three short values a line, spread over the state partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadlens.operators import batches
from leadlens.operators.advice import advise_with_weights
from leadlens.operators.encoding import Encoder, Profile
from leadlens.schema import LEAD_BATCHES_SCHEMA


def advise_lines(lines: DataFrame, profile: Profile, encoder: Encoder, intercept: float, weights: dict) -> DataFrame:
    """Score and advice for each accepted batch line, with the inputs used."""
    keep = ("file_name", "line_no", "received_at", "lead_id")
    return advise_with_weights(batches.ingest(lines), keep, profile, encoder, intercept, weights)


def start_advice_stream(
    spark: SparkSession,
    source_dir: str,
    profile: Profile,
    encoder: Encoder,
    intercept: float,
    weights: dict,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start advising on the lines dropped in ``source_dir``; advice is appended to the Parquet table ``sink``."""
    lines = spark.readStream.schema(LEAD_BATCHES_SCHEMA).parquet(source_dir)
    writer = advise_lines(lines, profile, encoder, intercept, weights).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)
