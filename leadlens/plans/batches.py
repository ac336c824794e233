"""Bulk-lead jobs: ingest dropped files, check their quality, complete and score them."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import batches
from leadlens.operators.drift import feature_drift
from leadlens.operators.encoding import Profile, fit_feature_encoding
from leadlens.operators.lead_updates import apply_updates, as_unchanged, latest_cells
from leadlens.operators.profile import fit_scoring_profile
from leadlens.operators.requests import answer_requests
from leadlens.plans.modeling import EXAMPLE_INTERCEPT, EXAMPLE_WEIGHTS
from leadlens.plans.training import champion_dir
from leadlens.session import lasting_path, scratch_path
from leadlens.sources import artifacts, keyed_table, tables
from leadlens.sources.csv_files import lines_of_files

ACCEPTED, REJECTED, SKIPPED, REGISTRY = "accepted", "rejected", "skipped", "deliveries"


def committed(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    """Rows of one ingest output whose run has committed."""
    runs = spark.read.parquet(os.path.join(out_dir, REGISTRY)).select("ingest_run").distinct()
    return spark.read.parquet(os.path.join(out_dir, part)).join(runs, "ingest_run", "left_semi").drop("ingest_run")


def ingest_to(spark: SparkSession, lines: DataFrame, out_dir: str) -> str:
    """Ingest new deliveries into ``out_dir``; deliveries already committed are skipped.

    Each run writes accepted lines, rejected cells and skipped files under
    its own ``ingest_run`` partition and then records its deliveries in the
    registry, which is the commit point: a run that stopped half-way is
    ignored by readers and its deliveries are read again on restart.
    """
    run = uuid.uuid4().hex
    registry = os.path.join(out_dir, REGISTRY)
    new = lines
    if tables.read_if_present(spark, registry) is not None:
        done = spark.read.parquet(registry).select(*batches.DELIVERY).distinct()
        new = lines.join(done, list(batches.DELIVERY), "left_anti")
    parsed_path = os.path.join(out_dir, "_parsed", run)
    batches.parse_lines(batches.readable(new)).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    tag = F.lit(run).alias("ingest_run")
    batches.accepted_lines(parsed, keep_header=True).select("*", tag).write.mode("append").partitionBy(
        "ingest_run"
    ).parquet(os.path.join(out_dir, ACCEPTED))
    batches.rejected_lines(parsed).select("*", tag).write.mode("append").partitionBy("ingest_run").parquet(
        os.path.join(out_dir, REJECTED)
    )
    batches.skipped_files(new).select("*", tag).write.mode("append").partitionBy("ingest_run").parquet(
        os.path.join(out_dir, SKIPPED)
    )
    new.select(*batches.DELIVERY).distinct().select("*", tag).write.mode("append").partitionBy("ingest_run").parquet(
        registry
    )
    return run


def ingest_lead_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every dropped file once; returns the accepted, typed lines."""
    out = scratch_path(spark, "ingest")
    ingest_to(spark, tables.lead_batches(spark, tables_dir), out)
    return committed(spark, out, ACCEPTED).drop("header")


def batch_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.quality_report(tables.lead_batches(spark, tables_dir), tables.leads(spark, tables_dir))


def unseen_batch_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = batches.ingest(tables.lead_batches(spark, tables_dir))
    return batches.unseen_categories(accepted, tables.leads(spark, tables_dir))


def complete_batch_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    leads = tables.leads(spark, tables_dir)
    prof = Profile.from_table(fit_scoring_profile(leads))
    accepted = batches.ingest(tables.lead_batches(spark, tables_dir), keep_header=True)
    done = batches.complete_columns(accepted, prof)
    return done.select(*batches.KEY, *batches.FEATURES, "filled_columns")


def score_batch_lines(spark: SparkSession, accepted: DataFrame, model_path: str) -> DataFrame:
    """Score accepted lines (with their header) with the champion saved at ``model_path``."""
    pipeline, prof, _ = artifacts.load_model(spark, model_path)
    done = batches.complete_columns(accepted, prof)
    return batches.score_completed(done, pipeline, prof)


def saved_champion(spark: SparkSession, tables_dir: str) -> str:
    """Path of the champion that the last training on the leads of ``tables_dir`` saved."""
    return os.path.join(champion_dir(spark, tables_dir), "model")


def score_lead_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every accepted bulk line with the saved champion, and write the per-file export.

    Fails if no training has saved one.
    """
    model_path = saved_champion(spark, tables_dir)
    accepted = batches.ingest(tables.lead_batches(spark, tables_dir), keep_header=True)
    scored_path = scratch_path(spark, "scored_batches")
    score_batch_lines(spark, accepted, model_path).select(*batches.SCORED_BATCH_COLUMNS, "header").write.parquet(
        scored_path
    )
    scored = spark.read.parquet(scored_path)
    report = scratch_path(spark, "bulk_scoring")
    batches.export_deliveries(scored.drop("header"), os.path.join(report, "exports"))
    batches.batch_summary(scored).write.parquet(os.path.join(report, "summary"))
    batches.preview(scored).write.parquet(os.path.join(report, "preview"))
    return scored.select(*batches.SCORED_BATCH_COLUMNS)


def score_and_export(spark: SparkSession, lines: DataFrame, skipped: DataFrame, score: Callable[[DataFrame], DataFrame], out_dir: str, number: str = "line_no") -> DataFrame:
    """Type, score and export batch lines; everything goes under ``out_dir``.

    Writes the scored lines, the rejected cells with their reason, the
    skipped files, one CSV export and one summary row per delivery, and
    returns the scored lines.  ``number`` names the column of line numbers.
    """
    parsed_path, scored_path = os.path.join(out_dir, "parsed"), os.path.join(out_dir, "scored")
    batches.parse_lines(lines).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    batches.rejected_lines(parsed).withColumnRenamed("line_no", number).write.parquet(os.path.join(out_dir, REJECTED))
    skipped.write.parquet(os.path.join(out_dir, SKIPPED))
    scored = score(batches.accepted_lines(parsed, keep_header=True)).select(*batches.SCORED_BATCH_COLUMNS)
    scored.withColumnRenamed("line_no", number).write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    batches.export_deliveries(scored, os.path.join(out_dir, "exports"), number)
    batches.batch_summary(scored, batches.DELIVERY).write.parquet(os.path.join(out_dir, "summary"))
    return scored


def example_scorer(leads: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Complete and score accepted lines by the example weights, encoded as ``leads`` is."""
    prof, encoder = fit_feature_encoding(leads)

    def score(accepted: DataFrame) -> DataFrame:
        completed = batches.complete_columns(accepted, prof)
        return batches.score_with_weights(completed, prof, encoder, EXAMPLE_INTERCEPT, EXAMPLE_WEIGHTS)

    return score


def score_with_fixed_model_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score accepted bulk lines with a model of given weights: the same lines always give the same export."""
    lines = tables.lead_batches(spark, tables_dir)
    score = example_scorer(tables.leads(spark, tables_dir))
    return score_and_export(spark, batches.readable(lines), batches.skipped_files(lines), score, scratch_path(spark, "weighted_batches"))


def score_dropped_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score new leads straight from the bytes of dropped CSV files."""
    files = tables.lead_files(spark, tables_dir)
    score = example_scorer(tables.leads(spark, tables_dir))
    out = scratch_path(spark, "csv_scoring")
    scored = score_and_export(spark, lines_of_files(files), batches.skipped_files(files), score, out, "record_no")
    return scored.select("file_name", "received_at", "record_no", *batches.SCORED_BATCH_COLUMNS[3:])


def update_stored_leads(spark: SparkSession, table: str, leads: DataFrame, lines: DataFrame) -> DataFrame:
    """Update the stored lead table at ``table`` from dropped lines and return it; it starts as a copy of ``leads``.

    Pass all lines dropped so far, in any order: the newest value of each cell
    is found among them.  Only the partitions of the leads they name are
    rewritten, and a run that fails leaves the table whole, as it was before
    or after the update.
    """
    if keyed_table.read(spark, table) is None:
        keyed_table.rewrite(spark, table, as_unchanged(leads), "lead_id", lambda _, rows: rows)
    updates_path = scratch_path(spark, "lead_updates")
    latest_cells(batches.ingest(lines)).write.parquet(updates_path)
    updates = spark.read.parquet(updates_path)

    def merge(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return apply_updates(as_unchanged(leads.limit(0)) if stored is None else stored, new)

    return keyed_table.rewrite(spark, table, updates, "lead_id", merge)


def update_lead_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored lead table up to date from the dropped bulk files; ``change`` tells what happened to a row."""
    version = tables.version_of(spark, tables_dir, "leads", "lead_batches")
    table = lasting_path(spark, tables_dir, f"leads_{version}")
    return update_stored_leads(spark, table, tables.leads(spark, tables_dir), tables.lead_batches(spark, tables_dir))


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly drift of incoming leads from the training table, to tell when to retrain."""
    accepted_path = scratch_path(spark, "accepted")
    batches.ingest(tables.lead_batches(spark, tables_dir), keep_header=True).write.parquet(accepted_path)
    return feature_drift(spark.read.parquet(accepted_path), tables.leads(spark, tables_dir))


def scored_batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    model_path = saved_champion(spark, tables_dir)
    accepted = batches.ingest(tables.lead_batches(spark, tables_dir), keep_header=True)
    return batches.preview(score_batch_lines(spark, accepted, model_path))


def lead_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice for every lead row from a saved champion, as the one-lead form gives it."""
    from leadlens.operators.advice import advise

    pipeline, prof, _ = artifacts.load_model(spark, saved_champion(spark, tables_dir))
    return advise(tables.leads(spark, tables_dir), pipeline, prof)


def answer_lead_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the leads posted as JSON with advice by the example weights, or with what is wrong."""
    prof, encoder = fit_feature_encoding(tables.leads(spark, tables_dir))
    return answer_requests(tables.lead_requests(spark, tables_dir), prof, encoder, EXAMPLE_INTERCEPT, EXAMPLE_WEIGHTS)


def batch_scoring_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: lines scored, predicted conversions and High Priority share."""
    scored = score_lead_batches(spark, tables_dir)
    return batches.batch_summary(scored, group_cols=list(batches.DELIVERY))
