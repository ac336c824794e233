"""CSV round trip and saved-artifact readers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadlens.sources import current_scores, tables
from leadlens.sources.csv_files import read_lead_files, read_leads_csv, write_csv


def test_leads_round_trip_through_csv(spark, odd, tmp_path):
    leads = tables.leads(spark, odd)
    path = str(tmp_path / "leads_csv")
    # Write columns in a different order: reading binds them by header name.
    write_csv(leads.select(*reversed(leads.columns)), path)
    back = read_leads_csv(spark, path)
    assert back.columns == leads.columns
    nan_free = leads.withColumn(
        "first_contact_response_hrs",
        F.when(F.isnan("first_contact_response_hrs"), None).otherwise(F.col("first_contact_response_hrs")),
    )
    assert back.exceptAll(nan_free).count() == 0
    assert nan_free.exceptAll(back).count() == 0


def test_missing_tokens_and_missing_columns(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    # Made-up file for the test: tokens for missing values and an extra column.
    (folder / "a.csv").write_text('lead_id,customer_age,lead_source,notes\nL1,N/A,"Web ""Form""",x\nL2,41,NA,\n')
    (folder / "skip.txt").write_text("not,a,lead\n")
    rows = {r["lead_id"]: r for r in read_leads_csv(spark, str(folder)).collect()}
    assert set(rows) == {"L1", "L2"}
    assert rows["L1"]["customer_age"] is None and rows["L2"]["customer_age"] == 41
    assert rows["L1"]["lead_source"] == 'Web "Form"' and rows["L2"]["lead_source"] is None
    assert rows["L1"]["deal_value_usd"] is None and rows["L1"]["notes"] == "x"


def test_files_with_different_headers_bind_by_name(spark, tmp_path):
    folder = tmp_path / "mixed"
    folder.mkdir()
    # Made-up files for the test: the same columns in two orders, one lacking a column.
    (folder / "a.csv").write_text("lead_id,customer_age,lead_source\nL1,30,Web Form\n")
    (folder / "b.csv").write_text("lead_source,lead_id\nBranch Visit,L2\n")
    (folder / "c.CSV").write_text("lead_id\nL3\n")
    rows = {r["lead_id"]: r for r in read_lead_files(spark, str(folder)).collect()}
    assert set(rows) == {"L1", "L2"}
    assert (rows["L1"]["customer_age"], rows["L1"]["lead_source"], rows["L1"]["file_name"]) == (30, "Web Form", "a.csv")
    assert (rows["L2"]["customer_age"], rows["L2"]["lead_source"], rows["L2"]["file_name"]) == (None, "Branch Visit", "b.csv")


def _scores(spark, *rows):
    return spark.createDataFrame(rows, "lead_id string, run_id long, model_name string, lead_score double, scored_at timestamp")


AT = dt.datetime(2025, 8, 1)


def _current(spark, path):
    return {r["lead_id"]: r["lead_score"] for r in current_scores.read_current(spark, path).collect()}


def test_an_update_rewrites_only_the_partitions_of_its_keys(spark, tmp_path):
    import os

    table = str(tmp_path / "current")
    current_scores.upsert(spark, table, _scores(spark, *[(f"L{i}", 1, "m", 0.5, AT) for i in range(200)]))
    files = {p: os.stat(p).st_mtime_ns for p in map(str, (tmp_path / "current" / "rows").glob("bucket=*/*.parquet"))}
    current_scores.upsert(spark, table, _scores(spark, ("L1", 2, "m", 0.6, AT)))
    kept = [p for p, at in files.items() if os.path.exists(p) and os.stat(p).st_mtime_ns == at]
    assert len(files) - len(kept) == 1
    assert len(_current(spark, table)) == 200 and _current(spark, table)["L1"] == 0.6


def test_an_update_without_rows_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "current")
    assert current_scores.upsert(spark, table, _scores(spark, (None, 1, "m", 0.1, AT))).count() == 0
    current_scores.upsert(spark, table, _scores(spark, ("a", 1, "m", 0.1, AT)))
    assert current_scores.upsert(spark, table, _scores(spark, ("b", 1, "m", None, AT))).count() == 1


def test_bare_quotes_and_commas_in_header_names(spark, tmp_path):
    # Made-up file for the test: a quote inside an unquoted cell, a comma in a header name, a line break in a cell.
    (tmp_path / "a.csv").write_text('lead_id,"size, inches",customer_age,notes\nL1,1,30,6" screen\nL2,2,40,"two\nlines"\nL3,3,50,7" screen\nL4,4,60,"a ""b"""\n')
    rows = {r["lead_id"]: r for r in read_lead_files(spark, str(tmp_path)).collect()}
    assert [rows[f"L{i}"]["customer_age"] for i in range(1, 5)] == [30, 40, 50, 60]
    assert [rows[f"L{i}"]["notes"] for i in range(1, 5)] == ['6" screen', "two\nlines", '7" screen', 'a "b"']
    assert rows["L1"]["size, inches"] == "1"


def test_records_of_one_file_are_typed_by_many_tasks(spark, tmp_path):
    (tmp_path / "leads.csv").write_text("lead_id,customer_age\n" + "".join(f"L{i},{i % 80}\n" for i in range(500)))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # or so few rows would share a task
    try:
        read = read_leads_csv(spark, str(tmp_path)).select("lead_id", "customer_age", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset(setting)
    assert sorted((r["lead_id"], r["customer_age"]) for r in read) == sorted((f"L{i}", i % 80) for i in range(500))
    assert len({r["task"] for r in read}) > 1
