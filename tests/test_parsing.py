"""Typing of dropped-file cells and quarantining of unparsable lines."""

import datetime as dt

from pyspark.sql import functions as F

from leadlens.functions import parsing
from leadlens.operators import batches
from leadlens.operators.encoding import Profile
from leadlens.schema import FEATURES, LEAD_BATCHES_SCHEMA
from leadlens.sources import tables

HEADER = ",".join(("lead_id",) + FEATURES)


def _line(spark, line_no, file_name="drop_a.csv", **cells):
    # Made-up cell texts for the test, including deliberately malformed numbers.
    row = {f.name: None for f in LEAD_BATCHES_SCHEMA.fields}
    row.update(file_name=file_name, line_no=line_no, received_at=dt.datetime(2025, 7, 1), header=HEADER)
    row.update(cells)
    return row


def test_cells_are_typed_and_bad_lines_rejected(spark):
    rows = [
        _line(spark, 2, customer_age=" 3.0 ", deal_value_usd="1e3", lead_source=" Web Form"),
        _line(spark, 3, customer_age="3.5"),
        _line(spark, 4, deal_value_usd="1,234"),
        _line(spark, 5, customer_age="１２"),
        _line(spark, 6, customer_age="N/A", deal_value_usd="\t-7.25", lead_source="NA"),
        _line(spark, 7, customer_age="-"),
        _line(spark, 8, file_name="drop_b.CSV", customer_age="1"),
        _line(spark, 2, customer_age=" 3.0 ", deal_value_usd="1e3", lead_source=" Web Form"),
    ]
    df = spark.createDataFrame(rows, LEAD_BATCHES_SCHEMA)
    parsed = batches.parse_lines(batches.readable(df))
    ok = {r["line_no"]: r for r in batches.accepted_lines(parsed).collect()}
    assert sorted(ok) == [2, 6]
    assert ok[2]["customer_age"] == 3 and ok[2]["deal_value_usd"] == 1000.0 and ok[2]["lead_source"] == " Web Form"
    assert ok[6]["customer_age"] is None and ok[6]["deal_value_usd"] == -7.25 and ok[6]["lead_source"] is None
    bad = {(r["line_no"], r["column"]): r["reason"] for r in batches.rejected_lines(parsed).collect()}
    assert bad == {
        (3, "customer_age"): "not an integer",
        (4, "deal_value_usd"): "not a number",
        (5, "customer_age"): "not a number",
        (7, "customer_age"): "not a number",
    }
    assert [r["file_name"] for r in batches.skipped_files(df).collect()] == ["drop_b.CSV"]


def test_integers_are_read_exactly(spark):
    cells = {
        "41.0": 41, "9223372036854775807": 9223372036854775807, "9007199254740993": 9007199254740993, "1e3": 1000, "-.0": 0, "+7.": 7,
        "3.00000000000000001": None, "3.0000000000000000000000001": None, "0.5": None, "9223372036854775808": None, "1e-30": None, "2.5e1": 25,
    }
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    assert {r["cell"]: r["v"] for r in df.select("cell", parsing.integral_value(F.col("cell")).alias("v")).collect()} == cells


def test_a_number_with_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",)], "cell string")
    assert [r[0] for r in df.select(F.col("cell").rlike(parsing.DECIMAL_NUMBER)).collect()] == [True, False]


def test_blanks_are_only_spaces_and_tabs(spark):
    df = spark.createDataFrame([(" \ta b\t ",), ("a \n",), ("  ",)], "cell string")
    assert [r[0] for r in df.select(parsing.strip_blanks(F.col("cell"))).collect()] == ["a b", "a \n", ""]


def test_a_header_is_split_once_per_line(spark):
    profile = Profile({"customer_age": 42.5}, {"lead_source": "Web Form"}, {}, None)
    row = _line(spark, 2, customer_age="7") | {"header": "lead_id,customer_age"}
    done = batches.complete_columns(batches.accepted_lines(batches.parse_lines(spark.createDataFrame([row], LEAD_BATCHES_SCHEMA)), keep_header=True), profile)
    found = done.first()
    assert (found["customer_age"], found["lead_source"]) == (7.0, "Web Form")
    assert found["filled_columns"] == [c for c in FEATURES if c != "customer_age"]
    assert done._jdf.queryExecution().optimizedPlan().toJSON().count("expressions.StringSplit") == 1


def test_code_for_wide_tables_stays_small_enough_to_be_compiled(spark, tmp_path):
    session = spark.newSession()
    session.range(1).write.parquet(f"{tmp_path}/leads.parquet")
    tables.leads(session, str(tmp_path))
    assert int(session.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
