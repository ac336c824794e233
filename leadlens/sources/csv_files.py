"""Lead tables and lead batches that come as CSV files with a header line.

Spark's CSV reader parses the files: quoted cells may span lines, quotes in
them are doubled, and a quote inside an unquoted cell is text.  Columns are
bound by each file's own header, its first record, so files may name any
subset of the columns in any order.  Records are read without names and
stored once, with their position in the file; the headers, one per file,
are then joined to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.functions.parsing import DECIMAL_NUMBER, NULL_TOKENS, integral_value, strip_blanks
from leadlens.schema import FEATURES, LEAD_BATCHES_SCHEMA, LEADS_SCHEMA
from leadlens.session import cut_lineage, scratch_path

CSV_GLOB = "*.csv"
#: The most columns a file may have; more are an error.
MAX_COLUMNS = 128
#: The most different column names that the files of one lead table may have; more are an error.
MAX_NAMES = 1000
CELLS = [f"c{i}" for i in range(MAX_COLUMNS + 1)]


def csv_cells(reader, path: str, partitions: str = "") -> DataFrame:
    """The records under ``path``, read by a batch or stream reader.

    (file, file_name, modified, partition columns, cells): cells are texts,
    and null where the record has none.  With a given line separator, line
    breaks inside quotes stay as they are; the CR that then remains at the end
    of a CRLF record is taken off by ``with_headers``.
    """
    rows = (
        reader.schema(", ".join([f"{c} string" for c in CELLS] + ([partitions] if partitions else [])))
        .option("header", False)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    too_wide = F.raise_error(F.concat(F.lit(f"more than {MAX_COLUMNS} columns in "), F.col("_metadata.file_path")))
    return rows.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_modification_time").alias("modified"),
        *[c for c in rows.columns if c not in CELLS],
        F.when(F.col(CELLS[-1]).isNull(), F.array(*CELLS[:-1])).otherwise(too_wide.cast("array<string>")).alias("cells"),
    )


def numbered(cells: DataFrame) -> DataFrame:
    """Add ``at``, which grows within a file: one task reads a file, from its start."""
    return cells.withColumn("at", F.monotonically_increasing_id())


def headers_of(records: DataFrame) -> DataFrame:
    """(file, start, names): position and cells of each file's first record."""
    first = records.groupBy("file").agg(F.min(F.struct("at", "cells")).alias("first"))
    last = F.array_max(F.transform("first.cells", lambda c, i: F.when(c.isNotNull(), i + 1)))
    bare = F.transform(F.slice("first.cells", F.lit(1), last), lambda c: F.regexp_replace(c, r"^\uFEFF|\r\z", ""))
    return first.select("file", F.col("first.at").alias("start"), bare.alias("names"))


def with_headers(records: DataFrame) -> DataFrame:
    """Records after the header, with ``number`` (the header is 1) and ``names``, the header's cells.

    ``records`` must be stored: positions of two reads need not agree.
    """
    bound = records.join(headers_of(records), "file").where(F.col("at") > F.col("start"))
    width = F.size("names")
    cells = F.transform(F.slice("cells", F.lit(1), width), lambda c, i: F.when(i == width - 1, F.regexp_replace(c, r"\r\z", "")).otherwise(c))
    return bound.withColumns({"number": F.col("at") - F.col("start") + 1, "cells": cells})


def named_cells(records: DataFrame, names: Sequence[str], *keep: str) -> DataFrame:
    """The kept columns and the cell under each header name; null if the file lacks the column or the cell is empty.

    Cells are picked in one projection and used in the next, so each is found once.
    """
    texts = [F.get("cells", F.array_position("names", F.lit(c)).cast("int") - 1).alias(c) for c in names]
    return records.select(*keep, *texts).select(*keep, *[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in names])


def _known(text: Column) -> Column:
    return F.when(~text.isin(*NULL_TOKENS), text)


def typed_cells(texts: DataFrame, schema: T.StructType) -> DataFrame:
    """Texts as values of their columns in ``schema``; other columns are kept as text.

    Common writers give integers as '41.0' where a column has gaps.  What is
    no number becomes null.
    """
    kinds = {f.name: f.dataType for f in schema.fields}
    numbers = {c for c, kind in kinds.items() if not isinstance(kind, T.StringType)}
    known = texts.select(*[(strip_blanks(F.col(c)) if c in numbers else _known(F.col(f"`{c}`"))).alias(c) for c in texts.columns])
    found = known.select(*[(F.when(F.col(c).rlike(DECIMAL_NUMBER), F.col(c)).alias(c) if c in numbers else F.col(f"`{c}`")) for c in known.columns])

    def typed(c: str) -> Column:
        if c not in numbers:
            return F.col(f"`{c}`")
        return (integral_value(F.col(c)) if isinstance(kinds[c], T.LongType) else F.col(c).try_cast(kinds[c])).alias(c)

    return found.select(*[typed(c) for c in found.columns])


def read_lead_files(spark: SparkSession, path: str, schema: T.StructType = LEADS_SCHEMA, required: Sequence[str] = ()) -> DataFrame:
    """Read lead CSV files (only names ending in '.csv') with any subset of columns.

    Adds ``file_name``.  Columns of ``schema`` a file lacks come back null;
    extra columns are kept as text.  A file without a ``required`` column is
    an error.
    """
    records = cut_lineage(numbered(csv_cells(spark.read.option("pathGlobFilter", CSV_GLOB), path)))
    if records.isEmpty():
        raise FileNotFoundError(f"no .csv files with a header under {path}")
    headers = headers_of(records)
    for name in required:
        if not headers.where(~F.array_contains("names", name)).isEmpty():
            raise ValueError(f"a file in {path} has no '{name}' column")
    found = [r["name"] for r in headers.select(F.explode("names").alias("name")).distinct().limit(MAX_NAMES + 1).collect()]
    if len(found) > MAX_NAMES:
        raise ValueError(f"the files in {path} name more than {MAX_NAMES} different columns")
    names = schema.fieldNames() + sorted(c for c in found if c not in schema.fieldNames())
    # One task reads a file; dealt out again, its records are typed by many.
    records = with_headers(records).withColumnRenamed("name", "file_name").repartition("file", "at")
    return typed_cells(named_cells(records, names, "file_name"), schema)


def read_leads_csv(spark: SparkSession, path: str, schema: T.StructType = LEADS_SCHEMA, required: Sequence[str] = ()) -> DataFrame:
    """Read a lead table stored as CSV files; a path without '.csv' files is an error."""
    return read_lead_files(spark, path, schema, required).drop("file_name")


def batch_lines(records: DataFrame) -> DataFrame:
    """Stored records with ``file_name`` and ``received_at`` as batch lines; ``line_no`` counts records."""
    names = [f.name for f in LEAD_BATCHES_SCHEMA.fields[4:]]
    header = F.array_join(F.transform("names", lambda c: F.translate(c, ",", " ")), ",")
    lines = with_headers(records).withColumns({"line_no": F.col("number").cast("bigint"), "header": header})
    keep = ["file_name", "line_no", "received_at", "header"]
    return named_cells(lines, names, *keep).select(*keep, *[c if c in FEATURES else _known(F.col(c)).alias(c) for c in names])


def lines_of_files(files: DataFrame) -> DataFrame:
    """Records of raw CSV files (``file_name``, ``received_at``, ``content``) as batch lines.

    Each delivery of a '.csv' file is read once.  The contents are written as
    files, one folder per delivery, for Spark's CSV reader.
    """
    spark = files.sparkSession
    path = scratch_path(spark, "deliveries")
    text = F.regexp_replace(F.col("content").cast("string"), "^\uFEFF", "")
    received = F.date_format("received_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    (
        files.where(F.col("file_name").endswith(".csv") & (F.length("content") > 0))
        .dropDuplicates(["file_name", "received_at"])
        .select("file_name", received.alias("received"), text.alias("text"))
        .write.partitionBy("file_name", "received")
        .text(path)
    )
    written = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    if written.select("path").isEmpty():
        return spark.createDataFrame([], LEAD_BATCHES_SCHEMA)
    records = cut_lineage(numbered(csv_cells(spark.read, path, "file_name string, received string")))
    return batch_lines(records.withColumn("received_at", F.col("received").cast("timestamp")))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header, quotes escaped by doubling.

    Cell text is written as is: leading and trailing spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
