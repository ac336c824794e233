"""Typing the text cells of dropped CSV files with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing (the common CSV reader defaults), exact case.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain decimal number: ASCII digits, optional sign, point and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

NOT_A_NUMBER = "not a number"
NOT_AN_INTEGER = "not an integer"

def strip_blanks(c: Column) -> Column:
    """Trim spaces and tabs (only those) from both ends."""
    return F.btrim(c, F.lit(" \t"))


def integral_value(text: Column) -> Column:
    """A decimal number as bigint where it is integral and fits, else null.

    Up to fifteen characters are read as a double, which is exact for them.
    Longer texts are not: that would round long integers and drop small
    fractions.
    """
    short = text.cast("double")
    is_short = (F.length(text) <= 15) & ~F.contains(text, F.lit("e")) & ~F.contains(text, F.lit("E"))
    return F.when(is_short, F.when(short == F.floor(short), short.cast("bigint"))).otherwise(_long_integral_value(text))


def _long_integral_value(text: Column) -> Column:
    value = text.try_cast("decimal(38,18)")
    # The cast cuts off digits beyond the eighteenth place: look for them in the text, or by the size of a tiny number.
    fraction = F.when(text.rlike("[eE]"), value.cast("double") != text.try_cast("double")).otherwise(text.rlike(r"\.[0-9]*[1-9]"))
    return F.when(~fraction & (value == F.floor(value)), value).try_cast("bigint")


def is_integral(text: Column) -> Column:
    """Whether a decimal number has no fraction, told from its digits and exponent, so of any size."""
    mantissa = F.regexp_replace(text, "[eE].*$", "")
    exponent = F.coalesce(F.regexp_extract(text, "[eE](.+)$", 1).try_cast("double"), F.lit(0.0))
    decimals = F.length(F.regexp_extract(mantissa, r"\.([0-9]*[1-9])0*$", 1))
    zeros = F.length(F.regexp_extract(mantissa, r"(0*)\.?0*$", 1))
    return ~mantissa.rlike("[1-9]") | F.when(decimals > 0, exponent >= decimals).otherwise(exponent >= -zeros)


def categorical_cell(raw: Column) -> dict[str, Column]:
    """Categorical text is kept exactly; only the null tokens become null."""
    missing = raw.isNull() | raw.isin(*NULL_TOKENS)
    return {"missing": missing, "value": F.when(~missing, raw)}


def header_names(header: Column) -> Column:
    return F.split(header, ",")


def names_column(header: Column, name: str) -> Column:
    """True when a file's header line names the column."""
    return F.array_contains(header_names(header), F.lit(name))
