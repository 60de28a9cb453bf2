"""Numeric parsing helpers that never raise on invalid values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer. Return null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def number_text(text: Column) -> Column:
    """Return the text if it is a valid decimal number, else null. A plain cast would also accept '5d' or 'NaN'."""
    return when(text.rlike(_DECIMAL_PATTERN), text)


def parse_double(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a double. Return null if invalid."""
    return number_text(text).try_cast("double")


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) < float("inf")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type in which clients receive amounts."""
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: expr(f"double(`{name}`)") for name in decimal_columns})
