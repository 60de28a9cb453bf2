"""Spark SQL expression builders for exact arithmetic on decimal(38, 18) values.

Spark rounds products of these decimals to six places but never rounds integers, so values are represented
as fixed-point integers in units of 1e-18. Results that overflow 38 digits become null.
"""

from __future__ import annotations

_SCALE_FACTOR = f"{10**18}BD"


def parse(value: str) -> str:
    """Cast a string or double to decimal(38, 18), returning null on failure."""
    return f"try_cast({value} AS decimal(38, 18))"


def to_units(value: str) -> str:
    """Convert a decimal(38, 18) value to fixed-point units."""
    return f"try_add(try_multiply(floor({value}), {_SCALE_FACTOR}), {_fractional_units(value)})"


def multiply(left: str, right: str) -> str:
    """Multiply two decimals, returning fixed-point units. Truncation towards zero never changes the nearest cent."""
    abs_left = f"abs({left})"
    abs_right = f"abs({right})"
    integer_product = f"try_multiply({to_units(abs_left)}, floor({abs_right}))"
    fractional_product = f"floor({abs_left}) * {_fractional_units(abs_right)} + {_fractional_units(abs_left)} * {_fractional_units(abs_right)} DIV {_SCALE_FACTOR}"
    return f"(if(({left} < 0) = ({right} < 0), 1, -1) * try_add({integer_product}, {fractional_product}))"


def round_to_cents(units: str) -> str:
    """Round fixed-point units to whole cents, half away from zero. The result is still in fixed-point units."""
    return f"round(if(abs({units}) < {10**38 - 10**16}BD, {units}, NULL), -16)"


def to_amount(units: str) -> str:
    """Convert fixed-point units, already rounded to cents, to the nearest double amount."""
    return f"double({units} / {_SCALE_FACTOR})"


def _fractional_units(value: str) -> str:
    return f"CAST(CAST(pmod({value}, 1) AS decimal(18, 18)) * {_SCALE_FACTOR} AS decimal(18))"
