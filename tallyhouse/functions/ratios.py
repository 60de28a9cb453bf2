"""Spark SQL expression builders for ratios of counts and two-decimal amounts. Division by zero returns null."""

from __future__ import annotations

from tallyhouse.functions.money import to_cents


def ratio(dividend: str, divisor: str) -> str:
    """Return the double nearest to the exact quotient, preserving half-cent ties for display."""
    return f"try_divide({to_cents(dividend)}, {to_cents(divisor)})"


def percent(part: str, whole: str) -> str:
    """Return `part` as an unrounded percentage of `whole`."""
    return f"try_divide(100D * {to_cents(part)}, {to_cents(whole)})"


def mean_ratio(amount: str, count: str) -> str:
    """Average `amount / count` across rows, preserving half-cent ties for display."""
    # Each quotient in cents is accurate to 12 decimal places, so rounding the mean to 10 removes the division error.
    return f"double(round(sum(CAST({to_cents(amount)} AS decimal(26)) / {count}) / count(*), 10)) / 100D"


def rounded_ratio(dividend: str, divisor: str) -> str:
    """Divide by a positive divisor and round the exact quotient to two decimal places, half away from zero."""
    return _rounded_quotient(dividend, divisor, factor=1)


def rounded_percent(part: str, whole: str) -> str:
    """Return `part` as a percentage of a positive `whole`, rounded like `rounded_ratio`."""
    return _rounded_quotient(part, whole, factor=100)


def _rounded_quotient(dividend: str, divisor: str, factor: int) -> str:
    # Use integer division to avoid double rounding, which would turn 0.0049999 into 0.01.
    numerator, denominator = (
        f"CAST(abs({to_cents(operand)}) AS decimal(32))"
        for operand in (dividend, divisor)
    )
    hundredths = (
        f"({200 * factor} * {numerator} + {denominator}) DIV (2 * {denominator})"
    )
    rounded = f"if({dividend} < 0, -1, 1) * ({hundredths}) / 100D"
    unrounded = f"{factor} * {ratio(dividend, divisor)}"
    # Doubles of 1e16 or more have no fractional digits to round.
    return f"if(abs({unrounded}) < 1e16, {rounded}, {unrounded})"
