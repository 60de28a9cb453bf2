"""Spark SQL expression builders for exact monetary arithmetic.

Amounts are stored as the double nearest to their decimal value, matching the input and output
format. Before being added or multiplied, they are scaled to integer cents or ten-thousandths, so
results are exact regardless of evaluation order. This is several times faster than using decimals
wide enough for every valid line item. Doubles keep cent precision up to about 22 trillion; larger
results are accurate to 15 significant digits.
"""

from __future__ import annotations

LARGEST_AMOUNT = 1e12

# Multiples of this many cents sum exactly up to 3e17, and the remainders sum exactly for up to 4e12 rows.
_COARSE_CENTS = 4096
_MILLION = 1_000_000


def round_to_four_places(value: str) -> str:
    """Round to four decimal places, half away from zero. Return null for NaN or implausibly large values."""
    # Spark rounds via string conversion, which is slow and rarely needed. Adding zero normalises -0.0 to 0.0.
    return f"""CASE WHEN abs({value}) > {LARGEST_AMOUNT}D THEN NULL
        WHEN rint({value} * 1e4) / 1e4 = {value} THEN {value} + 0D ELSE round({value}, 4) END"""


def to_cents(amount: str) -> str:
    """Convert a two-decimal amount to whole cents, kept as a double to avoid overflow."""
    return f"rint(100D * ({amount}))"


def to_ten_thousandths(value: str) -> str:
    """Convert a four-decimal value, at most `LARGEST_AMOUNT`, to integer ten-thousandths."""
    return f"bigint(rint(1e4 * ({value})))"


def subtract_amounts(amount: str, deduction: str) -> str:
    """Subtract `deduction` from `amount`, both with two decimal places."""
    return f"({to_cents(amount)} - {to_cents(deduction)}) / 100D"


def split(amount: str) -> tuple[str, str]:
    """Split a two-decimal amount into coarse and fine integers whose sums stay exact far beyond a sum of cents."""
    coarse = f"rint(({amount}) * {100 / _COARSE_CENTS}D)"
    return coarse, f"{to_cents(amount)} - {coarse} * {_COARSE_CENTS}D"


def combine_parts(coarse: str, fine: str) -> str:
    """Reconstruct an amount from the parts returned by `split`, or from their sums."""
    return f"({coarse} * {_COARSE_CENTS}D + {fine}) / 100D"


def total(amount: str, clause: str = "") -> str:
    """Sum two-decimal amounts exactly, with an optional FILTER or OVER `clause`. Return null if there are none."""
    return combine_parts(*(f"sum({part}) {clause}" for part in split(amount)))


def decimal_total(amount: str) -> str:
    """Sum amounts like `total`, but return a decimal for totals that are later subtracted from.

    This allows an erroneous amount of many trillions to be backed out without losing cent precision in the rest.
    """
    coarse, fine = (f"CAST(sum({part}) AS decimal(28))" for part in split(amount))
    return f"CAST(({coarse} * {_COARSE_CENTS} + {fine}) * 0.01 AS decimal(38, 2))"


def line_amount(quantity: str, unit_price: str, rate: str) -> str:
    """Multiply a quantity, a four-decimal price and a four-decimal `rate` in [0, 1], rounding half up to cents.

    In millionths of a cent the product can overflow 64 bits, so each factor is split into millions and a remainder.
    """
    valid_rate = f"if({rate} >= 0 AND {rate} <= 1, {rate}, NULL)"
    price = to_ten_thousandths(unit_price)
    units = f"({quantity} * {to_ten_thousandths(valid_rate)})"
    whole_cents = f"double({price} DIV {_MILLION}) * {units} + ({price} % {_MILLION}) * ({units} DIV {_MILLION})"
    remainder_cents = f"(({price} % {_MILLION}) * ({units} % {_MILLION}) + {_MILLION // 2}) DIV {_MILLION}"
    return f"({whole_cents} + {remainder_cents}) / 100D"


def line_margin(revenue: str, cost: str) -> str:
    """Compute profit as a percentage of revenue, rounded half away from zero to two decimals; 0 without revenue.

    The margin is derived from the cost-to-revenue ratio because cost is bounded and fits in 64 bits when scaled.
    """
    # Capping revenue is safe: at or above the cap, the ratio rounds to zero even for the largest cost.
    revenue_cents = f"if({revenue} > 0, bigint(least({to_cents(revenue)}, 4e18)), NULL)"
    cost_bps = f"(20000 * bigint({to_cents(cost)}) + {revenue_cents} - int({cost} <= {revenue})) DIV (2 * {revenue_cents})"
    return f"coalesce((10000 - {cost_bps}) / 100D, 0D)"
