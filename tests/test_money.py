"""Tests comparing integer-cent arithmetic with exact Python Decimal results."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tallyhouse.curation.ledger import price_ledger
from tallyhouse.functions import money
from tallyhouse.functions.ratios import rounded_percent, rounded_ratio
from tallyhouse.schemas import RAW_LEDGER_SCHEMA
from tests.made_up import make_ledger_entry, create_df, table


@pytest.fixture(autouse=True)
def exact_decimals():
    with localcontext(prec=60):
        yield


def round_half_up(number: Decimal, scale: int = 2) -> Decimal:
    return number.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)


def random_amount(rng: random.Random, scale: int, precision: int) -> Decimal:
    """Return a random amount with up to `precision` digits. Many end in 5 to exercise rounding ties."""
    return Decimal(
        rng.randrange(10 ** rng.randint(1, precision - 1)) * rng.choice([1, 5])
    ).scaleb(-scale)


def evaluate_formula(spark, sql_expr: str, cases: list[tuple]) -> list:
    """Evaluate a SQL expression over columns `a`, `b` and `c`, converting Decimal inputs to doubles."""
    rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in case)
        for case in cases
    ]
    return [
        value for (value,) in table(spark, rows, *"abc").selectExpr(sql_expr).collect()
    ]


def test_round_to_four_places_uses_shortest_decimal_representation(spark):
    rng = random.Random(1)
    cases = [
        (random_amount(rng, rng.randint(2, 6), 12) * rng.choice([1, -1]),)
        for _ in range(5000)
    ]
    assert evaluate_formula(spark, money.round_to_four_places("a"), cases) == [
        float(round_half_up(number, 4)) for (number,) in cases
    ]


def test_line_amounts_are_exact(spark):
    rng = random.Random(2)
    multipliers = [
        Decimal(rng.randrange(0, 10_001, rng.choice([1, 1250]))).scaleb(-4)
        for _ in range(5000)
    ]
    cases = [
        (rng.randint(1, 2000), random_amount(rng, 4, 14), multiplier)
        for multiplier in multipliers
    ]
    expected = [
        float(round_half_up(quantity * price * multiplier))
        for quantity, price, multiplier in cases
    ]
    assert evaluate_formula(spark, money.line_amount("a", "b", "c"), cases) == expected


def test_line_margins_round_half_away_from_zero(spark):
    rng = random.Random(3)
    revenues = [
        rng.choice([Decimal(200), random_amount(rng, 2, 13) + 1]) for _ in range(5000)
    ]
    cases = [
        (revenue, round_half_up(revenue * Decimal(rng.uniform(0, 1.25))))
        for revenue in revenues
    ]
    expected = [
        float(round_half_up(100 * (revenue - cost) / revenue))
        for revenue, cost in cases
    ]
    assert evaluate_formula(spark, money.line_margin("a", "b"), cases) == expected


@pytest.mark.parametrize(
    ("quotient", "factor"), [(rounded_ratio, 1), (rounded_percent, 100)]
)
def test_ratios_avoid_double_rounding(spark, quotient, factor):
    rng = random.Random(4)
    cases = [
        (random_amount(rng, 2, 11) * rng.choice([1, -1]), random_amount(rng, 2, 9) + 2)
        for _ in range(5000)
    ]
    cases += [
        (Decimal("49999999.99"), Decimal(10**10)),
        (Decimal("0.01"), Decimal(2)),
        (Decimal("-0.01"), Decimal(2)),
    ]
    expected = [
        float(round_half_up(factor * dividend / divisor)) for dividend, divisor in cases
    ]
    assert evaluate_formula(spark, quotient("a", "b"), [*cases, (5.0, 0.0)]) == [
        *expected,
        None,
    ]


def test_totals_preserve_cents_when_large_amounts_cancel_out(spark):
    rng = random.Random(5)
    typical_amounts = [random_amount(rng, 2, 9) for _ in range(5000)]
    cases = [(amount,) for amount in [*[1e14] * 100, *typical_amounts, *[-1e14] * 100]]
    assert evaluate_formula(spark, money.total("a"), cases) == [
        float(sum(typical_amounts))
    ]
    assert evaluate_formula(spark, money.decimal_total("a"), cases[:-100]) == [
        sum(typical_amounts) + 10**16
    ]


def test_ledger_amounts_are_exact_across_precisions_and_scales(spark):
    rng = random.Random(6)
    entries, expected = [], []
    for i in range(5000):
        scale = rng.choice([2, 3, 4, 7, 18])
        price, cost = (
            random_amount(rng, scale, scale + 16) * rng.choice([1, 1, 1, -1])
            for _ in range(2)
        )
        discount = rng.choice(
            [
                *map(Decimal, ["0", "0.5", "1.5", "-0.1", "0.15000000000000002"]),
                random_amount(rng, 4, 4),
            ]
        )
        quantity = rng.randint(-50, 500)
        fields = {
            "quantity": quantity,
            "unit_price": price,
            "unit_cost": cost,
            "discount": discount,
        }
        entries.append(
            make_ledger_entry(
                str(i), **{name: str(value) for name, value in fields.items()}
            )
        )
        revenue = round_half_up(price * quantity * (1 - discount))
        expected.append(
            (float(revenue), float(round_half_up(revenue - cost * quantity)))
        )
    assert (
        price_ledger(create_df(spark, entries, RAW_LEDGER_SCHEMA))
        .select("revenue", "profit")
        .collect()
        == expected
    )
