"""Generate reproducible synthetic sales exports with injected faults, for testing the load and dashboard at any scale.

Customers, products and locations are sampled from cleaned sales. Every random value is a hash of the seed and the
line number, so the output is independent of partitioning and deterministic across task retries.
"""

from __future__ import annotations

import logging
import math
import random
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    expr,
    floor,
    format_string,
    initcap,
    least,
    lit,
    lower,
    pmod,
    upper,
    when,
    xxhash64,
)

from tallyhouse.functions import money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import with_running_totals
from tallyhouse.schemas import RAW_COLUMNS
from tallyhouse.sources import published
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# The dimensions sampled from the sales, and the columns of each.
SAMPLED_COLUMN_GROUPS = {
    "customer": ("customer_id", "customer_name", "customer_segment"),
    "product": ("product_id", "product_name", "category", "sub_category"),
    "place": ("region", "state", "city"),
}
SAMPLED_COLUMNS = tuple(
    name for columns in SAMPLED_COLUMN_GROUPS.values() for name in columns
)

FIRST_DAY, DAYS = date(2023, 1, 1), 900
# Sampling weights, in percent.
CHANNEL_WEIGHTS = {
    "Online": 46,
    "Retail Store": 27,
    "Marketplace": 18,
    "Distributor": 9,
}
STATUS_WEIGHTS = {"Completed": 91, "Returned": 6, "Cancelled": 3}
PAYMENT_WEIGHTS = {"Card": 40, "UPI": 30, "Bank Transfer": 20, "Invoice": 10}
DISCOUNT_PERCENT_WEIGHTS = {0: 25, 3: 12, 5: 20, 8: 14, 10: 16, 15: 9, 20: 4}
ENTERPRISE_PERCENTS = (3, 5, 8)
DEEPEST_PERCENT = 25
# Maximum quantity per line by segment, and the default for other segments.
LARGEST_QUANTITIES = {"Consumer": 25, "Small Business": 60}
LARGEST_QUANTITY = 150
# Fault injection rates, as affected lines per `LINES_PER_FAULTS` lines.
FAULTS = {"gap": 24, "no_discount": 22, "recased": 36, "repeated": 25}
LINES_PER_FAULTS = 25_000

_LINES_PER_TASK = 2_000_000


class ExportSummary(NamedTuple):
    """Summary statistics for a written export, including duplicate lines."""

    records: int
    revenue: float
    profit: float
    first_date: str | None
    last_date: str | None


def generate_lines(sales: DataFrame, num_lines: int, seed: int = 0) -> DataFrame:
    """Generate `num_lines` raw lines, with a `copies` column giving the number of times to write each one.

    `sales` is scanned several times, so it should be materialized.
    """
    if num_lines < 0:
        raise ValueError(f"An export cannot have {num_lines} lines")
    spark = sales.sparkSession
    num_partitions = max(
        math.ceil(num_lines / _LINES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    df = spark.range(0, num_lines, 1, num_partitions).toDF("line")
    sampler = _RandomSampler(seed, num_lines)
    for dimension, columns in SAMPLED_COLUMN_GROUPS.items():
        dimension_df = materialize(sales.select(*columns).distinct())
        if not (cardinality := dimension_df.count()) and num_lines:
            raise ValueError(
                "There are no sales to draw customers, products and places from"
            )
        indexed_df = materialize(
            with_running_totals(dimension_df, columns, {dimension: "1"})
        )
        df = lookup_join(
            df.withColumn(dimension, sampler.below(max(cardinality, 1), dimension) + 1),
            indexed_df,
            [dimension],
        )
    return _inject_faults(_priced(df, sampler), sampler).select(*RAW_COLUMNS, "copies")


def write_export(lines: DataFrame, output: str) -> ExportSummary:
    """Overwrite `output` with the generated lines as CSV, writing each line `copies` times."""
    records_df = lines.selectExpr(
        *RAW_COLUMNS, "explode(sequence(1, copies)) AS copy"
    ).drop("copy")
    published.write_csv(records_df, output)
    total_exprs = (
        f"coalesce({money.total(name)}, 0)" for name in ("revenue", "profit")
    )
    summary = ExportSummary(
        *records_df.selectExpr(
            "count(*)", *total_exprs, "min(order_date)", "max(order_date)"
        ).first()
    )
    log.info(
        "Wrote %d records with revenue %.2f and profit %.2f, dated %s to %s", *summary
    )
    return summary


class _RandomSampler(NamedTuple):
    """Deterministic pseudorandom values for each `line`. Different salts give independent samples."""

    seed: int
    lines: int

    def below(self, upper_bound: int | Column, salt: str, of: str = "line") -> Column:
        return pmod(xxhash64(lit(f"{self.seed}/{salt}"), of), lit(upper_bound))

    def one_of(self, values: Sequence, salt: str) -> Column:
        return lit(list(values))[self.below(len(values), salt)]

    def by_chance(self, weights: Mapping, salt: str) -> Column:
        thresholds = zip(weights, accumulate(weights.values()))
        return coalesce(
            *(
                when(self.below(100, salt) < threshold, value)
                for value, threshold in thresholds
            )
        )

    def strikes(self, fault: str) -> Column:
        """Flag exactly the configured share of lines for `fault`: the first ones under a random linear permutation."""
        randrange = random.Random(f"{self.seed}/{fault}").randrange
        num_lines = max(self.lines, 1)
        while math.gcd(stride := randrange(1, num_lines + 1), num_lines) > 1:
            continue
        fault_count = -(-FAULTS[fault] * self.lines // LINES_PER_FAULTS)
        return expr(
            f"(line * {stride}BD + {randrange(num_lines)}) % {num_lines} < {fault_count}"
        )


def _priced(df: DataFrame, sampler: _RandomSampler) -> DataFrame:
    """Add generated order attributes and amounts.

    Each product has a list price from 5 to 2,000 and sells within 10% of it. Cost is 45% to 80% of the price.
    """
    segment = col("customer_segment")
    segment_limits = (
        when(segment == name, limit) for name, limit in LARGEST_QUANTITIES.items()
    )
    max_quantity = coalesce(*segment_limits, lit(LARGEST_QUANTITY))
    extra_discount = when(
        segment == "Enterprise", sampler.one_of(ENTERPRISE_PERCENTS, "extra")
    ).otherwise(0)
    price_cents = floor(
        (500 + sampler.below(199_501, "list", of="product_id"))
        * (90 + sampler.below(21, "price"))
        / 100
    )
    order_exprs = {
        "transaction_id": format_string("TXN-%07d", col("line") + 1),
        "order_date": date_add(
            lit(FIRST_DAY.isoformat()), sampler.below(DAYS, "day").cast("int")
        ).cast("string"),
        "sales_channel": sampler.by_chance(CHANNEL_WEIGHTS, "channel"),
        "order_status": sampler.by_chance(STATUS_WEIGHTS, "status"),
        "payment_method": sampler.by_chance(PAYMENT_WEIGHTS, "payment"),
        "quantity": (sampler.below(max_quantity, "quantity") + 1).cast("int"),
        "unit_price": price_cents / 100,
        "discount": least(
            sampler.by_chance(DISCOUNT_PERCENT_WEIGHTS, "discount") + extra_discount,
            lit(DEEPEST_PERCENT),
        )
        / 100,
    }
    amount_exprs = {
        "revenue": expr(money.line_amount("quantity", "unit_price", "1 - discount")),
        "cost": floor(
            col("quantity") * col("unit_price") * (45 + sampler.below(36, "cost"))
        )
        / 100,
    }
    profit = expr(money.subtract_amounts("revenue", "cost"))
    return (
        df.withColumns(order_exprs)
        .withColumns(amount_exprs)
        .withColumn("profit", profit)
    )


def _inject_faults(df: DataFrame, sampler: _RandomSampler) -> DataFrame:
    nullable_columns = ("customer_name", "city", "payment_method")
    column_to_null = when(
        sampler.strikes("gap"), sampler.one_of(nullable_columns, "gap")
    )
    case_variant = array(lower("category"), upper("category"), initcap("category"))[
        sampler.below(3, "case")
    ]
    return df.withColumns(
        {
            **{
                name: when(~column_to_null.eqNullSafe(name), col(name))
                for name in nullable_columns
            },
            "discount": when(~sampler.strikes("no_discount"), col("discount")),
            "category": when(sampler.strikes("recased"), case_variant).otherwise(
                col("category")
            ),
            "copies": sampler.strikes("repeated").cast("int") + 1,
        }
    )
