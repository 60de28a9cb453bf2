"""Process the ledger, a second sales source with its own schema and looser validation.

Text is not normalized and duplicates are retained. There are no range checks, because credit notes
have negative quantities. Unlike in the sales export, cost is per unit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, trim

from tallyhouse.functions import money, wide
from tallyhouse.functions.dates import parse_lenient_date, strict_date, year_month
from tallyhouse.functions.numbers import number_text, parse_int
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.grouping import aggregate
from tallyhouse.schemas import LEDGER_SCHEMA, RAW_LEDGER_SCHEMA, enforce_schema
from tallyhouse.sources import published
from tallyhouse.sources.csv_files import read_csv_cells

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("region", "category")

_TEXT_COLUMNS = ("order_id", "region", "category", "product", "customer")
_AMOUNT_COLUMNS = ("unit_price", "unit_cost", "discount")
# Numeric strings up to this length round-trip through a double without losing precision.
_MAX_FAST_PATH_LENGTH = 15


def price_ledger(raw_df: DataFrame) -> DataFrame:
    """Parse ledger entries, drop those missing an order id or a valid date, and add revenue and profit.

    Both are computed exactly before rounding, and are null if any operand is null. Inputs are parsed to 18 decimal
    places. The calculation falls back to doubles only for amounts of at least 1e20 or discounts of at least 1e9.
    """
    numeric_strings = {name: number_text(trim(name)) for name in _AMOUNT_COLUMNS}
    typed_df = enforce_schema(raw_df, RAW_LEDGER_SCHEMA).withColumns(
        {
            **{name: empty_to_null(col(name)) for name in _TEXT_COLUMNS},
            "order_date": parse_lenient_date(col("order_date")),
            "quantity": parse_int(trim("quantity")),
            **{name: text.try_cast("double") for name, text in numeric_strings.items()},
            **{f"{name}_cell": text for name, text in numeric_strings.items()},
        }
    )
    valid_df = typed_df.filter("order_id IS NOT NULL AND order_date IS NOT NULL")
    return (
        valid_df.selectExpr("*", f"{_fast_path_revenue_sql()} AS usual_revenue")
        .selectExpr("*", f"{_high_precision_revenue_sql()} AS fine_revenue")
        .selectExpr("*", f"{_revenue_sql()} AS revenue")
        .selectExpr(*LEDGER_SCHEMA.names[:-1], f"{_profit_sql()} AS profit")
    )


def publish_ledger(raw_df: DataFrame, output: str) -> int:
    """Overwrite `output` with the priced ledger, partitioned by region and category, and return the row count."""
    row_count = published.write_partitioned(
        price_ledger(raw_df), output, PARTITION_COLUMNS
    )
    log.info("Published %d ledger entries to %s", row_count, output)
    return row_count


def publish_ledger_csv(
    spark: SparkSession, source: str, output: str, *, multiline: bool = False
) -> int:
    """Run the ledger batch job: read CSV with a header and write partitioned Parquet."""
    published.check_no_path_overlap(spark, source, output)
    return publish_ledger(read_csv_cells(spark, source, multiline=multiline), output)


def read_published_ledger(
    spark: SparkSession, path: str, **partition_filters: str
) -> DataFrame:
    """Read the published ledger. Pass `region=` or `category=` to read only the partitions that match exactly."""
    return published.read_partitioned(
        spark, path, LEDGER_SCHEMA, PARTITION_COLUMNS, **partition_filters
    )


def summarize_ledger_by_month(ledger_df: DataFrame) -> DataFrame:
    """Aggregate entry counts and amounts by month and category. A total is null if all of its inputs are null."""
    return aggregate(
        ledger_df.withColumn("year_month", year_month(col("order_date"))),
        ["year_month", "category"],
        entries="count(*)",
        unpriced_entries="count_if(revenue IS NULL)",
        revenue=money.total("revenue"),
        profit=money.total("profit"),
        units_sold="sum(quantity)",
    )


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Count the values that parse as each type per string column, and infer the narrowest type that fits them all.

    The counts reveal when only a few malformed values prevent a column from getting a narrower type.
    """
    parsers = {
        "filled": empty_to_null,
        "int": parse_int,
        "double": number_text,
        "date": strict_date,
    }
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            *(
                count(parse(col(f"`{name}`"))).alias(f"{type_name}_cells")
                for type_name, parse in parsers.items()
            ),
        )
        for name in raw_df.columns
    ]
    return (
        raw_df.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .selectExpr(
            "column_name",
            """CASE filled_cells WHEN 0 THEN 'string' WHEN int_cells THEN 'int' WHEN double_cells THEN 'double'
                WHEN date_cells THEN 'date' ELSE 'string' END AS inferred_type""",
            *(f"{type_name}_cells" for type_name in parsers),
        )
    )


def _fast_path_revenue_sql() -> str:
    """Return SQL for revenue using the fast `money` arithmetic, or NULL if the inputs exceed its limits."""
    amount_sql = money.line_amount(
        "abs(bigint(quantity))",
        _fast_path_amount_sql("unit_price"),
        f"1 - {_fast_path_amount_sql('discount')}",
    )
    return (
        f"if(abs(unit_price * quantity) < 1e13, signum(quantity) * {amount_sql}, NULL)"
    )


def _high_precision_revenue_sql() -> str:
    """Return SQL for revenue that the fast path cannot compute, rounded to cents and expressed in `wide` units."""
    net_quantity_sql = "(try_cast(1 - try_cast(discount_cell AS decimal(36, 18)) AS decimal(27, 18)) * quantity)"
    return f"if(usual_revenue IS NULL, {wide.round_to_cents(wide.multiply(wide.parse('unit_price_cell'), net_quantity_sql))}, NULL)"


def _revenue_sql() -> str:
    double_fallback_sql = "round(unit_price * quantity * (1 - discount), 2)"
    return f"coalesce(usual_revenue, {wide.to_amount('fine_revenue')}, {double_fallback_sql}) + 0D"


def _profit_sql() -> str:
    revenue_sql = f"100 * {money.to_cents('usual_revenue')}"
    cost_sql = f"rint(1e4 * {_fast_path_amount_sql('unit_cost')}) * quantity"
    rounded_profit_sql = f"signum({revenue_sql} - {cost_sql}) * (bigint(abs({revenue_sql} - {cost_sql}) + 50) DIV 100) / 100D"
    fast_path_sql = (
        f"if(abs({revenue_sql}) + abs({cost_sql}) < 1e15, {rounded_profit_sql}, NULL)"
    )
    wide_revenue_sql = (
        f"coalesce(fine_revenue, {wide.to_units(wide.parse('usual_revenue'))})"
    )
    wide_profit_sql = f"try_subtract({wide_revenue_sql}, try_multiply({wide.to_units(wide.parse('unit_cost_cell'))}, quantity))"
    return f"coalesce({fast_path_sql}, {wide.to_amount(wide.round_to_cents(wide_profit_sql))}, round(revenue - unit_cost * quantity, 2)) + 0D"


def _fast_path_amount_sql(column: str) -> str:
    """Return SQL that yields the amount if it has at most four decimal places and lies in [0, 1e11), otherwise NULL."""
    is_exact_sql = f"length({column}_cell) <= {_MAX_FAST_PATH_LENGTH} AND rint({column} * 1e4) / 1e4 = {column}"
    return f"if({is_exact_sql} AND {column} >= 0 AND {column} < 1e11, {column}, NULL)"
