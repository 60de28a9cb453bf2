"""Validation rules for sales lines."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, when

from tallyhouse.functions.money import to_cents, to_ten_thousandths

DUPLICATE = "duplicate"
REQUIRED_TEXT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "category",
    "region",
)

# Default values for a missing customer name, city or payment method.
UNKNOWN_CUSTOMER = "Unknown Customer"
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class ValidationRules:
    """Allowed values and thresholds defined by the business."""

    segments: tuple[str, ...] = (
        "Consumer",
        "Corporate",
        "Small Business",
        "Enterprise",
    )
    channels: tuple[str, ...] = ("Online", "Retail Store", "Marketplace", "Distributor")
    statuses: tuple[str, ...] = ("Completed", "Returned", "Cancelled")
    max_discount: Decimal = Decimal("0.75")
    max_cost_ratio: Decimal = Decimal("1.25")

    def failures(self) -> dict[str, Column]:
        """Return each rule's violation predicate for normalized lines, in priority order. Null counts as a violation."""
        has_required_text_sql = " AND ".join(
            f"trim({name}) <> ''" for name in REQUIRED_TEXT_COLUMNS
        )
        checks = {
            "required": expr(f"order_date IS NOT NULL AND {has_required_text_sql}"),
            "quantity": expr("quantity > 0"),
            "unit_price": expr("unit_price > 0"),
            "discount": expr(f"discount >= 0 AND discount <= {self.max_discount:f}"),
            "cost": expr("cost >= 0"),
            "segment": col("customer_segment").isin(*self.segments),
            "channel": col("sales_channel").isin(*self.channels),
            "status": col("order_status").isin(*self.statuses),
            "cost_ratio": expr(
                f"{to_ten_thousandths('cost')} <= {100 * self.max_cost_ratio:f} * {to_cents('revenue')}"
            ),
        }
        return {rule: ~is_valid.eqNullSafe(True) for rule, is_valid in checks.items()}

    def reason(self) -> Column:
        """Return the name of the first rule that a normalized line violates, or null if the line is valid."""
        return coalesce(
            *(when(is_violated, rule) for rule, is_violated in self.failures().items())
        )


STANDARD_RULES = ValidationRules()
