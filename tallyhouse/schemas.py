"""Schemas for the input tables and the cleaned sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INTEGER = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


RAW_SALES_SCHEMA = make_schema(
    transaction_id=STRING,
    order_date=STRING,
    customer_id=STRING,
    customer_name=STRING,
    customer_segment=STRING,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    sub_category=STRING,
    region=STRING,
    state=STRING,
    city=STRING,
    sales_channel=STRING,
    quantity=INTEGER,
    unit_price=DOUBLE,
    discount=DOUBLE,
    revenue=DOUBLE,
    cost=DOUBLE,
    profit=DOUBLE,
    payment_method=STRING,
    order_status=STRING,
)
RAW_COLUMNS = tuple(RAW_SALES_SCHEMA.names)

CLEANED_SALES_SCHEMA = make_schema(
    **{field.name: field.dataType for field in RAW_SALES_SCHEMA}
    | {"order_date": DateType()},
    revenue_is_valid=BOOLEAN,
    cost_is_valid=BOOLEAN,
    discount_amount=DOUBLE,
    profit_margin=DOUBLE,
    year=INTEGER,
    month=INTEGER,
    year_month=STRING,
    reported_revenue=DOUBLE,
    id_may_repeat=BOOLEAN,
)
# Client-facing columns of the cleaned sales. The two excluded columns are used for audits and order counts.
SALES_COLUMNS = tuple(CLEANED_SALES_SCHEMA.names[:-2])

ENVELOPE_SCHEMA = make_schema(
    message_id=LongType(), changed_at=TimestampType(), received_at=TimestampType()
)
FEED_SCHEMA = StructType([*ENVELOPE_SCHEMA, *RAW_SALES_SCHEMA])

LEDGER_SCHEMA = make_schema(
    order_id=STRING,
    order_date=DateType(),
    region=STRING,
    category=STRING,
    product=STRING,
    customer=STRING,
    quantity=INTEGER,
    unit_price=DOUBLE,
    unit_cost=DOUBLE,
    discount=DOUBLE,
    revenue=DOUBLE,
    profit=DOUBLE,
)
# The raw ledger has only string columns and omits the derived revenue and profit.
RAW_LEDGER_SCHEMA = make_schema(**dict.fromkeys(LEDGER_SCHEMA.names[:-2], STRING))

# The columns that dashboard users can filter by.
DIMENSIONS = ("region", "category", "customer_segment", "sales_channel")
# Maps each dimension to the name of its value list in saved views and dashboard documents.
DIMENSION_LISTS = dict(
    zip(DIMENSIONS, ("regions", "categories", "customer_segments", "sales_channels"))
)


class SchemaMismatchError(ValueError):
    """Raised when an input column is missing or has the wrong data type."""


def enforce_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Select the expected columns in schema order, or raise `SchemaMismatchError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df if df.columns == expected.names else df.select(*expected.names)
