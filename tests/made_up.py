"""Test data builders. All names, amounts and data quality defects are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DateType, LongType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.curation.cleaning import curate
from tallyhouse.schemas import (
    DIMENSIONS,
    FEED_SCHEMA,
    RAW_LEDGER_SCHEMA,
    RAW_COLUMNS,
    RAW_SALES_SCHEMA,
    STRING,
    INTEGER,
    make_schema,
)
from tallyhouse.sources.scratch import materialize

NAN, INFINITY = float("nan"), float("inf")
FEED_START = datetime(2026, 1, 1, tzinfo=UTC)

_DATE_RANGE_FIELDS = {"start_date": DateType(), "end_date": DateType()}
_LIST_FILTER_COLUMNS = ("regions", "categories", "customer_segments", "sales_channels")
REQUESTS_SCHEMA = make_schema(
    request_id=LongType(), **_DATE_RANGE_FIELDS, **dict.fromkeys(DIMENSIONS, STRING)
)
SAVED_VIEWS_SCHEMA = make_schema(
    view_id=LongType(),
    **_DATE_RANGE_FIELDS,
    **dict.fromkeys(_LIST_FILTER_COLUMNS, ArrayType(STRING)),
    sort_by=STRING,
    row_limit=INTEGER,
)
_TABLE_SCHEMAS = {
    "raw_transactions": RAW_SALES_SCHEMA,
    "transaction_feed": FEED_SCHEMA,
    "ledger_entries": RAW_LEDGER_SCHEMA,
    "filter_requests": REQUESTS_SCHEMA,
    "saved_views": SAVED_VIEWS_SCHEMA,
}


def make_sales_line(transaction_id: str | None, **overrides) -> dict:
    """Build a valid raw sales line with revenue 180 and profit 80, then apply `overrides`."""
    return {
        "transaction_id": transaction_id,
        "order_date": "2025-03-10",
        "customer_id": "C-1",
        "customer_name": "Ada Quill",
        "customer_segment": "Consumer",
        "product_id": "P-1",
        "product_name": "Lamp",
        "category": "Furniture",
        "sub_category": "Lighting",
        "region": "South",
        "state": "Lowmark",
        "city": "Eastwick",
        "sales_channel": "Online",
        "quantity": 2,
        "unit_price": 100.0,
        "discount": 0.1,
        "revenue": 180.0,
        "cost": 100.0,
        "profit": 80.0,
        "payment_method": "Card",
        "order_status": "Completed",
    } | overrides


def make_message(
    message_id: int,
    transaction_id: str | None,
    hours: float = 0,
    delay: float = 1,
    **overrides,
) -> dict:
    """Build a feed message with an event time `hours` after `FEED_START`, received `delay` seconds later."""
    changed_at = FEED_START + timedelta(hours=hours)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(seconds=delay),
    }
    return {
        "message_id": message_id,
        **timestamps,
        **make_sales_line(transaction_id, **overrides),
    }


def make_ledger_entry(order_id: str | None, **overrides) -> dict:
    """Build a raw ledger entry with revenue 27 and profit 15, then apply `overrides`."""
    dimensions = {
        "region": "South",
        "category": "Toys",
        "product": "Kite",
        "customer": "Bo Reed",
    }
    amounts = {"quantity": "3", "unit_price": "10", "unit_cost": "4", "discount": "0.1"}
    return {
        "order_id": order_id,
        "order_date": "2025-03-10",
        **dimensions,
        **amounts,
    } | overrides


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType = RAW_SALES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, rows: list[tuple], *columns: str) -> DataFrame:
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def create_clean_sales_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a cleaned sales DataFrame from raw sales lines."""
    return materialize(curate(create_df(spark, list(rows)), single_scan=True))


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_csv(path: Path, rows: list[dict], columns=RAW_COLUMNS) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in _TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with ties, duplicates, missing data, hot keys and deliberately corrupted values."""
    rng = random.Random(seed)

    def pick(common_values: list, *edge_cases):
        return rng.choice(
            edge_cases if edge_cases and rng.random() < 0.04 else common_values
        )

    def random_date() -> date:
        return date(2023, 11, 1) + timedelta(days=13 * rng.randrange(61))

    def random_sales_line(num_ids: int) -> dict:
        txn_id = f"T-{rng.randrange(num_ids)}"
        return make_sales_line(
            pick(
                [txn_id, txn_id, txn_id, f"{txn_id} ", f"  {txn_id}", "T-hot"],
                None,
                "",
                "  ",
                txn_id.lower(),
            ),
            order_date=pick(
                [str(random_date())],
                None,
                "2025-02-30",
                "2025-1-5",
                "2025-01-05 ",
                "soon",
                "0000-01-01",
            ),
            customer_id=pick(
                [f"C-{rng.randrange(12)}", "C-hot"], "C-00000000", " C-1", "c-1", None
            ),
            customer_name=pick(
                ["Ada Quill", "ada quill", "Émile Öst", "李 明"],
                None,
                " ",
                'Say "hi", ' * 300,
            ),
            customer_segment=pick(
                ["Consumer", "corporate", " SMALL BUSINESS"],
                "Government",
                "small-business",
                None,
            ),
            product_id=pick([f"P-{rng.randrange(9)}", "P-hot"], None, "P-rare"),
            product_name=pick(["Lamp", "Lamp", "Zither"], None, "lamp", "Tab\tName"),
            category=pick(
                ["Furniture", "CLOTHING", " electronics "],
                None,
                "a/b: 5%=c",
                "007",
                "long " * 80,
                "éclairs",
            ),
            sub_category=pick(["Lighting", "lighting", None]),
            region=pick(
                ["South", " south", "WEST"], "West\t", "far  north", "", "2024-01-01"
            ),
            state=pick(["Lowmark", "high mark", None]),
            city=pick(["Eastwick", "élan-on-sea", None, "Eastwick\N{NO-BREAK SPACE}"]),
            sales_channel=pick(["Online", "online", "retail store"], "Phone", None),
            quantity=pick([1, 2, 3], 0, -1, None, 2**31 - 1),
            unit_price=pick(
                [100.0, 100.0, 99.995, 101.00005],
                0.001,
                0.00004,
                9000.0,
                NAN,
                INFINITY,
                None,
                -5.0,
                2e12,
            ),
            discount=pick(
                [0.0, 0.05, 0.1 + 0.05, 0.125, None],
                0.1501,
                0.75,
                0.75004,
                0.7501,
                -0.00004,
                NAN,
                1e300,
            ),
            revenue=pick([100.0, 100.02, 100.03, 190.005, None], NAN, -INFINITY, 2e12),
            cost=pick([0.0, 50.005, 100.0, 125.0], 125.0001, -1.0, NAN, None, 1e13),
            profit=pick([1.0], NAN, None, 0.0),
            payment_method=pick(["Card", "upi", " Upi ", None, "upi lite"]),
            order_status=pick(
                ["Completed", "completed", "RETURNED", "Cancelled"], "Pending", None
            ),
        )

    def random_filter_value(*values: str):
        return (
            rng.choice([None, None, None, "", *values])
            if rng.random() < 0.95
            else rng.choice([" ", "Nowhere"])
        )

    def random_filters() -> list:
        return [
            random_filter_value("south", " SOUTH\t", "West", "Far  North"),
            random_filter_value("furniture", "Clothing\n", "ÉCLAIRS"),
            random_filter_value("Corporate", "small business"),
            random_filter_value("ONLINE"),
        ]

    def random_date_range() -> dict:
        return {
            name: pick(
                [None, random_date(), random_date() + timedelta(days=1)],
                date.min,
                date.max,
            )
            for name in _DATE_RANGE_FIELDS
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    feed = [
        make_message(
            i,
            None,
            hours=180 * rng.randrange(7) + pick([0, 0.75]),
            delay=pick([0.5, 86400, 86400.001], -3),
        )
        | random_sales_line(num_ids=150)
        for i in range(400)
    ]
    ledger = [
        make_ledger_entry(
            pick([f"L-{i}"], None, "", " "),
            order_date=pick(
                [
                    str(random_date()),
                    " 2024-3-7 ",
                    "2024-03-07T10:00",
                    "2024",
                    "2024-5",
                ],
                "7/3/2024",
                "2024-2-30",
            ),
            region=pick(["South", "south", " South"], None, "", " "),
            category=pick(
                ["Furniture", "Sale: 50%/x", "__HIVE_DEFAULT_PARTITION__"],
                None,
                "",
                "long " * 80,
            ),
            product=pick(["Kite", 'Kite, "red"'], "two\nlines", "back\\slash", None),
            quantity=pick(["3", "-2", " +7 "], "3.0", "2147483648", None),
            unit_price=pick(["10.05", ".5", "1e2", "7."], "5d", "NaN", "1,000", ""),
            unit_cost=pick(["4", "4.005"], "n/a"),
            discount=pick(["0", "0.125", "1.5"], None),
        )
        for i in range(200)
    ]
    saved_views = [
        {
            "view_id": i,
            **random_date_range(),
            **dict(
                zip(
                    _LIST_FILTER_COLUMNS,
                    map(
                        list, zip(*(random_filters() for _ in range(rng.randrange(4))))
                    ),
                )
            ),
            "sort_by": rng.choice(["revenue", "profit", "units_sold", "Profit", None]),
            "row_limit": rng.choice([None, 0, 1, 3, 50, 51]),
        }
        for i in range(40)
    ]
    return {
        "raw_transactions": add_duplicates(
            [random_sales_line(num_ids=1500) for _ in range(1800)]
        ),
        "transaction_feed": add_duplicates(feed),
        "ledger_entries": add_duplicates(ledger),
        "filter_requests": [
            {
                "request_id": n,
                **random_date_range(),
                **dict(zip(DIMENSIONS, random_filters())),
            }
            for n in range(300)
        ],
        "saved_views": [
            *saved_views,
            {"view_id": 99, **dict.fromkeys(_LIST_FILTER_COLUMNS, [])},
        ],
    }
