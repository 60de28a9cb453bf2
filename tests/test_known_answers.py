"""Test jobs against hand-computed results for small boundary cases. All input is synthetic."""

import math
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from tallyhouse.catalog import JOBS
from tests.made_up import (
    FEED_START,
    INFINITY,
    NAN,
    make_ledger_entry,
    make_sales_line,
    make_message,
    write_tables,
)
from tests.support import assert_same_rows, run_concurrently


class KnownAnswerCase(NamedTuple):
    """Input tables and expected output rows for a job.

    The output is filtered by `where` and projected to the `shown` columns before comparison.
    Row order is checked only if `ordered` is true.
    """

    tables: dict[str, list[dict]]
    expected: list[tuple]
    shown: str = "*"
    where: str = "true"
    ordered: bool = False


def amount_fields(revenue: float, cost: float = 0, **overrides) -> dict:
    """Return field overrides that give a sales line the specified revenue and cost."""
    return {
        "quantity": 1,
        "unit_price": float(revenue),
        "discount": 0.0,
        "cost": float(cost),
    } | overrides


def make_sales_tables(
    *row_overrides: dict, **extra_tables: list[dict]
) -> dict[str, list[dict]]:
    """Build input tables with one sales line per dict of overrides. Transaction IDs default to 00, 01, etc."""
    return {
        "raw_transactions": [
            make_sales_line(f"{index:02}") | overrides
            for index, overrides in enumerate(row_overrides)
        ],
        **extra_tables,
    }


def sale_on(order_date: str, revenue: float, **overrides) -> dict:
    return amount_fields(revenue, order_date=order_date, **overrides)


def hours_after_feed_start(hours: float):
    return FEED_START + timedelta(hours=hours)


MARKET_SALES = (
    sale_on("2025-01-01", 100, cost=60.0, product_id="P-1"),
    sale_on("2025-01-31", 50, cost=5.0, product_id="P-2", order_status="Returned"),
    sale_on(
        "2025-02-01", 10, quantity=3, product_id="P-3", region="West", customer_id="C-2"
    ),
)
SAVED_VIEW_ROWS = [
    {"view_id": 1, "regions": [" SOUTH", "west"], "sort_by": "profit", "row_limit": 1},
    {
        "view_id": 2,
        "regions": ["", "west"],
        "start_date": date(2025, 1, 31),
        "sort_by": "units_sold",
    },
    {"view_id": 3, "end_date": date(2025, 1, 1), "row_limit": 51},
    {"view_id": 4, "categories": [" "]},
]
PAGE_TABLES = make_sales_tables(
    sale_on("2024-03-31", 7, category="Clothing"),
    sale_on(
        "2024-04-01",
        0.01,
        category="Clothing",
        customer_segment="Corporate",
        order_status="Returned",
    ),
    sale_on(
        "2024-12-31",
        0.02,
        category="Clothing",
        customer_segment="Corporate",
        region="West",
        product_id="P-2",
    ),
    sale_on("2025-01-01", 9, category="Clothing", sales_channel="Marketplace"),
)

CASES = {
    "revenue_audit": KnownAnswerCase(
        make_sales_tables(
            *(
                {"revenue": revenue}
                for revenue in (180.02, 179.98, 180.0201, 179.97, None, INFINITY)
            )
        ),
        [
            ("02", 180.0201, 0.0201, False),
            ("03", 179.97, -0.03, False),
            ("04", None, None, None),
            ("05", None, None, False),
        ],
        "transaction_id, reported_revenue, difference, revenue_is_valid",
    ),
    "duplicate_audit": KnownAnswerCase(
        {
            "raw_transactions": [
                *[make_sales_line("copy", profit=NAN)] * 3,
                *(
                    make_sales_line("twin"),
                    make_sales_line("twin "),
                    make_sales_line("TWIN"),
                ),
                *(
                    make_sales_line("clash"),
                    make_sales_line("clash", city=None, quantity=0),
                    make_sales_line(" "),
                    make_sales_line(" "),
                ),
            ]
        },
        [
            ("copy", 3, 1, "", 1),
            ("twin", 2, 2, "transaction_id", 2),
            ("clash", 2, 2, "city,quantity", 0),
        ],
    ),
    "spelling_repairs": KnownAnswerCase(
        make_sales_tables(
            {"payment_method": "upi", "city": None},
            {"payment_method": "upi", "state": " "},
            {"region": "far-north\t"},
        ),
        [
            ("payment_method", "upi", "UPI", 2),
            ("city", None, "Unknown", 1),
            ("state", " ", None, 1),
            ("region", "far-north\t", "Far-north\t", 1),
        ],
    ),
    "raw_column_profile": KnownAnswerCase(
        make_sales_tables(
            *(
                {"city": city, "profit": profit}
                for city, profit in zip(
                    [None, " ", "é", "é", "é "], [NAN, 0.0, -0.0, 0.0, -2.5]
                )
            )
        ),
        [("city", 1, 1, 2, 2, 1.0, 2.0), ("profit", 0, 1, 2, 3, -2.5, 0.0)],
        where="column_name IN ('city', 'profit')",
    ),
    "customer_name_splits": KnownAnswerCase(
        make_sales_tables(
            sale_on("2025-01-01", 10, customer_name="Bo"),
            sale_on("2025-01-02", 15, customer_name="Bo"),
            sale_on("2025-01-02", 20, customer_name="Al"),
            sale_on("2025-01-03", 1, customer_name=None),
            amount_fields(5, customer_id="C-2"),
        ),
        [("C-1", 3, 46.0, 25.0, "Al")],
    ),
    "validate_sales": KnownAnswerCase(
        {
            "raw_transactions": [
                make_sales_line("a", region=" south"),
                make_sales_line("a"),
                make_sales_line("b", quantity=0),
                make_sales_line("b"),
                make_sales_line(None),
            ]
        },
        [
            ("a", "South", None),
            ("a", "South", "duplicate"),
            ("b", "South", "quantity"),
            ("b", "South", "duplicate"),
            (None, "South", "required"),
        ],
        "transaction_id, region, reason",
    ),
    "discount_bands": KnownAnswerCase(
        make_sales_tables(
            *(
                amount_fields(100, discount=discount)
                for discount in (
                    None,
                    0.0001,
                    0.05,
                    0.0501,
                    0.1,
                    0.1001,
                    0.1 + 0.05,
                    0.1501,
                )
            )
        ),
        [
            ("11-15%", 2, 0.12505, 25.01),
            ("16%+", 1, 0.1501, 15.01),
            ("6-10%", 2, 0.07505, 15.01),
            ("1-5%", 2, 0.02505, 5.01),
            ("No discount", 1, 0.0, 0.0),
        ],
        "discount_band, transactions, average_discount, discount_amount",
        ordered=True,
    ),
    "margin_analysis": KnownAnswerCase(
        make_sales_tables(
            amount_fields(100, 100.01),
            amount_fields(0.001),
            amount_fields(100, 99.99, category="Toys"),
            amount_fields(100, 100, category="Toys"),
        ),
        [("Toys", 0.01, 0.0, 0.01, 0.01), ("Furniture", -0.01, -0.01, 0.0, -0.01)],
        ordered=True,
    ),
    "product_summary": KnownAnswerCase(
        make_sales_tables(
            amount_fields(0.3, category="Beds"),
            amount_fields(0.1, category="Toys", product_name="Kite"),
            amount_fields(0.2, 0.25, category="Toys"),
        ),
        [(0.6, 0.35, 3, 1, "Beds")],
    ),
    "customer_summary": KnownAnswerCase(
        make_sales_tables(
            amount_fields(10),
            amount_fields(20),
            amount_fields(30, customer_id="C-2"),
            amount_fields(40, customer_id="C-2", transaction_id="02 "),
        ),
        [(2, 50.0, 42.5, 50.0)],
    ),
    "order_status_distribution": KnownAnswerCase(
        make_sales_tables(
            *[amount_fields(1)] * 30,
            amount_fields(2, order_status="Returned"),
            amount_fields(3, 1, order_status="Cancelled"),
        ),
        [
            ("Completed", 30, 30.0, 30.0, 93.75),
            ("Cancelled", 1, 3.0, 2.0, 3.13),
            ("Returned", 1, 2.0, 2.0, 3.13),
        ],
        ordered=True,
    ),
    "recent_transactions": KnownAnswerCase(
        make_sales_tables(
            sale_on("2025-01-01", 99),
            *[sale_on("2025-01-02", 5)] * 11,
            sale_on("2025-01-02", 6),
            sale_on("2025-01-03", 1),
        ),
        [(f"{index:02}",) for index in (13, 12, *range(1, 11))],
        "transaction_id",
        ordered=True,
    ),
    "overview_page": KnownAnswerCase(
        PAGE_TABLES,
        [
            ("average_order_value", None, 0.02),
            ("return_rate", None, 50.0),
            ("first_month", "2024-04", None),
            ("last_month", "2024-12", None),
        ],
        "field, text_value, number_value",
        "section = 'reporting_period' OR section = 'overview_kpis' AND field IN ('average_order_value', 'return_rate')",
    ),
    "products_page": KnownAnswerCase(
        PAGE_TABLES,
        [("top_revenue", "P-2"), ("top_profit", "P-2"), ("product_table", "P-1")],
        "section, text_value",
        "position = 1 AND field = 'product_id'",
    ),
    "regions_page": KnownAnswerCase(
        PAGE_TABLES,
        [
            ("overview_kpis", 1, 2.34),
            ("region_performance", 1, 3.51),
            ("region_performance", 2, 0.02),
        ],
        "section, position, number_value",
        "field = 'average_order_value'",
    ),
    "multi_value_filter": KnownAnswerCase(
        make_sales_tables(*MARKET_SALES, saved_views=SAVED_VIEW_ROWS),
        [
            (1, 3, 180.0, 115.0, 5),
            (2, 1, 30.0, 30.0, 3),
            (3, 1, 100.0, 40.0, 1),
            (4, 0, 0.0, 0.0, 0),
        ],
    ),
    "saved_view_kpis": KnownAnswerCase(
        make_sales_tables(*MARKET_SALES, saved_views=SAVED_VIEW_ROWS),
        [
            (1, 2, 170 / 3, 75.0),
            (2, 2, 93.75, 40.0),
            (3, 1, 40.0, 100.0),
            (4, 0, 0.0, 0.0),
        ],
        "view_id, orders, profit_margin, average_order_value",
    ),
    "saved_view_top_products": KnownAnswerCase(
        make_sales_tables(*MARKET_SALES, saved_views=SAVED_VIEW_ROWS),
        [(1, 1, "P-2"), (2, 1, "P-3"), (2, 2, "P-2")],
        "view_id, rank, product_id",
    ),
    "request_log_kpis": KnownAnswerCase(
        make_sales_tables(
            *MARKET_SALES,
            filter_requests=[
                {
                    "request_id": 1,
                    "start_date": date(2025, 1, 31),
                    "end_date": date(2025, 2, 1),
                    "category": "",
                },
                {"request_id": 2, "end_date": date(2025, 1, 30), "region": " south\t"},
                {
                    "request_id": 3,
                    "start_date": date(2025, 2, 1),
                    "end_date": date(2025, 1, 1),
                },
                {"request_id": 4, "sales_channel": " "},
            ],
        ),
        [
            (1, 2, 80.0, 93.75, 50.0),
            (2, 1, 100.0, 40.0, 0.0),
            (3, 0, 0.0, 0.0, 0.0),
            (4, 0, 0.0, 0.0, 0.0),
        ],
        "request_id, transactions, revenue, profit_margin, return_rate",
    ),
    "sales_cube": KnownAnswerCase(
        make_sales_tables(
            *MARKET_SALES, sale_on("2025-02-02", 20, transaction_id="00 ")
        ),
        [
            (None, 200.0, 3, 2, 25.0),
            ("2025-01", 150.0, 2, 1, 50.0),
            ("2025-02", 50.0, 2, 2, 0.0),
        ],
        "year_month, revenue, orders, customers, return_rate",
        "coalesce(region, category, customer_segment, sales_channel) IS NULL",
    ),
    "geography_rollup": KnownAnswerCase(
        make_sales_tables(
            amount_fields(30),
            amount_fields(10, state=None, city=None),
            amount_fields(0.001, region="West"),
        ),
        [
            ("total", None, None, None, None),
            ("region", "South", None, None, 100.0),
            ("region", "West", None, None, 0.0),
            ("state", "South", "Lowmark", None, 75.0),
            ("state", "South", None, None, 25.0),
            ("state", "West", "Lowmark", None, None),
            ("city", "South", "Lowmark", "Eastwick", 100.0),
            ("city", "South", None, "Unknown", 100.0),
            ("city", "West", "Lowmark", "Eastwick", None),
        ],
        "level, region, state, city, share_of_parent",
    ),
    "contribution_shares": KnownAnswerCase(
        make_sales_tables(
            *MARKET_SALES,
            amount_fields(20, customer_segment="Corporate"),
            amount_fields(100, customer_id="C-3"),
        ),
        [
            ("South", 270.0, 90.0),
            ("West", 30.0, 10.0),
            ("Consumer", 3.0, 75.0),
            ("Corporate", 1.0, 25.0),
        ],
        "name, amount, share",
        "chart IN ('region_revenue', 'segment_customers')",
    ),
    "combine_sales_and_ledger": KnownAnswerCase(
        make_sales_tables(
            {},
            ledger_entries=[
                make_ledger_entry("a", category=" furniture"),
                make_ledger_entry("a", category="FURNITURE", discount=""),
                make_ledger_entry("b", region=" "),
            ],
        ),
        [
            ("2025-03", "South", "Furniture", 1, 2, 180.0, 27.0, 207.0, 95.0),
            ("2025-03", None, "Toys", 0, 1, 0.0, 27.0, 27.0, 15.0),
        ],
    ),
    "monthly_growth": KnownAnswerCase(
        make_sales_tables(
            sale_on("2024-03-31", 50),
            sale_on("2024-12-01", 100),
            sale_on("2025-01-01", 125),
            sale_on("2025-03-01", 40),
        ),
        [
            ("2024-03", None, None, 50.0),
            ("2024-12", None, None, 150.0),
            ("2025-01", 25.0, None, 125.0),
            ("2025-03", None, -20.0, 165.0),
        ],
        "year_month, month_growth, year_growth, year_to_date",
    ),
    "rolling_daily_kpis": KnownAnswerCase(
        make_sales_tables(
            sale_on("2025-01-01", 1, customer_id="C-0"),
            sale_on("2025-01-07", 2),
            sale_on("2025-01-08", 4),
            sale_on("2025-01-28", 8),
            sale_on("2025-01-29", 16),
        ),
        [
            (1.0, 1.0, 1.0, 1),
            (2.0, 3.0, 3.0, 2),
            (4.0, 6.0, 7.0, 2),
            (8.0, 8.0, 15.0, 2),
            (16.0, 24.0, 30.0, 1),
        ],
        "revenue, revenue_7d, revenue_28d, customers_28d",
    ),
    "product_abc_classes": KnownAnswerCase(
        make_sales_tables(
            *(
                amount_fields(revenue, product_id=product_id)
                for product_id, revenue in zip("abcdefg", (60, 19, 1, 15, 3, 1, 1))
            )
        ),
        [
            ("a", 1, "A"),
            ("b", 2, "A"),
            ("d", 3, "A"),
            ("e", 4, "B"),
            ("c", 5, "C"),
            ("f", 6, "C"),
            ("g", 7, "C"),
        ],
        "product_id, rank, abc_class",
    ),
    "product_abc_classes at the limits": KnownAnswerCase(
        make_sales_tables(
            *(
                amount_fields(revenue, product_id=product_id)
                for product_id, revenue in zip("abc", (0.8, 0.15, 0.05))
            )
        ),
        [("a", 80.0, "A"), ("b", 95.0, "B"), ("c", 100.0, "C")],
        "product_id, cumulative_share, abc_class",
    ),
    "customer_rfm_scores": KnownAnswerCase(
        make_sales_tables(
            *(
                sale_on(f"2025-01-0{day}", revenue, customer_id=customer_id)
                for customer_id, day, revenue in zip(
                    "abcdee", "123394", (5, 5, 7, 9, 1, 1)
                )
            )
        ),
        [
            ("a", 8, 1, 1, 2),
            ("b", 7, 2, 1, 2),
            ("c", 6, 3, 1, 4),
            ("d", 6, 3, 1, 5),
            ("e", 0, 5, 5, 1),
        ],
        "customer_id, recency_days, recency_score, frequency_score, monetary_score",
    ),
    "cohort_retention": KnownAnswerCase(
        make_sales_tables(
            sale_on("2025-02-01", 5),
            sale_on("2024-12-31", 1),
            sale_on("2024-12-01", 2, customer_id="C-2"),
            sale_on("2025-02-28", 4, customer_id="C-3"),
        ),
        [
            ("2024-12", 0, 2, 2, 100.0, 3.0),
            ("2024-12", 2, 2, 1, 50.0, 5.0),
            ("2025-02", 0, 1, 1, 100.0, 4.0),
        ],
    ),
    "repurchase_intervals": KnownAnswerCase(
        make_sales_tables(
            *(sale_on(f"2025-01-{day:02}", 1) for day in (1, 2, 2, 4, 9, 21)),
            *[amount_fields(1, customer_id="C-2")] * 2,
        ),
        [("C-1", 5, date(2025, 1, 21), 5.0, 3.5, 12)],
    ),
    "discount_response": KnownAnswerCase(
        make_sales_tables(
            *(
                amount_fields(9, quantity=quantity, discount=discount)
                for quantity, discount in ((2, 0.0), (4, 0.1), (8, 0.2))
            ),
            *(
                amount_fields(9, quantity=3, discount=discount, category="Toys")
                for discount in (0.0, 0.1)
            ),
            amount_fields(9, category="Beds"),
        ),
        [
            ("Furniture", 10 * math.log(2), math.log(2), 1.0),
            ("Toys", 0.0, math.log(3), None),
            ("Beds", None, None, None),
        ],
        "category, slope, intercept, r_squared",
    ),
    "revenue_restatements": KnownAnswerCase(
        make_sales_tables(
            amount_fields(10),
            amount_fields(20),
            transaction_feed=[
                make_message(1, "00", 31 * 24, **amount_fields(11)),
                make_message(2, "01", 31 * 24 + 0.001, **sale_on("2025-04-01", 25)),
            ],
        ),
        [("2025-03", 2, 1, 31.0, 11.0, -20.0), ("2025-04", 0, 1, 0.0, 25.0, 25.0)],
    ),
    "stream_customer_totals": KnownAnswerCase(
        {
            "transaction_feed": [
                make_message(
                    1, "moved", 1, **sale_on("2025-06-01", 9, customer_id="C-2")
                ),
                make_message(2, "moved", 1, **sale_on("2025-02-01", 7)),
                make_message(3, "moved", 2, quantity=0),
                *[make_message(4, "kept", **sale_on("2025-01-01", 5, cost=1.0))] * 2,
            ]
        },
        [("C-1", 2, 12.0, 11.0, date(2025, 2, 1), True)],
    ),
    "stream_return_matching": KnownAnswerCase(
        {
            "transaction_feed": [
                *(
                    make_message(index, transaction_id, 720, order_status="Returned")
                    for index, transaction_id in enumerate(["limit", "late", "after"])
                ),
                *(
                    make_message(4, "limit", 0),
                    make_message(5, "limit", 5),
                    make_message(6, "late", -0.001),
                    make_message(7, "after", 720.001),
                ),
                make_message(8, "limit", 721, order_status="Returned"),
            ]
        },
        [
            ("limit", hours_after_feed_start(0), hours_after_feed_start(720), 720.0),
            ("late", None, hours_after_feed_start(720), None),
            ("after", None, hours_after_feed_start(720), None),
        ],
        "transaction_id, sold_at, returned_at, hours_to_return",
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("known")

    def run_case(name: str) -> list:
        case = CASES[name]
        result_df = JOBS[name.split()[0]](
            spark, write_tables(root_dir / name, **case.tables)
        )
        return (
            result_df.filter(case.where).selectExpr(*case.shown.split(", ")).collect()
        )

    return run_concurrently(
        run_case,
        [
            item.callspec.params["name"]
            for item in request.session.items
            if item.module is request.module
        ],
    )


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_result(answers, name):
    assert_same_rows(
        answers[name].result(), CASES[name].expected, ordered=CASES[name].ordered
    )
