"""Test filters, views and pages on synthetic sales lines with known results."""

import json
from datetime import date, datetime

import pytest

from tallyhouse.plans import pages, queries, views
from tallyhouse.plans.filters import SalesFilter
from tests.made_up import make_sales_line, create_clean_sales_df, write_tables


@pytest.fixture(scope="module")
def sales(spark):
    return create_clean_sales_df(
        spark,
        make_sales_line("a"),
        make_sales_line("a ", order_date="2025-04-01", order_status="Returned"),
        make_sales_line(
            "b",
            region="ñorth",
            customer_id="C-2",
            product_id="P-2",
            quantity=9,
            unit_price=10.0,
            cost=0.0,
        ),
        make_sales_line(
            "c",
            region="West\t",
            category="Toys",
            product_id="P-3",
            quantity=1,
            unit_price=0.001,
            cost=0.0,
        ),
    )


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (SalesFilter(region="", start_date=""), "aabc"),
        (SalesFilter(region="\t sOUTH\n"), "aa"),
        (SalesFilter(region="ÑORTH"), "b"),
        (SalesFilter(region="West\t"), ""),
        (SalesFilter(category=" "), ""),
        (SalesFilter("2025-04-01", date(2025, 4, 1)), "a"),
        (SalesFilter("2025-04-01", "2025-03-10"), ""),
        (
            SalesFilter(
                end_date="2025-03-10",
                customer_segment="consumer",
                sales_channel="ONLINE",
            ),
            "abc",
        ),
        (SalesFilter.from_lists(categories=["toys", "furniture"]), "c"),
        (SalesFilter(category=["toys", "", " furniture "], region=[]), "aabc"),
        (SalesFilter(region=("Nowhere", "ñorth", "SOUTH"), sales_channel=[""]), "aab"),
    ],
)
def test_filters(sales, filters, expected):
    assert (
        "".join(sorted(row.transaction_id for row in filters.apply(sales).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "day",
    ["2025-02-30", "20250210", "10/02/2025", "2025-2-1", datetime(2025, 2, 1, 12)],
)
def test_rejects_malformed_date(day):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        SalesFilter(end_date=day)


def test_lines_sharing_an_id_count_as_one_order_but_are_both_summed(sales):
    assert views.overview(sales).first() == (
        441,
        241,
        3,
        110.25,
        2,
        14,
        24100 / 441,
        25,
    )
    assert views.monthly_sales(sales).select("year_month", "orders").collect() == [
        ("2025-03", 3),
        ("2025-04", 1),
    ]


def test_profit_margin_is_null_for_zero_revenue_group(sales):
    toys_row = views.performance("category")(sales).collect()[-1]
    assert (
        toys_row.category,
        toys_row.revenue,
        toys_row.average_profit_margin,
        toys_row.profit_margin,
    ) == ("Toys", 0, 0, None)


def test_unknown_sort_measure_falls_back_to_revenue(sales):
    assert views.top_products(sales, "units_sold", 1).first().product_id == "P-2"
    assert (
        views.top_products(sales, "Profit").collect()
        == views.top_products(sales, "revenue").collect()
    )


@pytest.mark.parametrize("ranking", [views.top_products, views.top_customers])
@pytest.mark.parametrize("limit", [0, 51, 2.0, True])
def test_rejects_invalid_limit(sales, ranking, limit):
    with pytest.raises(ValueError, match="1 to 50"):
        ranking(sales, limit=limit)


def test_empty_dashboard_includes_all_filter_options(sales):
    document = json.loads(
        pages.dashboard_json(
            pages.dashboard(SalesFilter(region="Nowhere").apply(sales), sales)
        )
    )
    assert set(document.pop("kpis").values()) == {0}
    assert document.pop("filters") == {
        "min_date": "2025-03-10",
        "max_date": "2025-04-01",
        "regions": ["South", "West\t", "Ñorth"],
        "categories": ["Furniture", "Toys"],
        "customer_segments": ["Consumer"],
        "sales_channels": ["Online"],
    }
    assert document == dict.fromkeys(pages.DASHBOARD_LISTS, [])


def test_half_cent_average_order_value_rounds_consistently_across_sections(spark):
    prices = [10.01, 10.1, 10.1, 10.1, 10.1, 10.1]
    sales_df = create_clean_sales_df(
        spark,
        *(
            make_sales_line(str(n), quantity=1, unit_price=p, discount=0.0, cost=0.0)
            for n, p in enumerate(prices)
        ),
    )
    cells = (
        pages.customers_page(sales_df).filter("field = 'average_order_value'").collect()
    )
    assert [cell.number_value for cell in cells] == [10.09] * 3


def test_dashboard_is_written_as_single_json_document(spark, small_dir, tmp_path):
    output_path = tmp_path / "dashboard.json"
    cells = queries.dashboard_document(
        spark, small_dir, output=str(output_path)
    ).collect()
    document = json.loads(output_path.read_text("utf-8"))
    assert len(document) == 7 and len(document["transactions"]) == 12
    records = document | {"kpis": [document["kpis"]]}
    for cell in (cell for cell in cells if cell.section != "filters"):
        expected = cell.text_value if cell.number_value is None else cell.number_value
        assert records[cell.section][cell.position - 1][cell.field] == expected


def test_saved_view_export_matches_dashboard_for_first_filter_values(spark, tmp_path):
    lines = [
        make_sales_line(
            str(n),
            order_date=f"2025-03-{n % 9 + 1:02}",
            product_id=f"P-{n % 8}",
            quantity=n,
        )
        for n in range(2, 30)
    ]
    saved_views = [
        {"view_id": 7, "regions": ["south", "West"]},
        {"view_id": 8, "categories": ["Toys"]},
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_transactions=[*lines, make_sales_line("w", region="West")],
        saved_views=saved_views,
    )
    (tmp_path / "export" / "view_id=1").mkdir(parents=True)
    leaf_nodes_df = queries.export_saved_dashboards(
        spark, data_dir, str(tmp_path / "export")
    )
    queries.dashboard_document(
        spark,
        data_dir,
        SalesFilter(region=["south", "West"]),
        str(tmp_path / "single.json"),
    )

    south_dashboard, _ = (
        json.loads(file.read_text())
        for file in sorted(tmp_path.glob("export/view_id=*/*.json"))
    )
    assert (
        south_dashboard == json.loads((tmp_path / "single.json").read_text())
        and not (tmp_path / "export/view_id=1").exists()
    )
    assert [record["name"] for record in south_dashboard["regional_performance"]] == [
        "South"
    ] and type(south_dashboard["kpis"]["orders"]) is int
    assert {
        leaf.path
        for leaf in leaf_nodes_df.filter(
            "kind = 'empty_list' AND view_id = 8"
        ).collect()
    } == {*pages.DASHBOARD_LISTS}
