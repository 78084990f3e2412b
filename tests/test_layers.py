"""Test the order of cleaning and modelling steps using small, hand-verifiable datasets."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows, write_tables
from tillhouse.plans.lake import Catalog
from tillhouse.reports.revenue import compute_monthly_revenue, get_top_categories

TEN = Decimal("10.00")


@pytest.fixture
def tables(spark, tmp_path):
    return lambda **rows: Catalog(spark, write_tables(tmp_path, **rows))


def make_order(
    order_id: str, purchased_at: str | None = None, status: str | None = None
) -> tuple:
    return (
        order_id,
        "c1",
        status,
        purchased_at,
        "junk",
        purchased_at,
        purchased_at,
        None,
    )


def line(order_id: str, product_id: str = "p1", price: Decimal | None = TEN) -> tuple:
    return order_id, 1, product_id, "s1", None, price, None


def product(product_id: str, category: str | None, weight: float | None) -> tuple:
    return product_id, category, None, None, weight, 1.0, 1.0, 1.0


def test_geolocation_is_deduplicated_before_cities_are_standardized(tables):
    locations = [
        (-10.0, "SP"),
        (-10.0, "SP"),
        (-10.0, "sp"),
        (-16.0, "sp"),
        (5.01, "sp"),
    ]
    rows = [
        (n, "1310", lat, -50.0, city, "SP") for n, (lat, city) in enumerate(locations)
    ]
    cleaned_df = tables(raw_geolocation=rows).read("clean_geolocation")
    assert_rows(cleaned_df, [("01310", -12.0, -50.0, "sao paulo", "SP")])


def test_first_city_and_first_state_are_chosen_separately(tables):
    places = [
        ("1", None, "AC"),
        ("1", "RJ", "SP"),
        ("2", "Acre", None),
        ("2", "rj", "AC"),
    ]
    rows = [
        (n, zip_code, -10.0, -50.0, *place)
        for n, (zip_code, *place) in enumerate(places)
    ]
    cleaned_df = tables(raw_geolocation=rows[::-1]).read("clean_geolocation")
    city_state_df = cleaned_df.select("geolocation_city", "geolocation_state")
    assert_rows(city_state_df, [("rio de janeiro", "AC"), ("acre", "RJ")])


def test_geolocation_uses_file_order_when_line_numbers_are_missing(spark, tmp_path):
    columns = (
        f"geolocation_{name}"
        for name in ("zip_code_prefix", "lat", "lng", "city", "state")
    )
    records = [
        ",".join(columns),
        *(f"1310,-10,-50,{city},SP" for city in ("", "b", "a")),
    ]
    (tmp_path / "raw_geolocation.csv").write_text("\n".join(records))
    cleaned_df = Catalog(spark, str(tmp_path)).read("clean_geolocation")
    assert_rows(cleaned_df, [("01310", -10.0, -50.0, "b", "SP")])


def test_median_weight_is_computed_before_invalid_products_are_dropped(tables):
    weights = [0.0, 100.0, 201.0, 900.0, None]
    catalog = tables(
        raw_products=[product(f"p{n}", "cama", w) for n, w in enumerate(weights)]
    )
    weights_df = catalog.select("clean_products", "product_weight_g")
    assert_rows(weights_df, [(100.0,), (150.5,), (201.0,), (900.0,)])


def test_missing_dates_are_flagged_only_for_delivered_orders(tables):
    statuses = [" Delivered ", "canceled", None]
    catalog = tables(
        raw_orders=[
            make_order(f"o{n}", "2024-01-02", s) for n, s in enumerate(statuses)
        ]
    )
    flags_df = catalog.select(
        "clean_orders", "order_status", "status_date_inconsistent"
    )
    assert_rows(flags_df, [("delivered", True), ("canceled", False), (None, False)])


def test_reviews_are_flagged_after_deduplication_and_before_filling_nulls(tables):
    reviews = [
        ("r1", "o1", 1, None, "old", "2024-01-01", None),
        ("r1", "o2", 5, "title", None, "2024-01-02", None),
        ("r2", "o1", 2, None, "dated", "2024-01-01", None),
        ("r2", "o1", 3, None, " ", None, None),
    ]
    assert_rows(
        tables(raw_reviews=reviews).read("clean_reviews"),
        [
            ("r1", "o2", 5, "title", "", datetime(2024, 1, 2), None, False, False),
            ("r2", "o1", 3, "", " ", None, None, False, True),
        ],
    )


def test_fact_orders_avoids_join_fanout_and_returns_null_without_child_rows(tables):
    payment_types = ["voucher", "voucher", "credit_card"]
    catalog = tables(
        raw_orders=[make_order("full"), make_order("unpriced"), make_order("bare")],
        raw_order_items=[line("full"), line("full"), line("unpriced", price=None)],
        raw_payments=[
            ("full", n, method, 1, TEN) for n, method in enumerate(payment_types)
        ],
    )
    columns = ("nums_items", "total_price", "nums_unique_products", "payment_types")
    assert_rows(
        catalog.select("fact_orders", "order_id", *columns),
        [
            ("full", 2, 2 * TEN, 1, "credit_card, voucher"),
            ("unpriced", 1, 0 * TEN, 1, None),
            ("bare", None, None, None, None),
        ],
    )


def test_order_item_for_dropped_product_is_retained_with_null_category(tables):
    catalog = tables(
        raw_products=[
            product("p1", "x", 0.0),
            product("p2", None, 1.0),
            product("p3", "x", 1.0),
        ],
        raw_order_items=[line("o1", product_id) for product_id in ("p1", "p2", "p3")],
    )
    items_df = catalog.read("fact_order_items")
    assert_rows(
        items_df.select("product_category_name"), [(None,), ("unknown",), ("x",)]
    )
    top_categories_df = get_top_categories(items_df, catalog.read("dim_products"))
    assert_rows(top_categories_df, [("unknown", TEN, 1), ("x", TEN, 2)])


def test_monthly_revenue_trims_boundary_months_present_in_the_data(tables):
    months = [1, 3, 4, 5, 9]
    catalog = tables(
        raw_orders=[
            make_order("undated"),
            *(make_order(f"o{m}", f"2024-0{m}-15") for m in months),
        ],
        raw_order_items=[line(f"o{month}") for month in months if month != 3],
    )
    trend = compute_monthly_revenue(catalog.read("fact_orders")).collect()
    assert trend == [(date(2024, 3, 1), 0), (date(2024, 4, 1), TEN)]
