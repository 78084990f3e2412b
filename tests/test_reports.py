"""Test reports against hand-calculated results for a small marketplace dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows, write_tables
from tillhouse.reports import audits, customers, delivery, payments, revenue

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def to_decimals(*amounts: float | None) -> list[Decimal | None]:
    return [None if amount is None else Decimal(f"{amount:.2f}") for amount in amounts]


def make_order(
    order_id,
    customer_id,
    status,
    purchased_at,
    shipped_at=None,
    delivered_at=None,
    estimated_delivery=None,
):
    return (
        order_id,
        customer_id,
        status,
        purchased_at,
        None,
        shipped_at,
        delivered_at,
        estimated_delivery,
    )


def line(order_id, product_id, seller_id, price, freight=None, deadline=None):
    return order_id, 1, product_id, seller_id, deadline, *to_decimals(price, freight)


def make_payment(order_id, amount, payment_type="card", installments=1):
    return order_id, 1, payment_type, installments, *to_decimals(amount)


def make_review(review_id, order_id, score, created_at):
    return review_id, order_id, score, None, None, created_at, None


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        raw_customers=[
            ("c1", "ana", "1310", "x", "SP"),
            ("c2", "ana", "01310", "x", "SP"),
            ("c3", "ana", None, "x", None),
            ("c4", "bo", "20000", "x", "SP"),
        ],
        raw_geolocation=[
            (1, "1310", -23.0, -46.0, "SP", "SP"),
            (2, "01310", -23.0, -46.0, "SP", "SP"),
            (3, "20000", -34.0, -43.0, "rio de janeiro", "AC"),
            (4, "20000", -34.01, -43.0, "niteroi", "RJ"),
            (5, None, -23.0, -46.0, "SP", "SP"),
        ],
        raw_sellers=[("s1", "1310", " SBC", "SP"), ("s2", "20000", "niteroi", "RJ")],
        raw_category_translation=[("casa", "home"), ("arte", None)],
        raw_products=[
            ("p1", "casa", 1, 1, 5.0, 1.0, 1.0, 1.0),
            ("p2", "arte", 1, 1, None, 1.0, 1.0, 1.0),
            ("p3", None, 1, 1, 5.0, 1.0, 1.0, 1.0),
            ("p4", None, 1, 1, 0.0, 1.0, 1.0, 1.0),
        ],
        raw_orders=[
            make_order(
                "a",
                "c1",
                "delivered",
                "2024-01-31",
                "2024-02-01",
                "2024-02-04",
                "2024-02-02",
            ),
            make_order("b", "c2", None, "2024-02-07 12:00:00"),
            make_order("c", "c3", " Canceled", "2024-02-07 12:00:00"),
            make_order(
                "d", "c4", "delivered", "2024-02-01 12:00:01", None, "2024-02-01"
            ),
            make_order("e", "c4", "created", "junk"),
        ],
        raw_order_items=[
            line("a", "p1", "s1", 10, 1, deadline="2024-01-31 23:59:59"),
            line("a", "p1", "s1", 10, 1, deadline="2024-02-01"),
            line("b", "p2", "s1", 5),
            line("d", "p3", "s2", 25, 2),
            line("e", "p4", "s9", None),
            line("z", "p9", None, 3),
            line("z", None, None, 4),
        ],
        raw_payments=[
            make_payment("a", 22, installments=None),
            make_payment("b", 2, installments=0),
            make_payment("b", 3.01, installments=4),
            make_payment("c", -12, "not_defined"),
            make_payment("d", 26.99, None),
        ],
        raw_reviews=[
            make_review("r1", "a", 1, "2024-02-05"),
            make_review("r2", "a", 5, "2024-02-06"),
            make_review("r2", "b", 4, "2024-02-06"),
            make_review("r3", "d", 2, "2024-02-09"),
            make_review("r3", "e", 9, None),
        ],
    )


def test_sellers_with_equal_revenue_share_a_rank_and_orders_count_once(spark, shop):
    assert_rows(
        revenue.seller_scorecard(spark, shop),
        [
            ("s1", "SP", 3, 2, *to_decimals(25), 1, 1, 2.5),
            ("s2", "RJ", 1, 1, *to_decimals(25), 1, 0, None),
            ("s9", None, 1, 1, *to_decimals(0), 3, 0, 9.0),
        ],
    )


def test_revenue_cube_distinguishes_null_dimensions_from_totals(spark, shop):
    assert_rows(
        revenue.revenue_cube(spark, shop).where("rolled_up IN (3, 5, 6, 7)"),
        [
            (3, JANUARY, None, None, 2, 1, *to_decimals(20, 2)),
            (3, FEBRUARY, None, None, 2, 2, *to_decimals(30, 2)),
            (3, None, None, None, 3, 2, *to_decimals(7, 0)),
            (5, None, "SP", None, 5, 4, *to_decimals(50, 4)),
            (5, None, None, None, 2, 1, *to_decimals(7, 0)),
            (6, None, None, "home", 2, 1, *to_decimals(20, 2)),
            (6, None, None, "arte", 1, 1, *to_decimals(5, 0)),
            (6, None, None, "unknown", 1, 1, *to_decimals(25, 2)),
            (6, None, None, None, 3, 2, *to_decimals(7, 0)),
            (7, None, None, None, 7, 5, *to_decimals(57, 4)),
        ],
    )


def test_order_is_overdue_after_estimated_date_and_closed_on_delivery_date(spark, shop):
    counts = [(1, 0), (1, 0), (1, 1), (0, 0), (0, 0), (0, 0), (1, 0)]
    february = [(date(2024, 2, day), *pair) for day, pair in enumerate(counts, start=1)]
    assert_rows(
        delivery.open_order_backlog(spark, shop), [(date(2024, 1, 31), 1, 0), *february]
    )


def test_rolling_revenue_uses_seven_day_window(spark, shop):
    assert_rows(
        revenue.daily_revenue_rolling(spark, shop),
        [
            ("SP", date(2024, 1, 31), 1, *to_decimals(20, 20, 20)),
            ("SP", FEBRUARY, 1, *to_decimals(25, 45, 45)),
            *(
                ("SP", date(2024, 2, day), 0, *to_decimals(0, 45, 45))
                for day in range(2, 7)
            ),
            ("SP", date(2024, 2, 7), 1, *to_decimals(5, 30, 50)),
        ],
    )


def test_lifetime_value_floors_recency_and_breaks_ties_by_highest_order_id(spark, shop):
    latest = datetime(2024, 2, 7, 12)
    almost_six_days_before = datetime(2024, 2, 1, 12, 0, 1)
    assert_rows(
        customers.customer_lifetime_value(spark, shop),
        [
            ("ana", 3, datetime(2024, 1, 31), latest, *to_decimals(25), 0, None),
            (
                "bo",
                1,
                almost_six_days_before,
                almost_six_days_before,
                *to_decimals(25),
                5,
                "SP",
            ),
        ],
    )


def test_cohort_retention_counts_distinct_customers_by_calendar_month(spark, shop):
    assert_rows(
        customers.customer_cohort_retention(spark, shop),
        [(JANUARY, 0, 1, 1, 1.0), (JANUARY, 1, 1, 1, 1.0), (FEBRUARY, 0, 1, 1, 1.0)],
    )


def test_reconciliation_reports_one_cent_discrepancies_and_omits_balanced_orders(
    spark, shop
):
    assert_rows(
        payments.payment_reconciliation(spark, shop),
        [
            ("b", *to_decimals(5, 5.01, 0.01), "overpaid"),
            ("c", *to_decimals(None, -12, -12), "no_items"),
            ("d", *to_decimals(27, 26.99, -0.01), "underpaid"),
            ("e", *to_decimals(0, None, 0), "no_payment"),
        ],
    )


def test_payment_shares_include_refunds_and_missing_types(spark, shop):
    assert_rows(
        payments.payment_mix_by_month(spark, shop),
        [
            (JANUARY, "card", 1, 1, *to_decimals(22), 1.0, None),
            (FEBRUARY, "card", 2, 1, *to_decimals(5.01), 0.2505, 2.5),
            (FEBRUARY, "unknown", 1, 1, *to_decimals(-12), -0.6, 1.0),
            (FEBRUARY, None, 1, 1, *to_decimals(26.99), 1.3495, 1.0),
        ],
    )


def test_cleaning_impact_excludes_rows_dropped_by_earlier_rules(spark, shop):
    report = audits.cleaning_impact_report(spark, shop).collect()
    assert len(report) == 15
    counts_by_rule = {
        row.rule_name: row.rows_affected for row in report if row.rows_affected != 1
    }
    assert counts_by_rule == {"category_filled": 2, "superseded_dropped": 2}


def test_deduplication_reassigns_review_on_tied_or_missing_date(spark, shop):
    expected = [("a", "r2", "b", False), ("d", "r3", "e", True)]
    assert_rows(audits.orders_losing_reviews(spark, shop), expected)


def test_order_items_are_classified_by_first_matching_product_state(spark, shop):
    assert_rows(
        audits.product_gap_sales(spark, shop),
        [
            ("no_id", 1, 0, 1, *to_decimals(4)),
            ("not_in_catalogue", 1, 1, 1, *to_decimals(3)),
            ("dropped", 1, 1, 1, *to_decimals(0)),
            ("unlisted", 1, 1, 1, *to_decimals(25)),
            ("untranslated", 1, 1, 1, *to_decimals(5)),
            ("complete", 2, 1, 1, *to_decimals(20)),
        ],
    )


def test_revenue_bridge_includes_every_order_item(spark, shop):
    assert_rows(
        revenue.revenue_bridge(spark, shop),
        [
            ("dated", True, 4, *to_decimals(50)),
            ("undated", False, 1, *to_decimals(0)),
            ("unknown", False, 2, *to_decimals(7)),
        ],
    )


def test_payment_allocation_uses_largest_remainder_and_breaks_ties_by_seller_id(
    spark, tmp_path
):
    allocations = [
        ("thirds", None, 1, -0.33),
        ("thirds", "s2", 1, -0.33),
        ("thirds", "s1", 1, -0.34),
        ("uneven", "s1", 1, 0.03),
        ("uneven", "s2", 2, 0.07),
        ("uneven", "s3", -5, 0),
        ("free", "s1", 0, 0.02),
        ("free", "s2", -1, 0.01),
    ]
    totals = {"thirds": -1, "uneven": 0.1, "free": 0.03, "no lines": 9}
    items = [
        line(order_id, "p", seller_id, price)
        for order_id, seller_id, price, _ in allocations
    ]
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            make_order(order_id, "c", None, None) for order_id in [*totals, "unpaid"]
        ],
        raw_order_items=[*items, line("unpaid", "p", "s1", 1)],
        raw_payments=[make_payment(*total) for total in totals.items()],
    )
    expected = [
        (*row[:2], *to_decimals(*row[2:]))
        for row in [*allocations, ("no lines", None, 0, 9)]
    ]
    assert_rows(payments.allocate_payments(spark, data_dir), expected)
