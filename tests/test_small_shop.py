"""Tests for the core operators on a small dataset with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.shops import write_shop
from tillmark.jobs import loyalty, sales
from tillmark.operators import customers, daily, lines, names, profile, recommend
from tillmark.operators.calendars import day_calendar, month_calendar
from tillmark.operators.demand import monthly_units
from tillmark.sources.shop import Shop

# (customer, channel, status, total, day of January 2024, {variant: quantity}); the 1st is a Monday.
ORDERS = [
    (1, "web", "paid", 100, 1, {11: 1, 21: 2}),
    (1, "pos", "cancelled", 300, 2, {12: 3}),
    (2, "pos", "paid", 150, 2, {11: 1, 21: 1, 31: 1}),
    (2, "pos", "draft", 250, 8, {}),
    (3, "web", "paid", 900, 10, {41: 5}),
    (4, "web", "paid", 1000, 14, {}),
]
PRODUCTS = [
    ("saw", 1),
    ("brush", 2),
    ("drill", 1),
    ("roller", 2),
    ("saw", 1),
    ("ladder", 1),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    orders, items = [], []
    for order_id, (customer, channel, status, total, day, basket) in enumerate(
        ORDERS, start=1
    ):
        timestamp = datetime(2024, 1, day, 23, 59)
        orders.append(
            dict(id=order_id, customer_id=customer, channel=channel, status=status)
            | dict(total=Decimal(total), placed_at=timestamp, created_at=timestamp)
        )
        for variant, quantity in basket.items():
            items.append(
                dict(order_id=order_id, product_variant_id=variant, quantity=quantity)
            )
    return write_shop(
        tmp_path_factory.mktemp("small"),
        shop_orders=orders,
        order_items=[item | dict(id=item_id) for item_id, item in enumerate(items)],
        product_variants=[dict(id=n, product_id=n // 10) for n in (11, 12, 21, 31, 41)],
        products=[
            dict(id=product_id, name=name, category_id=category)
            for product_id, (name, category) in enumerate(PRODUCTS, start=1)
        ],
        categories=[dict(id=1, name="tools"), dict(id=2, name="paint")],
    )


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    return Shop(spark, data_dir)


@pytest.fixture(scope="module")
def purchases(shop):
    return recommend.interactions(shop.product_lines("customer_id"))


def test_individual_metrics_match_table_profile(shop):
    time_range = datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 14, 23, 59)
    assert_same_rows(profile.time_coverage(shop.orders), [(6, *time_range)])
    assert_same_rows(profile.column_count(shop.orders), [(13,)])
    assert_same_rows(profile.value_summary(shop.orders), [(100, 1000, 450.0)])
    assert_same_rows(
        profile.table_profile(shop.orders), [(6, 13, *time_range, 100, 1000, 450.0)]
    )
    counts = [("paid", 4), ("cancelled", 1), ("draft", 1)]
    assert profile.value_counts(shop.orders).collect() == counts


def test_revenue_is_summed_over_orders_not_lines(spark, data_dir):
    assert_same_rows(
        loyalty.customer_metrics(spark, data_dir),
        [(1, 2, 400, 200.0, 2), (2, 2, 400, 200.0, 2), (3, 1, 900, 900.0, 1)],
    )


def test_loyal_customers_breaks_ties_by_lowest_id_and_replaces_views(spark, data_dir):
    loyalty.loyal_customers(spark, data_dir, min_categories=1, k=3)
    loyalty.loyal_customers(spark, data_dir, min_categories=2, k=1)
    assert_same_rows(
        spark.sql("SELECT customer_id, rank FROM loyal_customers"), [(1, 1)]
    )
    assert spark.table("customer_metrics").count() == 3


def test_top_category_counts_only_the_cohort(shop, frame):
    category_lines = shop.category_lines("customer_id")
    overall_units = customers.category_units(category_lines, shop.categories)
    assert_same_rows(overall_units, [(1, "tools", 6), (2, "paint", 8)])
    cohort = frame("customer_id bigint", (1,), (2,), (2,))
    top_category = customers.cohort_top_category(
        category_lines, cohort, shop.categories
    )
    assert_same_rows(top_category, [(1, "tools", 6)])


def test_calendars_cover_order_dates_from_all_channels(spark, shop):
    assert day_calendar(shop.orders).frame(spark).count() == 14
    months = month_calendar(shop.orders, date(2024, 3, 9)).frame(spark)
    assert_same_rows(months, [(date(2024, month, 1),) for month in (1, 2, 3)])
    assert month_calendar(shop.orders, date(2023, 12, 31)).frame(spark).isEmpty()


def test_days_without_sales_lower_the_weekday_mean(spark, data_dir):
    means = sales.weekday_sales(spark, data_dir)
    assert_same_rows(
        means.select("iso_dow", "calendar_days", "avg_sales", "avg_sales_active_days"),
        [
            (1, 2, 125.0, 250.0),
            (2, 2, 225.0, 450.0),
            *[(n, 2, 0.0, None) for n in range(3, 8)],
        ],
    )
    assert spark.sql(
        "SELECT count(*), sum(sales) FROM daily_sales_calendar"
    ).first() == (14, 700)
    extremes = daily.weekday_extremes(means).first()
    assert (extremes.best_day, extremes.worst_day) == ("Terça-feira", "Domingo")


def test_active_day_means_omit_weekdays_without_orders(shop):
    days = daily.daily_sales(daily.filter_channel(shop.orders))
    means = daily.weekday_sales_active(
        days, names=["Mo'", "Tu\\", "We", "Th", "Fr", "Sa", "Su"]
    )
    assert_same_rows(means, [(1, "Mo'", 1, 250.0), (2, "Tu\\", 1, 450.0)])


def test_duplicate_product_name_resolves_to_first_or_all_matches(shop):
    assert_same_rows(lines.resolve_product(shop.products, "saw"), [(1,)])
    assert_same_rows(lines.resolve_product(shop.products, "saw", "all"), [(1,), (5,)])
    assert_same_rows(names.duplicate_names(shop.products), [("saw", 2, 1)])


def test_variants_roll_up_to_their_product(shop, purchases):
    saw_lines = lines.filter_products(shop.product_lines("placed_at"), [1, 5])
    assert_same_rows(monthly_units(saw_lines), [(date(2024, 1, 1), 5)])
    assert_same_rows(
        recommend.interaction_matrix_stats(purchases), [(3, 4, 6, 0.5, 3, 2)]
    )
    assert lines.sales_lines(shop.orders, shop.items, shop.variants).count() == 7


def test_recommendations_include_zero_scores_and_exclude_unsold_products(
    shop, purchases
):
    expected = [("brush", 1.0, 1), ("drill", 0.5**0.5, 2), ("roller", 0.0, 3)]
    for name in ("saw", None):
        result = recommend.recommend(purchases, shop.products, name).filter("item = 1")
        assert_same_rows(result.select("neighbor_name", "similarity", "rank"), expected)


@pytest.mark.parametrize(
    ("name", "message"), [("ladder", "no buyers"), ("Saw", "No product")]
)
def test_recommend_rejects_unsold_or_unknown_product(shop, purchases, name, message):
    with pytest.raises(ValueError, match=message):
        recommend.recommend(purchases, shop.products, name)
