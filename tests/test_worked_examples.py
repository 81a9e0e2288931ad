"""Check job output against hand-computed results. The invalid records are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.shops import to_csv_text, fill_defaults, to_csv_line, write_files, write_shop
from tillmark.jobs import audits, deliveries, demand, inventory, loyalty, sales
from tillmark.sources import layouts
from tillmark.sources.warehouse import Warehouse

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


def write_shop_from_orders(folder, orders):
    """Write a shop dataset from (customer, status, total, day, {product: units}) tuples.

    Each product gets its own category.
    """
    order_rows, item_rows = [], []
    for order_id, (customer, status, total, day, basket) in enumerate(orders):
        placed_at = datetime(day.year, day.month, day.day)
        order_rows.append(
            dict(id=order_id, customer_id=customer, status=status, channel="pos")
        )
        order_rows[-1] |= dict(total=Decimal(total), placed_at=placed_at)
        for product, units in basket.items():
            item_rows.append(
                dict(order_id=order_id, product_variant_id=product, quantity=units)
            )
            item_rows[-1] |= dict(line_total=Decimal(units))
    return write_shop(
        folder,
        shop_orders=order_rows,
        order_items=item_rows,
        product_variants=[
            dict(id=product_id, product_id=product_id) for product_id in range(1, 5)
        ],
        products=[
            dict(id=product_id, category_id=product_id) for product_id in range(1, 5)
        ],
    )


def write_csv_archive(folder, files):
    """Write a dataset of archived CSV files, each given as a header followed by its records."""
    records = [(path, body) for path, lines in files.items() for body in lines[1:]]
    return write_shop(
        folder,
        csv_files=[
            dict(file_path=path, header=lines[0]) for path, lines in files.items()
        ],
        csv_records=[
            dict(record_id=n, file_path=path, body=body)
            for n, (path, body) in enumerate(records)
        ],
    )


@pytest.fixture(scope="module")
def buyers_dir(tmp_path_factory):
    orders = [
        (1, "paid", 100, JANUARY, {1: 3, 2: 4}),
        (2, "paid", 200, JANUARY, {1: 1}),
        (3, "paid", 50, FEBRUARY, {2: 2}),
        (2, "draft", 400, MARCH, {3: 1}),
    ]
    return write_shop_from_orders(tmp_path_factory.mktemp("buyers"), orders)


@pytest.fixture(scope="module")
def demand_dir(tmp_path_factory):
    """From January 2023, product 1 sells 1, 2, 3, ... and product 2 sells 6 every other month."""
    months = [date(2023 + offset // 12, offset % 12 + 1, 1) for offset in range(39)]
    orders = [
        (1, "paid", 1, day, {1: n + 1, 2: 6 * (n % 2 == 0)})
        for n, day in enumerate(months)
    ]
    return write_shop_from_orders(
        tmp_path_factory.mktemp("demand"), [*orders, (1, "paid", 1, MARCH, {3: -5})]
    )


def test_loyal_customer_rankings_by_month_and_order_status(spark, buyers_dir):
    first_customer = (1, 1, 100.0, 2)
    assert_same_rows(
        loyalty.loyal_customers_history(spark, buyers_dir, min_categories=2),
        [
            *((JANUARY, 1, *first_customer), (FEBRUARY, 1, *first_customer)),
            *((MARCH, 1, 2, 2, 300.0, 2), (MARCH, 2, *first_customer)),
        ],
    )
    comparison_df = loyalty.loyal_customers_paid_only(
        spark, buyers_dir, min_categories=2, k=1
    )
    assert_same_rows(
        comparison_df, [(1, 2, 100.0, 1, 100.0), (2, 1, 300.0, None, None)]
    )


def test_lookalike_score_is_cosine_similarity(spark, buyers_dir):
    assert_same_rows(
        loyalty.loyal_lookalikes(spark, buyers_dir, min_categories=2), [(3, 1, 0.8)]
    )


def test_retention_is_zero_in_months_without_returning_customers(spark, buyers_dir):
    assert_same_rows(
        loyalty.customer_retention(spark, buyers_dir),
        [
            *(
                (JANUARY, 0, 2, 300, 1.0),
                (JANUARY, 1, 0, 0, 0.0),
                (JANUARY, 2, 1, 400, 0.5),
            ),
            *((FEBRUARY, 0, 1, 50, 1.0), (FEBRUARY, 1, 0, 0, 0.0)),
        ],
    )


def test_category_gap_offers_top_active_product_in_known_category(spark, tmp_path):
    baskets = {1: range(1, 11), 2: [11, 12, 21, 31], 3: [11, 31], 4: [11]}
    categories = {**{n: n for n in range(1, 13)}, 21: 11, 31: 11}
    data_dir = write_shop(
        tmp_path,
        shop_orders=[dict(id=customer, customer_id=customer) for customer in baskets],
        order_items=[
            dict(order_id=c, product_variant_id=n) for c in baskets for n in baskets[c]
        ],
        product_variants=[dict(id=n, product_id=n) for n in categories],
        products=[
            dict(id=n, category_id=categories[n], is_active=n != 11) for n in categories
        ],
        categories=[dict(id=n) for n in range(1, 12)],
    )
    assert_same_rows(
        loyalty.category_gap_offers(spark, data_dir), [(1, 11, 10, 31, "x", 2)]
    )


def test_selects_shortest_window_for_trend_and_even_window_for_alternating_demand(
    spark, demand_dir
):
    selected_df = demand.forecast_window_selection(spark, demand_dir)
    assert_same_rows(selected_df, [(1, 1, 1.0, 1.0, 2.0), (2, 2, 3.0, 3.0, 4.0)])


def test_forecast_bands_use_historical_errors(spark, demand_dir):
    bands_df = demand.forecast_error_bands(spark, demand_dir)
    january_df = bands_df.filter(f"month = '{JANUARY}'").drop("month")
    assert_same_rows(
        january_df, [(1, 37, 35.0, 37.0, 37.0, True), (2, 6, 2.0, 0.0, 6.0, True)]
    )


def test_classifies_products_by_demand_pattern_and_revenue(spark, demand_dir):
    patterns_df = demand.demand_pattern_classes(spark, demand_dir).select(
        "product_id", "pattern"
    )
    assert_same_rows(patterns_df, [(1, "smooth"), (2, "intermittent")])
    classes_df = demand.product_revenue_classes(spark, demand_dir)
    assert_same_rows(
        classes_df, [(1, 780, 780 / 900, "A"), (2, 120, 1.0, "B"), (3, -5, None, "C")]
    )


def test_weekday_trend_model_recovers_exact_coefficients(spark, tmp_path):
    days = [date(2025, 12, 1) + timedelta(offset) for offset in range(121)]
    totals = [
        10 * day.isoweekday() + 2 * n + 5 * (day.year == 2026)
        for n, day in enumerate(days)
    ]
    data_dir = write_shop_from_orders(
        tmp_path, [(1, "paid", total, day, {}) for total, day in zip(totals, days)]
    )
    expected = [(1, weekday, 10.0 * weekday, 2.0, 5.0) for weekday in range(1, 8)]
    assert_same_rows(sales.store_weekday_trend_model(spark, data_dir), expected)


def test_detects_all_schema_drift_types(spark, tmp_path):
    files = {
        "initial/t.csv": ["a,b,c,d,e", "1,1,1,1,1"],
        "later/t.csv": ["a,b,c,f,d", "1,x,,1,1"],
    }
    drift_df = deliveries.schema_drift(spark, write_csv_archive(tmp_path, files))
    expected_changes = {
        "b": "type",
        "c": "type",
        "d": "moved",
        "e": "removed",
        "f": "added",
    }
    assert_same_rows(drift_df.select("column_name", "change"), expected_changes.items())


def test_finds_product_names_within_edit_distance_one(spark, tmp_path):
    names = ["Oar", "oar ", "Boar", "Ora", "Oar"]
    products = [dict(id=product_id, name=name) for product_id, name in enumerate(names)]
    data_dir = write_shop(tmp_path, products=products)
    expected = [
        ("Oar", "oar ", 0, 0, 1),
        ("Boar", "Oar", 1, 2, 0),
        ("Boar", "oar ", 1, 2, 1),
    ]
    assert_same_rows(audits.near_duplicate_product_names(spark, data_dir), expected)


def test_stored_fact_tables_are_deduplicated(spark, odd_dir, tmp_path):
    audits.deduplicate_fact_tables(spark, odd_dir, str(tmp_path))
    store = Warehouse(spark, str(tmp_path))
    for name in ("shop_orders", "order_items", "payments", "return_items"):
        assert_same_rows(
            store.read(name), fetch_sql_rows(f"SELECT DISTINCT * FROM {name}", odd_dir)
        )


def test_quarantine_preserves_raw_text_and_rerun_overwrites_both_tables(
    spark, tmp_path
):
    valid, invalid = (
        to_csv_line(fill_defaults(layouts.ORDERS, dict(total=t)).values())
        for t in ("1", "1,\n5")
    )
    for run, records in enumerate(([valid, invalid, invalid], [valid, valid])):
        data_dir = write_csv_archive(
            tmp_path / str(run), {"manual/orders.csv": ["id", *records]}
        )
        deliveries.load_orders_with_quarantine(spark, data_dir, str(tmp_path))
        store = Warehouse(spark, str(tmp_path))
        rejected_df = store.read("orders_quarantine").select(
            "body", "outcome", "column_name"
        )
        assert_same_rows(
            rejected_df, [(invalid, "bad_value", "total")] * records.count(invalid)
        )
        assert store.read("orders").count() == records.count(valid)


def test_reload_diff_fails_on_malformed_record(spark, tmp_path):
    valid = to_csv_line(fill_defaults(layouts.ORDERS, {}).values())
    files = {
        "initial/orders.csv": ["id", valid],
        "followup/orders.csv": ["id", "1,short", valid],
    }
    with pytest.raises(Exception, match="wrong_width"):
        deliveries.orders_reload_diff(
            spark, write_csv_archive(tmp_path, files)
        ).collect()


def test_discount_is_allocated_to_the_cent_and_refunds_reduce_cost(spark, tmp_path):
    lines = [(1, 1, 10), (2, 1, 10), (3, 1, 10), (3, 1, 10), (4, 2, 5), (5, 2, -5)]
    data_dir = write_shop(
        tmp_path,
        shop_orders=[dict(id=order_id, status="paid") for order_id in (1, 2)],
        order_items=[
            dict(id=n, order_id=o, quantity=2, line_total=gross)
            for n, o, gross in lines
        ],
        product_variants=[dict(cost_price=Decimal(3))],
        return_items=[
            dict(order_item_id=2, action="refund", unit_refund_amount=Decimal(5))
        ],
    )
    ledger_df = sales.net_revenue_ledger(spark, data_dir)
    cents_df = ledger_df.selectExpr(
        "line_id", "int(100 * discount)", "int(100 * margin)"
    )
    expected = [(1, 33, 367), (2, 34, 166), (3, 33, 367), (4, 0, -100), (5, 100, -1200)]
    assert_same_rows(cents_df, expected)


def test_stockout_periods_are_reconstructed_from_current_stock(spark, tmp_path):
    movements = [(1, 1, 2), (2, 3, -9), (2, 3, -3), (3, 6, 4), (4, 8, -3)]
    rows = [
        dict(id=n, occurred_at=datetime(2026, 1, day), quantity=q)
        for n, day, q in movements
    ]
    stock_levels_csv = to_csv_text(layouts.STOCK_LEVELS, [dict(quantity_on_hand=0)])
    files = {
        "initial/stock_movements.csv": to_csv_text(
            layouts.STOCK_MOVEMENTS, rows
        ).splitlines(),
        "initial/stock_levels.csv": stock_levels_csv.splitlines(),
    }
    stockouts_df = inventory.stockout_periods(spark, write_csv_archive(tmp_path, files))
    actual_df = stockouts_df.selectExpr(
        "day(first_day)", "day_count", "lowest_stock", "ongoing"
    )
    assert_same_rows(actual_df, [(3, 3, -1, False), (8, 1, 0, True)])


def test_replenishment_covers_lead_time_and_invalid_export_keeps_previous_plan(
    spark, tmp_path
):
    suppliers = [(1, False, 1), (2, True, 45)]
    tables = {
        "orders": [dict(id=n, placed_at=datetime(2026, n, 28)) for n in (1, 2, 4)],
        "order_items": [dict(id=n, order_id=n, quantity=15) for n in (1, 2, 4, 4)],
        "product_variants": [dict(id=1), dict(id=2)],
        "product_suppliers": [
            dict(supplier_id=n, is_preferred=preferred, lead_time_days=days)
            for n, preferred, days in suppliers
        ],
        "stock_levels": [dict(quantity_on_hand="1.25")] * 2,
        "purchase_orders": [dict(status="draft"), dict(status="sent")],
        "purchase_order_items": [dict(quantity_ordered=5)],
        "goods_receipt_items": [dict(quantity_received=2)],
    }

    def run_replenishment():
        schemas = inventory.PURCHASING_TABLES
        files = {
            f"{name}.csv": to_csv_text(schemas[name], rows)
            for name, rows in tables.items()
        }
        return inventory.replenishment_plan(
            spark, write_files(tmp_path, files), str(tmp_path)
        )

    expected = [(1, 2, 45, 10.0, Decimal("2.5"), 3, 20), (2, None, None, 0.0, 0, 0, 0)]
    assert_same_rows(run_replenishment(), expected)
    tables["purchase_orders"].append(dict(id=2, buyer_id="nobody"))
    with pytest.raises(Exception, match="bad_value in column buyer_id"):
        run_replenishment()
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).read("replenishment_plan"), expected
    )
