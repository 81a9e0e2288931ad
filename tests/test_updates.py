"""Check that stored tables are identical however updates are batched, ordered or replayed."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.shops import append_rows, make_edge_case_tables, write_shop
from tillmark.jobs import updates, updates_sql
from tillmark.jobs.recommendations_sql import (
    PRODUCT_SIMILARITY_MATRIX,
    PURCHASE_INTERACTIONS,
)
from tillmark.sources.warehouse import Warehouse


@pytest.fixture
def in_two_runs(spark, tmp_path):
    """Run a job on the second half of the feed, then rerun it after the first half arrives late."""

    def run(job):
        tables = make_edge_case_tables()
        out_dir = str(tmp_path / "out")
        feed = tables.pop("order_feed")
        data_dir = write_shop(tmp_path / "in", **tables, order_feed=feed[120:])
        job(spark, data_dir, out_dir)
        append_rows(data_dir, "order_feed", feed[:120])
        return job(spark, data_dir, out_dir), out_dir

    return run


def test_orders_upsert_is_independent_of_arrival_order(spark, odd_dir, in_two_runs):
    merged_df, out_dir = in_two_runs(updates.orders_upsert)
    assert_matches_sql(merged_df, updates_sql.ORDERS_UPSERT, odd_dir)
    updates.orders_upsert(spark, odd_dir, out_dir, batches=1)
    assert_matches_sql(
        Warehouse(spark, out_dir).read("orders"), updates_sql.ORDERS_UPSERT, odd_dir
    )


def test_incremental_daily_sales_matches_full_recompute_and_is_idempotent(
    spark, odd_dir, in_two_runs
):
    _, out_dir = in_two_runs(updates.daily_sales_incremental)
    assert (
        updates.daily_sales_incremental(spark, odd_dir, out_dir)
        .filter("changed")
        .isEmpty()
    )
    recomputed_rows = fetch_sql_rows(updates_sql.DAILY_SALES_INCREMENTAL, odd_dir)
    assert_same_rows(
        Warehouse(spark, out_dir).read("daily_sales").filter("sales != 0"),
        [(day, sales) for day, _, sales, _ in recomputed_rows if sales],
    )


def test_incremental_similarity_matches_full_recompute_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    assert not updates.similarity_incremental(spark, odd_dir, str(tmp_path)).isEmpty()
    assert updates.similarity_incremental(spark, odd_dir, str(tmp_path)).isEmpty()
    store = Warehouse(spark, str(tmp_path))
    assert_matches_sql(store.read("purchases"), PURCHASE_INTERACTIONS, odd_dir)
    counts_df = store.read("shared_counts").join(store.read("buyer_counts"), "item")
    assert_same_rows(
        counts_df,
        [row[:4] for row in fetch_sql_rows(PRODUCT_SIMILARITY_MATRIX, odd_dir)],
    )
