"""Check that shuffle bytes in the recommendation jobs stay proportional to the purchase count.

The shop data is synthetic. Partitioning thresholds are lowered to force many partitions.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.shops import LAST_ORDER_TIME, write_shop
from tillmark.jobs import recommendations
from tillmark.operators import overlap, recommend, similarity
from tillmark.sources.shop import Shop

CUSTOMERS, PRODUCTS, WIDTH = 100, 1_500, 200
PURCHASES = CUSTOMERS * WIDTH
CO_OCCURRENCES = PURCHASES * WIDTH
GROWTH_FACTOR = 6
CROWD, CROWD_WIDTH, BEST_SELLERS = 2_600, 20, 12


def write_single_orders(
    folder: Path, num_customers: int, basket_size: int, num_best_sellers: int = 0
) -> str:
    """Write a shop dataset with one order per customer. The first order falls in the last month."""
    rng = random.Random(9)
    products = rng.sample(range(1_000_000), PRODUCTS + 1)
    best_sellers = products[:num_best_sellers]
    other_products = products[num_best_sellers:PRODUCTS]
    orders = [
        dict(id=customer, customer_id=customer) for customer in range(num_customers)
    ]
    orders[0]["placed_at"] = LAST_ORDER_TIME
    return write_shop(
        folder,
        shop_orders=orders,
        order_items=[
            dict(order_id=order["id"], product_variant_id=product)
            for order in orders
            for product in best_sellers
            + rng.sample(other_products, basket_size - num_best_sellers)
        ],
        products=[dict(id=product, category_id=product % 7) for product in products],
        product_variants=[dict(id=product, product_id=product) for product in products],
        stock_levels=[dict(product_variant_id=product) for product in products],
    )


@pytest.fixture(scope="module")
def regulars_dir(tmp_path_factory):
    """Dataset with a few customers and large baskets."""
    return write_single_orders(tmp_path_factory.mktemp("regulars"), CUSTOMERS, WIDTH)


@pytest.fixture(scope="module")
def grown_dir(tmp_path_factory):
    """Dataset like ``regulars_dir`` with ``GROWTH_FACTOR`` times as many customers."""
    return write_single_orders(
        tmp_path_factory.mktemp("grown"), GROWTH_FACTOR * CUSTOMERS, WIDTH
    )


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Skewed dataset whose best sellers, bought by every customer, exceed a small partition."""
    return write_single_orders(
        tmp_path_factory.mktemp("crowd"), CROWD, CROWD_WIDTH, BEST_SELLERS
    )


@pytest.fixture
def shuffled_by(session_with, regulars_dir):
    """Return a function that runs a job and measures its shuffle files before Spark deletes them."""
    spark = session_with({"spark.sql.shuffle.partitions": 64})
    local_dir = Path(spark.conf.get("spark.local.dir"))

    def list_shuffle_files() -> set[Path]:
        return set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))

    def measure_shuffle_bytes(job: Callable[..., DataFrame]) -> int:
        existing_files = list_shuffle_files()
        file_sizes = {}
        is_done = False
        with ThreadPoolExecutor(1) as pool:
            row_count_future = pool.submit(
                lambda: len(job(spark, regulars_dir).toArrow())
            )
            while not is_done:
                is_done = bool(wait([row_count_future], timeout=0.2).done)
                for file in list_shuffle_files() - existing_files:
                    with suppress(FileNotFoundError):
                        file_sizes[file] = file.stat().st_size
        assert row_count_future.result() and file_sizes
        return sum(file_sizes.values())

    return measure_shuffle_bytes


@pytest.fixture
def small_lanes(monkeypatch):
    monkeypatch.setattr(overlap, "LANE_WORK", 50_000)
    monkeypatch.setattr(overlap, "core_count", lambda spark: 2)


@pytest.mark.parametrize(
    "job",
    [
        recommendations.cold_start_neighbors,
        recommendations.product_affinity_groups,
        recommendations.catalog_recommendations,
    ],
)
def test_only_neighbor_search_scans_purchases(spark, regulars_dir, monkeypatch, job):
    source_df = recommendations._purchases(Shop(spark, regulars_dir))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    purchases_df = source_df.mapInArrow(count_rows, source_df.schema)
    similarity.nearest_neighbors(recommend.as_edges(purchases_df), 5).collect()
    search_rows_read, rows_read.value = rows_read.value, 0

    monkeypatch.setattr(recommendations, "_purchases", lambda shop: purchases_df)
    assert job(spark, regulars_dir).collect()
    assert rows_read.value == search_rows_read > 0
