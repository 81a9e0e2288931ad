"""Tests for query plans: predicate pushdown, skew handling and scratch storage."""

from __future__ import annotations

import os
import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc

from tests.compare import assert_same_rows
from tillmark.jobs import demand, loyalty, sales
from tillmark.operators.baskets import order_baskets
from tillmark.operators.lines import order_lines
from tillmark.plans import joins
from tillmark.plans.literal import collect_bounded
from tillmark.plans.parallel import run_concurrently
from tillmark.plans.ranking import running_sum
from tillmark.plans.scratch import materialize, release, scratch_scope, shared_root

# Simulate large inputs: disable broadcast joins and lower the partition size thresholds to 20 KB.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture(params=["0", "64m"], ids=["sort_joins", "hash_joins"])
def numbers(request, session_with):
    hash_join_conf = {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": request.param
    }
    return session_with(CLUSTER_LIKE_CONF | hash_join_conf).range(
        90_000, numPartitions=8
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        loyalty.loyal_customers,
        loyalty.loyal_customers_history,
        sales.store_weekday_extremes,
        demand.catalog_demand_series,
        demand.trend_smoothing_forecast,
    ],
)
def test_core_jobs_avoid_python_udfs_and_cross_joins(spark, sample_dir, plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow", plan_of(job(spark, sample_dir))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(sales.weekday_sales(spark, sample_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(channel,pos\)", plan)
    plan = plan_of(loyalty.loyal_customers(spark, sample_dir))
    assert "ReadSchema: struct<order_id:bigint,product_variant_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan
    plan = plan_of(demand.stock_cover(spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(placed_at,", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(order_id,", plan)


def test_hot_order_and_variant_keys_use_skew_joins(numbers, plan_of):
    items = numbers.selectExpr(
        "id",
        "IF(id % 3 = 0, 1, pmod(hash(id), 90000)) AS order_id",
        "IF(id % 3 = 1, 1, pmod(hash(-id), 90000)) AS product_variant_id",
        "1 AS quantity",
    )
    variants = numbers.selectExpr("id AS product_variant_id", "id AS product_id")
    basket_count = order_baskets(order_lines(numbers, items, variants)).selectExpr(
        "count(*)"
    )
    basket_count.collect()
    assert plan_of(basket_count, "simple").count("Join(skew=true)") == 2


def test_order_lines_shuffles_orders_once(numbers, plan_of):
    items = numbers.selectExpr(
        "-id AS order_id", "id % 9 AS product_variant_id", "1 AS quantity"
    )
    orders = numbers.selectExpr("id DIV 2 AS id")
    variants = items.select("product_variant_id")
    plan = plan_of(order_lines(orders, items, variants), "simple")
    assert (
        plan.count("Exchange hashpartitioning(order_id") == 2
        and "Aggregate" not in plan
    )


def test_joining_hot_key_to_its_count_uses_skew_join(numbers, plan_of):
    df = numbers.selectExpr("IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload")
    with_counts = df.join(joins.count_by_key(df, "key", "size"), "key")
    max_values = with_counts.selectExpr("max(size)", "max(payload)")
    assert max_values.collect()[0][0] == 30_000
    assert "Join(skew=true)" in plan_of(max_values, "simple")


@pytest.mark.parametrize("limit", [1, 10])
def test_key_filter_returns_same_rows_above_and_below_literal_limit(
    frame, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_LITERAL_KEYS", limit)
    df = frame("key int", *zip([1, 1, 2, 3]))
    keys = frame("key int", *zip([1, 1, 3, 9]))
    assert_same_rows(
        joins.filter_by_keys_with_pushdown(df, keys, "key"), zip([1, 1, 3])
    )


def test_running_sum_accumulates_across_range_partitions(session_with):
    spark = session_with({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(300).selectExpr("id % 10 = 0 AS is_rare", "id")
    expected = []
    for is_rare in (False, True):
        ids = [i for i in reversed(range(300)) if (i % 10 == 0) == is_rare]
        expected += [
            (is_rare, i, cumsum, sum(ids)) for i, cumsum in zip(ids, accumulate(ids))
        ]
    result = running_sum(df, "so_far", col("id"), [desc("id")], ["is_rare"])
    assert_same_rows(result, expected)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3)) == 3
    with pytest.raises(ValueError, match="at most 3"):
        collect_bounded(spark.range(4), 3)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3, numPartitions=1))
    (file_path,) = materialized.inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_tables_are_deleted_on_release_or_scope_exit(spark, sample_dir):
    def list_scratch_dirs():
        return set(os.listdir(shared_root(spark)))

    before = list_scratch_dirs()
    source = spark.read.parquet(f"{sample_dir}/categories.parquet")
    release(materialize(source), source)
    with scratch_scope():
        run_concurrently(spark, [lambda: materialize(source)])
        assert len(list_scratch_dirs() - before) == 1
    assert list_scratch_dirs() == before and not source.isEmpty()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
