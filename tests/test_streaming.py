"""Streams reach the batch result whatever the batches, the order of arrival and the stops."""

from __future__ import annotations

import os
import random
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql
from tests.shops import append_rows, make_edge_case_tables, write_shop
from tillmark.plans.scratch import shared_root
from tillmark.session import STATE_STORE_SETTINGS
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming import jobs, jobs_sql

STREAMED_TABLES = {
    jobs.stream_csv_ingest: ["csv_records"],
    jobs.stream_column_types: ["csv_records"],
    jobs.stream_order_status: ["order_feed"],
    jobs.stream_daily_store_sales: ["shop_orders"],
    jobs.stream_loyal_candidates: ["order_items"],
    jobs.stream_demand_surges: ["order_items"],
    jobs.stream_order_payment_match: ["shop_orders", "payments"],
}


def make_failing_transaction(moment):
    """A transaction that fails just before it is published, or just after."""
    real = Warehouse.transaction

    @contextmanager
    def transaction(warehouse):
        with real(warehouse) as staged:
            yield staged
            if moment == "before":
                raise InterruptedError
        raise InterruptedError

    return transaction


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_shuffled_arrivals_with_stops(spark, odd_dir, tmp_path, monkeypatch, job):
    tables = make_edge_case_tables()
    arriving = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    for rows in arriving.values():
        random.Random(8).shuffle(rows)
    data_dir = write_shop(tmp_path / "in", **tables)
    out_dir = str(tmp_path / "out")

    def arrive(batch):
        for name, rows in arriving.items():
            append_rows(data_dir, name, rows[batch::3])

    for batch, moment in enumerate(["before", "after"]):
        arrive(batch)
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "transaction", make_failing_transaction(moment))
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job(spark, data_dir, out_dir)
    arrive(2)
    result = job(spark, data_dir, out_dir, files_per_batch=1)

    expected = getattr(jobs_sql, job.__name__.upper())
    assert_matches_sql(result, expected, odd_dir)
    assert_matches_sql(job(spark, data_dir, out_dir), expected, odd_dir)


@pytest.mark.parametrize("job", [jobs.stream_csv_ingest, jobs.stream_order_status])
def test_a_stream_may_start_before_its_first_file(spark, odd_dir, tmp_path, job):
    (table,) = STREAMED_TABLES[job]
    (tmp_path / f"{table}.parquet").mkdir()
    assert job(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
    append_rows(tmp_path, table, make_edge_case_tables()[table])
    result = job(spark, str(tmp_path), f"{tmp_path}/out")
    assert_matches_sql(result, getattr(jobs_sql, job.__name__.upper()), odd_dir)


def test_a_stream_that_lost_its_progress_does_not_start_over(spark, odd_dir, tmp_path):
    with Warehouse(spark, str(tmp_path)).transaction() as staged:
        staged.notes["monthly_demand_batches"] = 3
    with pytest.raises(FileNotFoundError, match="is gone"):
        jobs.stream_demand_surges(spark, odd_dir, str(tmp_path))


def test_a_quantity_is_judged_by_its_size_before_rounding(spark, tmp_path):
    def record(quantity):
        body = f"1,1,1,in,{quantity},,,,,2024-1-1 0:0:0,2024-1-1 0:0:0"
        return dict(file_path="a/stock_movements.csv", body=body)

    data_dir = write_shop(
        tmp_path, csv_records=[record("999999999.9996"), record("-1e9")]
    )
    working = set(os.listdir(shared_root(spark)))
    found = jobs.stream_csv_ingest(spark, data_dir, f"{tmp_path}/out").first()
    assert (found.loaded_count, found.rejected_count, found.net_quantity) == (
        1,
        1,
        10**9,
    )
    assert set(os.listdir(shared_root(spark))) == working


def test_copies_are_remembered_once_and_on_disk(spark, odd_dir, tmp_path):
    session = spark.newSession()
    for key in STATE_STORE_SETTINGS:
        session.conf.unset(key)
    jobs.stream_daily_store_sales(session, odd_dir, str(tmp_path))
    state = tmp_path / "progress" / "store_sales" / "state"
    assert sorted(os.listdir(state)) == ["0", "1"] and any(state.rglob("*.changelog"))
