"""Tests for atomic multi-table commits in the warehouse."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same_rows
from tillmark.files import HadoopFileSystem
from tillmark.plans.joins import prune_by_key_ranges
from tillmark.sources import warehouse
from tillmark.sources.warehouse import ConstraintError, Warehouse, overwrite_table

SCHEMA = "value string, id int"


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "house [1]")


def test_uncommitted_changes_are_isolated_and_rolled_back_on_failure(
    spark, frame, root
):
    overwrite_table(frame(SCHEMA, ("old", 1)), root, "a")
    with pytest.raises(InterruptedError), Warehouse(spark, root).transaction() as txn:
        txn.replace("a", frame(SCHEMA, ("new", 1)))
        txn.replace("b", frame(SCHEMA, ("new", 2)))
        assert_same_rows(txn.read("a"), [("new", 1)])
        assert_same_rows(Warehouse(spark, root).read("a"), [("old", 1)])
        raise InterruptedError
    assert Warehouse(spark, root).names == ["a"]
    assert_same_rows(Warehouse(spark, root).read("a"), [("old", 1)])


def test_reader_keeps_snapshot_after_overwrite(frame, root):
    snapshot_df = overwrite_table(frame(SCHEMA, ("old", 1)), root, "a")
    overwrite_table(frame(SCHEMA, ("new", 1)), root, "a")
    assert_same_rows(snapshot_df, [("old", 1)])


@pytest.mark.parametrize(("share", "is_rewritten"), [(0.1, True), (100, False)])
def test_upsert_keeps_latest_value_per_key(
    spark, frame, root, monkeypatch, share, is_rewritten
):
    monkeypatch.setattr(warehouse, "MAX_CHANGE_SHARE", share)
    monkeypatch.setattr(warehouse, "MAX_CHANGE_FOLDERS", 3)
    rng = random.Random(1)
    store = Warehouse(spark, root)
    expected = {}
    base_folders = set()
    for batch_id in range(7):
        updates = {
            key: rng.choice([None, str(batch_id)]) for key in rng.sample(range(8), 3)
        }
        expected |= updates
        with store.transaction() as txn:
            txn.upsert("a", frame(SCHEMA, *zip(updates.values(), updates)), ["id"])
        assert_same_rows(store.read("a"), zip(expected.values(), expected))
        assert len(store.tables["a"]["changes"]) <= 3
        base_folders.update(store.tables["a"]["folders"])
    assert (len(base_folders) > 1) == is_rewritten


def test_repeated_appends_stay_within_folder_limit(spark, frame, root):
    store = Warehouse(spark, root)
    for row_id in range(50):
        with store.transaction() as txn:
            txn.append("a", frame(SCHEMA, ("x", row_id)))
        assert len(store.tables["a"]["folders"]) <= warehouse.MAX_APPENDED_FOLDERS
    assert_same_rows(store.read("a"), [("x", row_id) for row_id in range(50)])


def test_key_range_pruning_limits_rows_scanned(spark, frame, root):
    with Warehouse(spark, root).transaction() as txn:
        stored_df = txn.upsert("a", spark.range(800_000, numPartitions=8), ["id"])
    pruned_df = prune_by_key_ranges(stored_df, frame("id long", (5,), (799_000,)), "id")
    assert_same_rows(pruned_df, [(5,), (799_000,)])
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 200_000


def test_concurrent_commits_do_not_overwrite_a_version(spark, frame, root, monkeypatch):
    slow_writer = Warehouse(spark, root)
    original_write_text = HadoopFileSystem.write_text

    def write_after_concurrent_commit(*args, **kwargs):
        monkeypatch.undo()
        overwrite_table(frame(SCHEMA), root, "quick")
        original_write_text(*args, **kwargs)

    monkeypatch.setattr(HadoopFileSystem, "write_text", write_after_concurrent_commit)
    with slow_writer.transaction() as txn:
        txn.replace("slow", frame(SCHEMA))
    assert Warehouse(spark, root).names == ["quick", "slow"]


def test_concurrent_writers_conflict_only_on_same_table(spark, frame, root):
    first_writer, second_writer, third_writer = (
        Warehouse(spark, root) for _ in range(3)
    )
    for writer, table in ((first_writer, "a"), (second_writer, "b")):
        with writer.transaction() as txn:
            txn.replace(table, frame(SCHEMA))
    assert second_writer.names == ["a", "b"]
    with pytest.raises(
        RuntimeError, match="another writer"
    ), third_writer.transaction() as txn:
        txn.replace("a", frame(SCHEMA))


@pytest.mark.parametrize(
    ("rows", "message"),
    [([(None, 1)], "null in value: 1"), ([("a", 1), ("b", 1)], r"repeated \(id\): 1")],
)
def test_constraint_violation_leaves_table_unchanged(spark, frame, root, rows, message):
    constraints = {"not_null": ["value"], "unique": ["id"]}
    overwrite_table(frame(SCHEMA, ("old", 1)), root, "a", **constraints)
    with pytest.raises(ConstraintError, match=message):
        overwrite_table(frame(SCHEMA, *rows), root, "a", **constraints)
    assert_same_rows(Warehouse(spark, root).read("a"), [("old", 1)])


def test_partitioned_table_preserves_schema_and_values(frame, root):
    rows = [("007", 1), ("a/b", 2)]
    assert_same_rows(
        overwrite_table(frame(SCHEMA, *rows), root, "a", partition_by=["value"]), rows
    )
