"""Parquet tables with atomic multi-table transactions.

Every write goes to a new folder. A small versioned manifest, written last, lists each table's
folders, so a failed run leaves existing tables intact and readers never see a partial commit.
Nothing is ever deleted: folders not referenced by the latest manifest can be cleaned up later.
Concurrent writers may modify different tables. If two modify the same table, the later commit fails.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from tillmark.files import HadoopFileSystem, escape_glob
from tillmark.functions.text import identifier
from tillmark.plans.parallel import union_all
from tillmark.plans.ranking import top_k

# Each upsert adds a change folder. At the folder limit, they are compacted into one folder, or into
# the base table if they exceed this fraction of its size.
MAX_CHANGE_FOLDERS = 8
MAX_CHANGE_SHARE = 0.1

MAX_APPENDED_FOLDERS = 16

# A table's manifest entry: its "schema", base "folders", and the "changes" merged on read by "key".
ManifestEntry = dict[str, Any]


class ConstraintError(ValueError):
    """A table violates a NOT NULL or unique constraint and was not committed."""


class Snapshot:
    """The tables in one manifest, and the metadata (``notes``) committed with them."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    @property
    def tables(self) -> dict[str, ManifestEntry]:
        return self.manifest["tables"]

    @property
    def names(self) -> list[str]:
        return sorted(self.tables)

    @property
    def notes(self) -> dict[str, Any]:
        return self.manifest["notes"]

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows. Later transactions do not affect the returned DataFrame."""
        if name not in self:
            raise KeyError(f"No table {name!r} in {self.root}")
        table = self.tables[name]
        base = self._scan(table, table["folders"])
        if not table["changes"]:
            return base
        changes = self._changed_rows(table)
        current = base.join(changes, table["key"], "left_anti").unionByName(changes)
        return _align_columns(current, base.columns)

    def read_versions(self, name: str) -> DataFrame:
        """Scan a table without a join, including superseded row versions not yet compacted."""
        table = self.tables[name]
        return self._scan(table, [*table["folders"], *table["changes"]])

    def _changed_rows(self, table: ManifestEntry) -> DataFrame:
        """Return the latest row for each key in a table's change folders."""
        changes = [self._scan(table, [folder]) for folder in table["changes"]]
        if len(changes) == 1:
            return changes[0]
        combined = union_all(
            df.withColumn("_nth", lit(i)) for i, df in enumerate(changes)
        )
        return top_k(combined, 1, [desc("_nth")], table["key"], "_rank").drop(
            "_nth", "_rank"
        )

    def _scan(self, table: ManifestEntry, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        paths = [escape_glob(f"{self.root}/{folder}") for folder in folders]
        return _align_columns(
            self.spark.read.schema(schema).parquet(*paths), schema.names
        )


class Transaction(Snapshot):
    """A set of uncommitted changes that are visible to the transaction's own reads."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **write_options: str,
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and return the stored result."""
        self._define(
            name, rows.schema, [self._write(name, rows, partition_by, **write_options)]
        )
        return self.read(name)

    def replace_checked(
        self,
        name: str,
        rows: DataFrame,
        not_null: Sequence[str] = (),
        unique: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table, checking constraints on the written files to avoid recomputation."""
        stored = self.replace(name, rows, partition_by)
        check_constraints(stored, not_null, unique)
        return stored

    def clear(self, name: str, schema: StructType) -> None:
        """Create an empty table, or truncate an existing one."""
        self._define(name, schema, [])

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to a table that is never upserted, compacting small folders as needed."""
        folders = self.tables[name]["folders"] if name in self else []
        if len(folders) >= MAX_APPENDED_FOLDERS:
            fs = HadoopFileSystem(self.spark)
            num_to_compact = len(folders) // 2 + 1
            by_size = sorted(
                folders, key=lambda folder: fs.size(f"{self.root}/{folder}")
            )
            compacted = self._write(
                name, self._scan(self.tables[name], by_size[:num_to_compact])
            )
            folders = [*by_size[num_to_compact:], compacted]
        self._define(name, rows.schema, [*folders, self._write(name, rows)])

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``rows`` by ``key`` and return the newly written rows.

        The key must be unique and non-null. Only the given rows are written, so cost scales with
        the change rather than the table. Files are sorted by key to enable data skipping.
        """
        rows = rows.sortWithinPartitions(*key)
        if name not in self:
            return self.replace(name, rows)
        if len(self.tables[name]["changes"]) >= MAX_CHANGE_FOLDERS:
            self._merge_changes(name)
        table = self.tables[name]
        folder = self._write(name, rows)
        entry_updates = {"key": list(key), "changes": [*table["changes"], folder]}
        self.tables[name] = table | entry_updates
        return self._scan(table, [folder])

    def _merge_changes(self, name: str) -> None:
        table = self.tables[name]
        fs = HadoopFileSystem(self.spark)
        base_size, change_size = (
            sum(fs.size(f"{self.root}/{folder}") for folder in table[field])
            for field in ("folders", "changes")
        )
        if change_size > MAX_CHANGE_SHARE * base_size:
            self.replace(name, self.read(name).orderBy(*table["key"]))
        else:
            compacted = self._write(
                name, self._changed_rows(table).orderBy(*table["key"])
            )
            self.tables[name] = table | {"changes": [compacted]}

    def _define(self, name: str, schema: StructType, folders: list[str]) -> None:
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "changes": [],
        }

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> str:
        folder = f"tables/{name}/{uuid4().hex}"
        writer = rows.write.options(**options)
        writer.parquet(f"{self.root}/{folder}", partitionBy=list(partition_by) or None)
        return folder


class Warehouse(Snapshot):
    """The tables under a root folder, as of this instance's creation or its latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self._files = HadoopFileSystem(spark)
        self._manifests = f"{root.rstrip('/')}/manifests"
        super().__init__(spark, root.rstrip("/"), self._newest_manifest())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage changes and commit them when the block exits without an error."""
        base = self.manifest
        staged = {section: dict(base[section]) for section in ("tables", "notes")}
        yield Transaction(self.spark, self.root, staged)
        while True:
            # If a concurrent writer commits the next version first, retry on top of it.
            with suppress(FileExistsError):
                self._publish(base, staged)
                break

    def _publish(self, base: dict[str, Any], staged: dict[str, Any]) -> None:
        manifest = self._newest_manifest()
        for section, entries in staged.items():
            for name, entry in entries.items():
                if entry == base[section].get(name):
                    continue
                if manifest[section].get(name) != base[section].get(name):
                    raise RuntimeError(
                        f"{name!r} in {self.root} was changed by another writer"
                    )
                manifest[section][name] = entry
        manifest["version"] += 1
        path = f"{self._manifests}/{manifest['version']:012d}.json"
        self._files.write_text(path, json.dumps(manifest), replace=False)
        self.manifest = manifest

    def _newest_manifest(self) -> dict[str, Any]:
        versions = self._files.names(self._manifests)
        if not versions:
            return {"version": 0, "tables": {}, "notes": {}}
        return json.loads(self._files.read_text(f"{self._manifests}/{versions[-1]}"))


def _align_columns(rows: DataFrame, names: list[str]) -> DataFrame:
    return rows if rows.columns == names else rows.selectExpr(*map(identifier, names))


def check_constraints(
    rows: DataFrame, not_null: Sequence[str] = (), unique: Sequence[str] = ()
) -> None:
    """Raise ``ConstraintError`` on a null in a required column or a duplicate key."""
    checks = {
        f"null in {name}": f"count_if({identifier(name)} IS NULL)" for name in not_null
    }
    if unique:
        key = ", ".join(map(identifier, unique))
        checks[f"repeated ({', '.join(unique)})"] = (
            f"count(*) - count(DISTINCT struct({key}))"
        )
    if not checks:
        return
    counts = rows.selectExpr(*checks.values()).first()
    if violations := [
        f"{label}: {count} rows" for label, count in zip(checks, counts) if count
    ]:
        raise ConstraintError("; ".join(violations))


def overwrite_table(
    rows: DataFrame,
    root: str,
    name: str,
    *,
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a table if ``rows`` satisfy the constraints, and return the stored result."""
    with Warehouse(rows.sparkSession, root).transaction() as txn:
        return txn.replace_checked(name, rows, not_null, unique, partition_by)
