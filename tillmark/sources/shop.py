"""Table readers for a retail chain's dataset."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.files import escape_glob
from tillmark.functions.dates import midnight
from tillmark.operators.lines import build_catalog, order_lines
from tillmark.operators.records import CsvExport
from tillmark.plans.joins import filter_by_key_bounds
from tillmark.plans.parallel import ensure_parallelism
from tillmark.sources import layouts
from tillmark.sources.warehouse import Warehouse

# Tables that have a different name in CSV exports.
EXPORT_NAMES = {"shop_orders": "orders"}


class Shop:
    """Reads tables from a folder of ``<table>.parquet`` paths or a warehouse loaded from CSV."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = escape_glob(str(data_dir).rstrip("/"))
        self._loaded = Warehouse(spark, str(data_dir))
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, which avoids a schema inference job."""
        if name not in self._opened:
            reader = self.spark.read.schema(layouts.TABLE_SCHEMAS[name])
            self._opened[name] = self._from_warehouse(name) or reader.parquet(
                self._path(name)
            )
        return self._opened[name]

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, for jobs that profile or copy it."""
        return self._from_warehouse(name) or self.spark.read.parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int = 0) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        reader = self.spark.readStream.schema(layouts.TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The braces make the path a glob, which can match either a single file or a folder.
        return reader.parquet(self._path(f"{{{name}}}"))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def _from_warehouse(self, name: str) -> DataFrame | None:
        for stored_name in (name, EXPORT_NAMES.get(name)):
            if stored_name in self._loaded:
                return self._loaded.read(stored_name)
        return None

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def variants(self) -> DataFrame:
        return self.table("product_variants")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    def product_lines(self, *order_columns: str) -> DataFrame:
        """Return order lines that match a variant, even if its product record is missing."""
        return order_lines(
            self.orders, self.items, build_catalog(self.variants), *order_columns
        )

    def product_lines_since(self, start_date: date, *order_columns: str) -> DataFrame:
        """Return ``product_lines`` for orders placed on or after a recent ``start_date``."""
        orders = self.orders.filter(f"placed_at >= {midnight(start_date)}")
        items = filter_by_key_bounds(self.items, "order_id", orders, "id")
        return order_lines(orders, items, build_catalog(self.variants), *order_columns)

    def category_lines(self, *order_columns: str) -> DataFrame:
        """Return order lines that match a product, even if its category record is missing."""
        catalog = build_catalog(self.variants, self.products)
        return order_lines(self.orders, self.items, catalog, *order_columns)

    def archive(self, *file_paths: str) -> CsvExport:
        """Return the raw data in ``csv_files`` and ``csv_records``, optionally filtered by path."""
        export = CsvExport(self.table("csv_files"), self.table("csv_records"))
        if file_paths:
            export = export.only(*file_paths)
        return CsvExport(export.files, ensure_parallelism(export.records))


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Create or replace a temporary view for each DataFrame, for use in SQL queries."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
