"""CSV ingestion jobs: infer a schema and load typed tables.

A *delivery* is a folder with one CSV file per table, each with a header row. The schema is
inferred from the first delivery.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillmark.files import HadoopFileSystem, is_hidden
from tillmark.functions.numbers import MONEY
from tillmark.operators.inference import file_audit
from tillmark.operators.records import CsvExport
from tillmark.plans.parallel import run_concurrently, union_all
from tillmark.plans.scratch import output_folder
from tillmark.sources import csv_tables, layouts
from tillmark.sources.csv_files import CsvFormatError, read_csv_files
from tillmark.sources.csv_tables import SchemaMismatchError, Delivery, refresh_tables
from tillmark.sources.schema_file import read_schema, write_schema
from tillmark.sources.warehouse import Warehouse, overwrite_table

log = logging.getLogger(__name__)

FIRST_DELIVERY = "initial"


def _list_deliveries(fs: HadoopFileSystem, csv_root: str) -> list[str]:
    return [name for name in fs.names(csv_root) if fs.is_folder(f"{csv_root}/{name}")]


def orders_csv_profile(spark: SparkSession, csv_path: str) -> DataFrame:
    """Profile the size, date range and min/max totals of a raw orders CSV without a schema."""
    money_cols = {name: col(name).cast(MONEY) for name in ("min_value", "max_value")}
    return csv_tables.profile_csv(spark, csv_path, "created_at", "total").withColumns(
        money_cols
    )


def generate_schema_ddl(
    spark: SparkSession, csv_dir: str, schema_file: str
) -> DataFrame:
    """Write a CREATE TABLE statement per CSV file in a folder, inferring types from all rows."""
    return write_schema(Delivery.of_folder(spark, csv_dir).column_types(), schema_file)


def load_csv_folder(
    spark: SparkSession, csv_dir: str, schema_file: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite all tables in a schema file from one delivery. On failure, no table changes."""
    schema = read_schema(spark, schema_file)
    root = output_folder(spark, out_dir, "delivery")
    return refresh_tables(Delivery.of_tables(spark, csv_dir, schema), schema, root)


def load_csv_folders(
    spark: SparkSession,
    csv_root: str,
    out_dir: str | None = None,
    baseline: str = FIRST_DELIVERY,
) -> DataFrame:
    """Load each delivery transactionally into its own warehouse, using the baseline schema.

    Returns (folder, table_name, outcome, row_count). A delivery with an invalid record is reported
    as ``rolled_back`` and its errors are logged. The remaining deliveries still load.
    """
    root = output_folder(spark, out_dir, "deliveries")
    baseline_dataset = Delivery.of_folder(spark, f"{csv_root}/{baseline}")
    write_schema(baseline_dataset.column_types(), f"{root}/schema.sql")
    schema = read_schema(spark, f"{root}/schema.sql")

    def get_dataset(folder: str) -> Delivery:
        if folder == baseline:
            return baseline_dataset
        return Delivery.of_tables(spark, f"{csv_root}/{folder}", schema)

    def load_delivery(folder: str) -> DataFrame:
        try:
            report = refresh_tables(get_dataset(folder), schema, f"{root}/{folder}")
        except (SchemaMismatchError, CsvFormatError) as error:
            log.warning("Rolled back %s: %s", folder, error)
            report = csv_tables.build_not_loaded_report(spark, schema, "rolled_back")
        return report.select(lit(folder).alias("folder"), "*")

    folders = _list_deliveries(HadoopFileSystem(spark), csv_root)
    return union_all(
        run_concurrently(spark, [partial(load_delivery, folder) for folder in folders])
    )


def load_invoices_typed(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``fiscal_invoices`` from its CSV export, preserving every digit of the keys."""
    df = csv_tables.load_csv_with_schema(spark, csv_path, layouts.FISCAL_INVOICES)
    return overwrite_table(
        df, output_folder(spark, out_dir, "invoices"), "fiscal_invoices"
    )


def load_stock_movements_typed(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``stock_movements`` from its CSV export, preserving free text verbatim."""
    df = csv_tables.load_csv_with_schema(spark, csv_path, layouts.STOCK_MOVEMENTS)
    return overwrite_table(
        df, output_folder(spark, out_dir, "movements"), "stock_movements"
    )


def read_loose_catalog(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read a folder of catalog exports, tolerating unescaped inch marks and unusual file names."""
    return csv_tables.load_folder(spark, csv_dir, layouts.CATALOG_EXPORT)


def archive_deliveries(
    spark: SparkSession, csv_root: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all raw deliveries to ``csv_files`` and ``csv_records`` and return a file audit.

    The archive is the input data folder for the jobs in ``tillmark.jobs.deliveries``.
    """
    fs = HadoopFileSystem(spark)
    file_paths = [
        f"{folder}/{name}"
        for folder in _list_deliveries(fs, csv_root)
        for name in fs.names(f"{csv_root}/{folder}", hidden=True)
        if name.lower().endswith(".csv") or not is_hidden(name)
    ]
    export = read_csv_files(spark, csv_root, file_paths, numbered=True)
    with Warehouse(
        spark, output_folder(spark, out_dir, "archive")
    ).transaction() as txn:
        archive = CsvExport(
            txn.replace("csv_files", export.files),
            txn.replace("csv_records", export.records),
        )
    return file_audit(archive)
