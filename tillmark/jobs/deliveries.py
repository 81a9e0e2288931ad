"""Jobs that profile and compare raw CSV deliveries.

These jobs read the delivery archive (the ``csv_files`` and ``csv_records`` tables), where each
file is identified by ``<delivery>/<file name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillmark.jobs.ingest import FIRST_DELIVERY
from tillmark.operators import inference, records
from tillmark.plans.scratch import output_folder
from tillmark.sources import layouts
from tillmark.sources.shop import Shop
from tillmark.sources.warehouse import Warehouse


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw files are usable, and how many of their records have a wrong field count."""
    return inference.file_audit(Shop(spark, data_dir).archive())


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and nullability of each CSV column from all of its values."""
    return inference.infer_column_types(Shop(spark, data_dir).archive())


def schema_drift(
    spark: SparkSession, data_dir: str, baseline: str = FIRST_DELIVERY
) -> DataFrame:
    """Detect schema drift between the baseline delivery and later deliveries."""
    return inference.schema_drift(infer_column_types(spark, data_dir), baseline)


def numeric_storage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List numeric-looking CSV columns and flag those where a numeric cast would be lossy."""
    return inference.infer_numeric_storage(Shop(spark, data_dir).archive())


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: blank and distinct counts, max length and most frequent value."""
    return inference.column_profile(Shop(spark, data_dir).archive())


def approx_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column to suggest keys missing from the schema."""
    return inference.key_candidates(Shop(spark, data_dir).archive())


def discover_foreign_keys(
    spark: SparkSession, data_dir: str, folder: str = FIRST_DELIVERY
) -> DataFrame:
    """Infer candidate foreign keys that a delivery's schema does not declare."""
    export = Shop(spark, data_dir).archive()
    in_delivery = col("file_path").startswith(f"{folder}/")
    delivery = records.CsvExport(
        export.files.filter(in_delivery), export.records.filter(in_delivery)
    )
    return inference.infer_foreign_keys(delivery)


def load_orders_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_path: str = "manual/orders.csv",
) -> DataFrame:
    """Split a manually edited orders file into the ``orders`` and ``orders_quarantine`` tables.

    Both tables are overwritten in one transaction. Returns the load outcome of each record.
    """
    export = Shop(spark, data_dir).archive(file_path)
    valid_df, invalid_df = records.split_valid_invalid(
        export.records, layouts.ORDERS, "record_id"
    )
    with Warehouse(spark, output_folder(spark, out_dir, "orders")).transaction() as txn:
        valid_df = txn.replace("orders", valid_df)
        invalid_df = txn.replace("orders_quarantine", invalid_df)
    return (
        valid_df.withColumn("outcome", lit(records.LOADED))
        .unionByName(invalid_df, allowMissingColumns=True)
        .select("record_id", "outcome", "column_name", "id", "total")
    )


def orders_reload_diff(
    spark: SparkSession,
    data_dir: str,
    old_path: str = "initial/orders.csv",
    new_path: str = "followup/orders.csv",
) -> DataFrame:
    """Find orders added, removed or changed between two full exports. Fails on invalid records."""
    shop = Shop(spark, data_dir)
    old_orders, new_orders = (
        records.parse_records_strict(
            shop.archive(path).records, layouts.ORDERS, "record_id"
        )
        for path in (old_path, new_path)
    )
    return records.diff_exports(old_orders, new_orders, "id", "total")
