"""JSON reports: one small document per file, for a dashboard to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import ArrayType

from tillmark.files import HadoopFileSystem, escape_glob

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}

# Each document is built in a single task, so longer arrays raise an error by default.
MAX_LIST_LENGTH = 100_000


def build_json_array(
    df: DataFrame, order_by: str, max_rows: int = MAX_LIST_LENGTH
) -> DataFrame:
    """Build a report as a sorted JSON array of rows. The job fails if it exceeds ``max_rows``."""
    fields = ", ".join(
        [order_by, *[column for column in df.columns if column != order_by]]
    )
    array_sql = f"sort_array(collect_list(struct({fields})))"
    error_sql = "raise_error('Too many rows for a report; raise the limit or store them as a table')"
    document_sql = f"IF(count(*) > {max_rows}, {error_sql}, {array_sql}) AS document"
    return df.limit(max_rows + 1).selectExpr(document_sql)


def build_json_object(row_df: DataFrame, **nested: DataFrame) -> DataFrame:
    """Build a report as a JSON object: a single row's columns, then the named nested documents."""
    nested_fields = [document.scalar().alias(name) for name, document in nested.items()]
    return row_df.select(struct(*row_df.columns, *nested_fields).alias("document"))


def export_report(document: DataFrame, path: str) -> DataFrame:
    """Overwrite the UTF-8 JSON file at ``path`` and read it back as a DataFrame.

    Dates are written as ISO strings, decimals as numbers, and nulls are preserved. An object is
    read back as one row and an array as one row per element.
    """
    spark = document.sparkSession
    (json_text,) = document.select(to_json("document", JSON_OPTIONS)).first()
    HadoopFileSystem(spark).write_text(path, json_text + "\n")
    document_type = document.schema["document"].dataType
    row_type = (
        document_type.elementType
        if isinstance(document_type, ArrayType)
        else document_type
    )
    reader = spark.read.schema(row_type).options(mode="FAILFAST", **JSON_OPTIONS)
    return reader.json(escape_glob(path))
