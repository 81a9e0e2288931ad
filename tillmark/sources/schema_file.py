"""Read and write a dataset's schema as a file of CREATE TABLE statements."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillmark.files import HadoopFileSystem
from tillmark.functions.value_forms import TYPE_BITS, TEXT
from tillmark.operators.inference import create_table_statements
from tillmark.plans.literal import create_local_df


class SqlColumn(NamedTuple):
    name: str
    sql_type: str
    nullable: bool


Schema = Mapping[str, Sequence[SqlColumn]]

_DDL_ENTRY_PATTERN = re.compile(
    r'(?P<table>CREATE TABLE )?"(?P<name>(?:[^"]|"")*)" *(?P<type>\w*)(?P<required> +NOT NULL)?'
)


def write_schema(column_types: DataFrame, schema_file: str) -> DataFrame:
    """Write one DDL statement per file in name order; return (file_path, table_name, ..., ddl)."""
    spark = column_types.sparkSession
    catalog = create_table_statements(column_types)
    statements = sorted(catalog.collect())
    HadoopFileSystem(spark).write_text(
        schema_file, "\n".join(f"{row.ddl}\n" for row in statements)
    )
    return create_local_df(spark, statements, catalog.schema)


def read_schema(spark: SparkSession, schema_file: str) -> Schema:
    """Parse the table definitions in a file written by ``write_schema``.

    The file may have been edited by hand, e.g. to keep an identifier with leading zeros as TEXT.
    """
    schema: dict[str, list[SqlColumn]] = {}
    columns: list[SqlColumn] = []
    for entry in _DDL_ENTRY_PATTERN.finditer(
        HadoopFileSystem(spark).read_text(schema_file)
    ):
        name = entry["name"].replace('""', '"')
        if entry["table"]:
            columns = schema[name] = []
        elif entry["type"] in (*TYPE_BITS, TEXT):
            columns.append(SqlColumn(name, entry["type"], not entry["required"]))
        else:
            raise ValueError(f"Column {name!r} in {schema_file} has no supported type")
    return schema
