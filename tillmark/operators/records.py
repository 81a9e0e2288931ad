"""Parse CSV records into typed rows by column position, without data cleaning.

An unquoted empty field is null and a quoted one is an empty string. Strings are preserved as is;
other values are trimmed of whitespace and must be valid for their column's type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    expr,
    get,
    inline_outer,
    lit,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import DecimalType, StructField, StructType

from tillmark.functions.csv_fields import split_record
from tillmark.functions.text import identifier
from tillmark.functions.value_forms import MAX_DECIMAL_DIGITS, cast_field
from tillmark.plans.ranking import top_k
from tillmark.plans.scratch import materialize

LOADED = "loaded"
_IS_LOADED = f"outcome = '{LOADED}'"


@dataclass(frozen=True)
class CsvExport:
    """CSV ``files`` as (file_path, header) and their ``records`` as (record_id, file_path, body).

    Keeping records as raw text lets one job profile or validate files with any schema, and
    preserves rejected records verbatim. The header of an empty file is null. Record ids define
    the order within a file.
    """

    files: DataFrame
    records: DataFrame

    def only(self, *file_paths: str) -> CsvExport:
        """Return the export filtered to the given file paths."""
        is_selected = col("file_path").isin(*file_paths)
        return CsvExport(
            self.files.filter(is_selected), self.records.filter(is_selected)
        )


def _value_names(schema: StructType) -> list[str]:
    return [f"value_{i}" for i in range(len(schema))]


def _typed_value_sql(field: str, column: StructField) -> str:
    """Build SQL to cast a field, enforcing any ``below`` magnitude limit before rounding."""
    value = cast_field(field, column.dataType)
    if limit := column.metadata.get("below"):
        max_scale_type = DecimalType(
            MAX_DECIMAL_DIGITS, MAX_DECIMAL_DIGITS - len(str(limit))
        )
        return f"IF(abs({cast_field(field, max_scale_type)}) < {limit}, {value}, NULL)"
    return value


def _with_typed_values(records: DataFrame, schema: StructType) -> DataFrame:
    """Add the raw ``fields`` and one typed value per column, null where the field is invalid."""
    value_exprs = [
        f"{_typed_value_sql(f'get(fields, {i})', column)} AS value_{i}"
        for i, column in enumerate(schema)
    ]
    return records.selectExpr("*", f"{split_record('body')} AS fields").selectExpr(
        "*", *value_exprs
    )


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse records into typed rows without validation; missing or invalid values become null."""
    return (
        _with_typed_values(records, schema)
        .selectExpr(*_value_names(schema))
        .toDF(*schema.names)
    )


def validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed ``row``, the validation ``outcome`` and the failing ``column_name``, if any.

    The outcome is ``wrong_width`` if the field count differs from the schema. Otherwise the first
    invalid field determines it: ``missing_value`` for a null in a non-nullable column, or
    ``bad_value``. Valid records get ``loaded``.
    """
    error_cases = " ".join(
        f"WHEN value_{i} IS NULL AND NOT ({column.nullable} AND get(fields, {i}) = '') THEN {i}"
        for i, column in enumerate(schema)
    )
    first_error_index = (
        f"CASE WHEN size(fields) != {len(schema)} THEN -1 {error_cases} END"
    )
    outcome = f"""CASE
        WHEN fault IS NULL THEN '{LOADED}'
        WHEN fault < 0 THEN 'wrong_width'
        WHEN get(fields, fault) = '' THEN 'missing_value'
        ELSE 'bad_value'
    END"""
    validation_result = struct(
        struct(*_value_names(schema)).cast(schema.toNullable()).alias("row"),
        expr(outcome).alias("outcome"),
        get(lit(schema.names), "fault").alias("column_name"),
    )
    # Spark pushes a filter below a projection by copying its expressions, which would parse each
    # record repeatedly. A generator blocks that pushdown, even if it emits only one row.
    return (
        _with_typed_values(records, schema)
        .selectExpr("*", f"{first_error_index} AS fault")
        .select(*records.columns, inline_outer(array(validation_result)))
    )


def split_valid_invalid(
    records: DataFrame, schema: StructType, *keep_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split records into valid typed rows and rejected records with their raw text and reason.

    The typed rows start with the record columns in ``keep_cols``. Each record is parsed only once.
    """
    body_if_invalid = expr(f"IF({_IS_LOADED}, NULL, body)")
    validated = materialize(
        validate_records(records, schema).withColumn("body", body_if_invalid)
    )
    valid = validated.filter(_IS_LOADED).select(*keep_cols, "row.*")
    return valid, validated.filter(f"NOT {_IS_LOADED}").drop("row")


def parse_records_strict(
    records: DataFrame, schema: StructType, *keep_cols: str
) -> DataFrame:
    """Parse records into typed rows, failing the job with details of the first invalid record."""
    message = "concat_ws(': ', file_path, concat_ws(' in column ', outcome, column_name), body)"
    valid_or_raise = f"IF({_IS_LOADED}, true, raise_error({message}))"
    return (
        validate_records(records, schema)
        .filter(valid_or_raise)
        .select(*keep_cols, "row.*")
    )


def diff_exports(old: DataFrame, new: DataFrame, key: str, measure: str) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed`` between two typed exports.

    Both must have a ``record_id``, which is used to deduplicate them to the last record per key.
    """
    names = [column for column in old.columns if column not in (key, "record_id")]
    quoted_names = [identifier(name) for name in names]

    def get_latest_records(df: DataFrame, alias: str) -> DataFrame:
        latest = top_k(df, 1, [desc("record_id")], [key])
        return latest.selectExpr(key, f"struct({', '.join(quoted_names)}) AS {alias}")

    matches = expr(
        f"array({', '.join(f'old.{name} <=> new.{name}' for name in quoted_names)})"
    )
    changed_names = zip_with(
        lit(names), matches, lambda name, equal: when(~equal, name)
    )
    change = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    changed_columns = when(col("change") == "changed", array_join(changed_names, ","))
    return (
        get_latest_records(old, "old")
        .join(get_latest_records(new, "new"), key, "full")
        .filter("NOT old <=> new")
        .withColumn("change", expr(change))
        .withColumn("changed_columns", changed_columns)
        .selectExpr(
            key,
            "change",
            "changed_columns",
            f"old.{measure} AS old_{measure}",
            f"new.{measure} AS new_{measure}",
        )
    )
