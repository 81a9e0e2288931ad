"""Schema inference and column profiling for raw CSV files, based on a full scan.

Each operator explodes records into one row per value and aggregates per column, so a single job
covers all files and shuffles only a few numbers per column and task. Records whose field count
differs from the header's are skipped.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, format_string

from tillmark.functions import value_forms as forms
from tillmark.functions.csv_fields import (
    field_count,
    file_name,
    is_csv,
    split_record,
    table_name,
    unquote,
)
from tillmark.functions.numbers import ratio
from tillmark.functions.text import quote_identifier, strip
from tillmark.functions.windows import over
from tillmark.operators.records import CsvExport
from tillmark.operators.sketches import distinct_sketch
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import splittable
from tillmark.plans.scratch import materialize

COLUMN_KEY = ["file_path", "position"]

# Sentinel position used to count records with the wrong number of fields.
RAGGED_POSITION = 0

# Default type and nullability for a column with no values.
EMPTY_COLUMN_DEFAULTS = {"sql_type": forms.TEXT, "nullable": True}

# Type used to compare and sum numbers before the column's precision and scale are known.
RANGE_DECIMAL_TYPE = "decimal(28,10)"


def _filter_csv_with_header(files: DataFrame) -> DataFrame:
    return files.filter(f"{is_csv('file_path')} AND header IS NOT NULL")


def header_widths(files: DataFrame) -> DataFrame:
    """Return (file_path, width) for the CSV files that have a header."""
    return _filter_csv_with_header(files).selectExpr(
        "file_path", f"{field_count('header')} AS width"
    )


def header_columns(files: DataFrame) -> DataFrame:
    """Return (file_path, position, column_name) for the CSV files that have a header."""
    return (
        _filter_csv_with_header(files)
        .selectExpr("file_path", f"posexplode({split_record('header')}) AS (at, field)")
        .selectExpr(
            "file_path", "at + 1 AS position", f"{unquote('field')} AS column_name"
        )
    )


def explode_cells(records: DataFrame, widths: DataFrame) -> DataFrame:
    """Return (file_path, position, record_id, field, value) for the files in ``widths``.

    ``field`` is the raw text; ``value`` is unquoted and stripped, so blanks become empty strings.
    A record with the wrong field count yields one row of nulls at ``RAGGED_POSITION``.
    """
    return (
        splittable(records.join(widths, "file_path"), "file_path")
        .selectExpr("*", f"{split_record('body')} AS fields")
        .selectExpr(
            "*",
            "posexplode_outer(IF(size(fields) = width, fields, NULL)) AS (at, field)",
        )
        .selectExpr("*", f"{unquote('field')} AS text")
        .selectExpr(
            "file_path",
            f"coalesce(at + 1, {RAGGED_POSITION}) AS position",
            "record_id",
            "field",
            f"{strip('text')} AS value",
        )
    )


def join_header_columns(files: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``column_name`` to per-column statistics, which are null for files without records."""
    return header_columns(files).join(stats, COLUMN_KEY, "left")


def file_audit(export: CsvExport) -> DataFrame:
    """Report each file's read state and count records with fewer or more fields than its header."""
    group_keys = ["file_path", f"{field_count('body')} AS width"]
    widths = aggregate(export.records, group_keys, records="count(*)")
    state = f"IF({is_csv('file_path')}, IF(header IS NULL, 'empty', 'read'), 'ignored')"
    files = export.files.selectExpr("*", f"{state} AS state").selectExpr(
        "file_path",
        "state",
        f"IF(state = 'read', {field_count('header')}, NULL) AS expected",
    )

    def count_records_where(condition: str) -> str:
        return f"IF(state = 'read', sum(IF({condition}, records, 0)), NULL)"

    return aggregate(
        files.join(widths, "file_path", "left"),
        ["file_path", "state"],
        record_count="coalesce(sum(records), 0)",
        column_count="first(expected)",
        short_count=count_records_where("width < expected"),
        long_count=count_records_where("width > expected"),
        kept_count=count_records_where("width = expected"),
    )


def compute_column_stats(
    records: DataFrame, widths: DataFrame, range_positions: Collection[int] = ()
) -> DataFrame:
    """Compute per-column statistics in a single pass, for type inference or schema validation.

    - ``sql_type``: the narrowest type that fits every non-blank value; one value can widen it.
    - ``nullable``: whether any value is blank.
    - ``forms``: a bitmask of all compatible types, null if there are no non-blank values.
    - ``row_count``, ``blank_count`` and ``null_count`` (blanks that are unquoted and empty).
    - ``integer_digits`` and ``fraction_digits``: the digits a decimal needs to hold the numbers.
    - ``text_since``: the record that ruled out the last type other than TEXT.
    - For ``range_positions``, ``min_value``, ``max_value`` and ``avg_value`` of the numbers,
      and ``first_ts`` and ``last_ts`` of the dates and timestamps.

    All aggregates can be merged in any order, so ``records`` may be a stream. Spark computes
    only the statistics that are selected.
    """
    cells = (
        explode_cells(records, widths)
        .selectExpr("*", f"{forms.infer_type_mask('value')} AS bits")
        .selectExpr(
            "*", f"IF({forms.has_type('bits', 'NUMERIC')}, value, NULL) AS number"
        )
    )
    first_mismatch_ids = ", ".join(
        f"min(IF(NOT {forms.has_type('bits', sql_type)}, record_id, NULL))"
        for sql_type in forms.TYPE_BITS
    )
    return aggregate(
        cells,
        COLUMN_KEY,
        sql_type=forms.narrowest_type("bit_and(bits)"),
        nullable="bool_or(value = '')",
        forms="bit_and(bits)",
        row_count="count(*)",
        blank_count="count_if(value = '')",
        null_count="count_if(field = '')",
        integer_digits=f"max({forms.integer_digits('number')})",
        fraction_digits=f"max({forms.fraction_digits('number')})",
        text_since=f"IF(bit_and(bits) = 0, greatest({first_mismatch_ids}), NULL)",
        **(_value_ranges(range_positions) if range_positions else {}),
    )


def _value_ranges(positions: Collection[int]) -> dict[str, str]:
    is_selected = f"position IN ({', '.join(map(str, positions))})"
    is_temporal = (
        f"({forms.has_type('bits', 'DATE')} OR {forms.has_type('bits', 'TIMESTAMP')})"
    )
    timestamp = (
        f"try_cast(IF({is_selected} AND {is_temporal}, value, NULL) AS timestamp_ntz)"
    )
    number = f"try_cast(IF({is_selected}, number, NULL) AS {RANGE_DECIMAL_TYPE})"
    return {
        "first_ts": f"min({timestamp})",
        "last_ts": f"max({timestamp})",
        "min_value": f"min({number})",
        "max_value": f"max({number})",
        "avg_value": ratio(f"sum({number})", f"count({number})"),
    }


def infer_column_types(export: CsvExport) -> DataFrame:
    """Infer (file_path, position, column_name, sql_type, nullable); nullable TEXT if empty."""
    stats = compute_column_stats(export.records, header_widths(export.files))
    return join_header_columns(
        export.files, stats.select(*COLUMN_KEY, *EMPTY_COLUMN_DEFAULTS)
    ).fillna(EMPTY_COLUMN_DEFAULTS)


def create_table_statements(column_types: DataFrame) -> DataFrame:
    """Return (file_path, table_name, column_count, ddl): a CREATE TABLE per file, without keys."""
    column_def = format_string(
        "    %s %s%s",
        expr(quote_identifier("column_name")),
        "sql_type",
        expr("IF(nullable, '', ' NOT NULL')"),
    )
    column_defs = array_join(
        expr("sort_array(collect_list(struct(position, line))).line"), ",\n"
    )
    ddl = format_string(
        "CREATE TABLE %s (\n%s\n);", expr(quote_identifier("table_name")), column_defs
    )
    return (
        column_types.withColumns(
            {"line": column_def, "table_name": expr(table_name("file_path"))}
        )
        .groupBy("file_path", "table_name")
        .agg(expr("CAST(count(*) AS INT) AS column_count"), ddl.alias("ddl"))
    )


def schema_drift(column_types: DataFrame, baseline_folder: str) -> DataFrame:
    """Diff each later file's schema against the file of the same name in ``baseline_folder``."""
    columns = column_types.selectExpr(
        "file_path",
        f"{file_name('file_path')} AS name",
        "column_name",
        "struct(position, sql_type, nullable) AS found",
    )
    is_baseline = col("file_path").startswith(f"{baseline_folder}/")
    actual = columns.filter(~is_baseline)
    expected = (
        columns.filter(is_baseline)
        .selectExpr("name", "column_name", "found AS old")
        .join(actual.select("file_path", "name").distinct(), "name")
    )
    change = """CASE
        WHEN old IS NULL THEN 'added'
        WHEN found IS NULL THEN 'removed'
        WHEN old.sql_type != found.sql_type THEN 'type'
        WHEN old.nullable != found.nullable THEN 'nullability'
        WHEN old.position != found.position THEN 'moved'
    END"""
    return (
        expected.join(actual, ["file_path", "column_name"], "full")
        .selectExpr(
            "file_path",
            "column_name",
            f"{change} AS change",
            "old.sql_type AS old_type",
            "found.sql_type AS new_type",
            "old.nullable AS old_nullable",
            "found.nullable AS new_nullable",
        )
        .filter("change IS NOT NULL")
    )


def infer_numeric_storage(export: CsvExport) -> DataFrame:
    """Infer a lossless storage type (bigint, decimal or string) for columns of plain numbers.

    Identifiers with leading zeros and keys too long for a decimal must remain strings.
    """
    cells = (
        explode_cells(export.records, header_widths(export.files))
        .selectExpr("*", f"IF({forms.is_plain_number('value')}, value, NULL) AS number")
        .selectExpr("*", f"CAST({forms.integer_digits('number')} AS INT) AS digits")
    )
    is_bigint = "digits <= 19 AND NOT contains(number, '.') AND isnotnull(try_cast(number AS LONG))"
    stats = aggregate(
        cells,
        COLUMN_KEY,
        filled="count_if(value != '')",
        numbers="count(number)",
        whole_numbers=f"count_if({is_bigint})",
        integer_digits="max(digits)",
        fraction_digits=f"CAST(max({forms.fraction_digits('number')}) AS INT)",
        leading_zero_count="count_if(number RLIKE '^[+-]?0[0-9]')",
    )
    storage = f"""CASE
        WHEN leading_zero_count > 0 THEN 'string'
        WHEN integer_digits + fraction_digits > {forms.MAX_DECIMAL_DIGITS} THEN 'string'
        WHEN whole_numbers = numbers THEN 'bigint'
        ELSE 'decimal'
    END"""
    return (
        join_header_columns(export.files, stats)
        .filter("numbers > 0 AND numbers = filled")
        .selectExpr(
            "file_path",
            "column_name",
            "integer_digits",
            "fraction_digits",
            "leading_zero_count",
            f"{storage} AS storage",
        )
    )


def column_profile(export: CsvExport) -> DataFrame:
    """Profile each column: blank count, exact distinct count, max length and most common value."""
    cells = explode_cells(export.records, header_widths(export.files))
    most_common = "min(struct(-count AS lead, value)) FILTER (WHERE value != '')"
    stats = aggregate(
        cells.groupBy(*COLUMN_KEY, "value").count(),
        COLUMN_KEY,
        row_count="sum(count)",
        blank_count="sum(count) FILTER (WHERE value = '')",
        distinct_count="count_if(value != '')",
        max_length="nullif(max(length(value)), 0)",
        top_value=f"({most_common}).value",
        top_count=f"-({most_common}).lead",
    )
    count_columns = ["row_count", "blank_count", "distinct_count"]
    return (
        join_header_columns(export.files, stats)
        .drop("position")
        .fillna(0, count_columns)
    )


def key_candidates(export: CsvExport, min_distinct_percent: int = 90) -> DataFrame:
    """Flag candidate keys: columns with no blanks and a high approximate distinct ratio."""
    non_blank_value = "nullif(value, '')"
    stats = aggregate(
        explode_cells(export.records, header_widths(export.files)),
        COLUMN_KEY,
        row_count="count(*)",
        blank_count="count_if(value = '')",
        distinct_estimate=f"hll_sketch_estimate({distinct_sketch(non_blank_value)})",
    )
    nearly_unique = f"distinct_estimate * 100 >= row_count * {min_distinct_percent}"
    return (
        join_header_columns(export.files, stats)
        .drop("position")
        .fillna(0)
        .selectExpr(
            "*", f"row_count > 0 AND blank_count = 0 AND {nearly_unique} AS likely_key"
        )
    )


def infer_foreign_keys(export: CsvExport, min_percent: int = 90) -> DataFrame:
    """Infer likely foreign keys using only the overlap between columns' distinct values.

    A parent column has no blanks and at least ``min_percent`` distinct values. It is a candidate
    for another column if it contains at least ``min_percent`` of that column's distinct values.
    Candidates are ranked by Jaccard similarity.
    """
    cells = explode_cells(export.records, header_widths(export.files)).filter(
        f"position != {RAGGED_POSITION}"
    )
    value_counts = materialize(
        aggregate(cells, [*COLUMN_KEY, "value"], uses="count(*)")
    )
    stats = aggregate(
        value_counts,
        COLUMN_KEY,
        size="count_if(value != '')",
        is_parent=f"bool_and(value != '') AND count(*) * 100 >= sum(uses) * {min_percent}",
    )
    columns = materialize(header_columns(export.files).join(stats, COLUMN_KEY))

    def build_join_side(role: str, candidates: DataFrame) -> DataFrame:
        suffixes = {"file_path": "file", "column_name": "column", "size": "values"}
        aliases = [
            f"{column} AS {role}_{suffix}" for column, suffix in suffixes.items()
        ]
        return (
            value_counts.filter("value != ''")
            .join(candidates, COLUMN_KEY)
            .selectExpr("value", *aliases)
        )

    child_key = ["child_file", "child_column"]
    parent_key = ["parent_file", "parent_column"]
    union_size = "child_values + parent_values - shared_values"
    relationships = (
        aggregate(
            build_join_side("child", columns).join(
                build_join_side("parent", columns.filter("is_parent")), "value"
            ),
            [*child_key, *parent_key, "child_values", "parent_values"],
            shared_values="count(*)",
        )
        .filter("child_file != parent_file OR child_column != parent_column")
        .filter(f"shared_values * 100 >= child_values * {min_percent}")
        .withColumn("overlap", expr(f"shared_values / ({union_size})"))
    )
    rank_window = over(child_key, "overlap DESC, parent_file, parent_column")
    return relationships.selectExpr("*", f"row_number() {rank_window} AS rank")
