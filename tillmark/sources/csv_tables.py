"""Convert CSV files to typed tables: read a single file or load a whole dataset atomically."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillmark.files import HadoopFileSystem
from tillmark.functions import value_forms as forms
from tillmark.functions.csv_fields import field_count
from tillmark.operators import inference
from tillmark.operators.profile import load_audit
from tillmark.operators.records import CsvExport, parse_records_strict, parse_records
from tillmark.plans.literal import create_local_df
from tillmark.plans.parallel import run_concurrently
from tillmark.sources.csv_files import (
    CsvFormatError,
    list_csv_files,
    appears_single_line_csv,
    read_csv_files,
)
from tillmark.sources.schema_file import Schema, SqlColumn
from tillmark.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

_STORAGE_TYPES = {
    "BOOLEAN": BooleanType(),
    "BIGINT": LongType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampNTZType(),
    "TEXT": StringType(),
}

# Maximum decimal precision that Spark stores as a long.
_COMPACT_DIGITS = 18

_AMBIGUOUS_MARKER = "/doubtful"

# The ``compute_column_stats`` rows for one file, keyed by column position.
ColumnStats = Mapping[int, Row]


class SchemaMismatchError(ValueError):
    """Raised when a dataset does not match the schema. No data is loaded."""


class Delivery:
    """The CSV files in a folder, one per table.

    Column statistics are computed in a single pass and used for schema inference, validation and
    choosing numeric storage types. The same pass verifies that files detected as single-line from
    their leading bytes have one record per line throughout.
    """

    def __init__(self, spark: SparkSession, csv_dir: str, file_names: Sequence[str]):
        self.spark = spark
        self.csv_dir = csv_dir
        self.file_names = list(file_names)
        fs = HadoopFileSystem(spark)
        self._plain = {
            name
            for name in file_names
            if appears_single_line_csv(fs, f"{csv_dir}/{name}")
        }
        self._evidence: dict[tuple[int, ...], dict[tuple[str, int], ColumnStats]] = (
            defaultdict(dict)
        )

    @classmethod
    def of_folder(cls, spark: SparkSession, csv_dir: str) -> Delivery:
        """Create a dataset from a folder's CSV files; raise ``FileNotFoundError`` if none exist."""
        names = list_csv_files(spark, csv_dir)
        if not names:
            raise FileNotFoundError(f"No CSV file in {csv_dir}")
        return cls(spark, csv_dir, names)

    @classmethod
    def of_tables(
        cls, spark: SparkSession, csv_dir: str, tables: Collection[str]
    ) -> Delivery:
        """Create a dataset from the source files of ``tables``. Other files are never opened."""
        names = [
            name
            for name in list_csv_files(spark, csv_dir)
            if _get_table_name(name) in tables
        ]
        return cls(spark, csv_dir, names)

    @classmethod
    def of_file(cls, spark: SparkSession, csv_path: str) -> Delivery:
        """Create a dataset from a single CSV file."""
        fs = HadoopFileSystem(spark)
        folder, _, name = fs.qualified(csv_path).rpartition("/")
        if not (name.lower().endswith(".csv") and fs.exists(csv_path)):
            raise FileNotFoundError(f"No CSV file {csv_path}")
        return cls(spark, folder, [name])

    @cached_property
    def _export(self) -> CsvExport:
        return read_csv_files(
            self.spark, self.csv_dir, self.file_names, presumed_plain=self._plain
        )

    def records(self) -> DataFrame:
        """Return the raw records of all files, for callers that do not need column statistics."""
        return read_csv_files(self.spark, self.csv_dir, self.file_names).records

    @cached_property
    def headers(self) -> dict[str, list[str]]:
        """The column names of each non-empty file."""
        headers: dict[str, list[str]] = {}
        for row in sorted(inference.header_columns(self._export.files).collect()):
            headers.setdefault(row.file_path, []).append(row.column_name)
        for file, names in headers.items():
            if duplicates := _find_duplicates(names):
                raise CsvFormatError(
                    f"The header of {file} repeats {', '.join(duplicates)}"
                )
        return headers

    @cached_property
    def columns(self) -> dict[str, list[SqlColumn]]:
        """The columns of each non-empty file, with types inferred from all values."""
        stats = self._examine(self.headers)

        def infer_column(name: str, col_stats: Row | None) -> SqlColumn:
            col_stats = col_stats or inference.EMPTY_COLUMN_DEFAULTS
            return SqlColumn(name, col_stats["sql_type"], col_stats["nullable"])

        return {
            file: [
                infer_column(name, stats[file].get(pos))
                for pos, name in enumerate(names, start=1)
            ]
            for file, names in self.headers.items()
        }

    def column_types(self) -> DataFrame:
        """Return ``columns`` as rows of (file_path, position, column_name, sql_type, nullable)."""
        rows = [
            (file, position, *column)
            for file, columns in self.columns.items()
            for position, column in enumerate(columns, start=1)
        ]
        column_ddl = "column_name string, sql_type string, nullable boolean"
        return create_local_df(
            self.spark, rows, f"file_path string, position int, {column_ddl}"
        )

    def evidence(self, file: str, range_positions: Collection[int] = ()) -> ColumnStats:
        """Return a file's column statistics, including value ranges for ``range_positions``."""
        return self._examine({file: self.headers[file]}, range_positions)[file]

    def rows(self, file: str, columns: Sequence[SqlColumn]) -> DataFrame:
        """Parse a file's records by column position, using types that preserve full precision."""
        schema = _build_storage_schema(columns, self._examine({file: columns})[file])
        records = self._export.records.filter(col("file_path") == file)
        return parse_records(records.filter("NOT is_doubtful"), schema)

    def load(self, schema: Schema, transaction: Transaction) -> DataFrame:
        """Stage every table in ``schema`` and return (table_name, outcome, row_count).

        A table without a file is reported as ``missing`` and left empty, with a warning. Any
        invalid record raises ``SchemaMismatchError`` before anything is written.
        """
        if duplicates := _find_duplicates(
            [_get_table_name(name) for name in self.file_names]
        ):
            raise SchemaMismatchError(
                f"{self.csv_dir} has two files for {', '.join(duplicates)}"
            )
        files = {
            _get_table_name(name): name
            for name in self.file_names
            if _get_table_name(name) in schema
        }
        columns_by_file = {file: schema[table] for table, file in files.items()}
        stats = self._examine(columns_by_file)
        errors = [
            f"{file} has {error}"
            for file, columns in columns_by_file.items()
            for error in _iter_validation_errors(columns, stats[file])
        ]
        if errors:
            raise SchemaMismatchError(
                f"{self.csv_dir} was not loaded: {'; '.join(errors)}"
            )

        def stage_table(table: str) -> DataFrame:
            return transaction.replace(table, self.rows(files[table], schema[table]))

        staged_dfs = run_concurrently(
            self.spark, [partial(stage_table, table) for table in files]
        )
        missing_tables = [table for table in schema if table not in files]
        for table in missing_tables:
            log.warning(
                "%s has no file for table %s, which is left empty", self.csv_dir, table
            )
            transaction.clear(table, _build_storage_schema(schema[table], {}))
        counts = load_audit(self.spark, dict(zip(files, staged_dfs)))
        loaded = counts.selectExpr("table_name", "'loaded' AS outcome", "row_count")
        return loaded.unionByName(
            build_not_loaded_report(self.spark, missing_tables, "missing")
        )

    def _examine(
        self,
        columns_by_file: Mapping[str, Collection],
        range_positions: Collection[int] = (),
    ) -> dict[str, ColumnStats]:
        """Compute and cache each file's column statistics for its expected column count."""
        cache_keys = {
            file: (file, len(columns)) for file, columns in columns_by_file.items()
        }
        cache = self._evidence[tuple(range_positions)]
        while uncached := [key for key in cache_keys.values() if key not in cache]:
            # Count ambiguous lines separately, as ragged records under a synthetic file path.
            ambiguous = [(file + _AMBIGUOUS_MARKER, 0) for file, _ in uncached]
            widths = create_local_df(
                self.spark, uncached + ambiguous, "file_path string, width int"
            )
            tagged_path = expr(
                f"file_path || IF(is_doubtful, '{_AMBIGUOUS_MARKER}', '')"
            )
            records = self._export.only(*dict(uncached)).records.withColumn(
                "file_path", tagged_path
            )
            stats: dict[str, dict[int, Row]] = defaultdict(dict)
            stats_df = inference.compute_column_stats(
                records, widths, range_positions
            ).drop("text_since")
            for row in stats_df.collect():
                stats[row.file_path][row.position] = row

            for file, width in uncached:
                if any(
                    row.row_count > 1
                    for row in stats[file + _AMBIGUOUS_MARKER].values()
                ):
                    self._plain.remove(file)
                    vars(self).pop("_export", None)
                else:
                    cache[file, width] = stats[file]
        return {file: cache[key] for file, key in cache_keys.items()}


def scan_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a CSV file with a header, one row per record, inferring types from all values.

    Unlike Spark's ``inferSchema``, this never converts exact numbers to floating point and keeps
    timestamps independent of the session time zone. Records with the wrong field count are excluded
    from inference and parsed on a best-effort basis.
    """
    dataset = Delivery.of_file(spark, csv_path)
    (file,) = dataset.file_names
    return dataset.rows(file, dataset.columns.get(file, []))


def scan_csv_raw(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a CSV file with a header as strings, skipping records with the wrong field count."""
    dataset = Delivery.of_file(spark, csv_path)
    (file,) = dataset.file_names
    names = dataset.headers.get(file, [])
    records = dataset.records().filter(f"{field_count('body')} = {len(names)}")
    schema = StructType([StructField(name, StringType()) for name in names])
    return parse_records(records, schema)


def profile_csv(
    spark: SparkSession, csv_path: str, ts_col: str, value_col: str
) -> DataFrame:
    """Compute the ``table_profile`` of a CSV file with a header during the type inference pass.

    The time range covers the dates and timestamps in ``ts_col``, and the value range covers the
    numbers in ``value_col``. Records with the wrong field count are included in the row count but
    not in either range, because their fields cannot be mapped to columns.
    """
    dataset = Delivery.of_file(spark, csv_path)
    (file,) = dataset.file_names
    names = dataset.headers.get(file, [])
    if missing_cols := [name for name in (ts_col, value_col) if name not in names]:
        raise CsvFormatError(f"The header of {file} lacks {', '.join(missing_cols)}")
    positions = [names.index(name) + 1 for name in (ts_col, value_col)]
    stats = dataset.evidence(file, positions)
    ts_stats, value_stats, ragged_stats = (
        stats[pos].asDict() if pos in stats else {}
        for pos in (*positions, inference.RAGGED_POSITION)
    )
    profile_row = (
        ts_stats.get("row_count", 0) + ragged_stats.get("row_count", 0),
        len(names),
        *map(ts_stats.get, ("first_ts", "last_ts")),
        *map(value_stats.get, ("min_value", "max_value", "avg_value")),
    )
    schema = f"""row_count bigint, column_count int, first_ts timestamp_ntz, last_ts timestamp_ntz,
        min_value {inference.RANGE_DECIMAL_TYPE}, max_value {inference.RANGE_DECIMAL_TYPE}, avg_value double"""
    return create_local_df(spark, [profile_row], schema)


def load_csv_with_schema(
    spark: SparkSession, csv_path: str, schema: StructType
) -> DataFrame:
    """Read a CSV file with a header, mapping its columns to ``schema`` by position.

    Validation is lazy: actions fail on a wrong field count, an invalid value or a null in a
    non-nullable column.
    """
    return parse_records_strict(Delivery.of_file(spark, csv_path).records(), schema)


def load_folder(spark: SparkSession, csv_dir: str, schema: StructType) -> DataFrame:
    """Read all CSV files in a folder as in ``load_csv_with_schema``, adding ``file_name``."""
    df = parse_records_strict(
        Delivery.of_folder(spark, csv_dir).records(), schema, "file_path"
    )
    return df.withColumnRenamed("file_path", "file_name")


def infer_catalog(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Return (file_path, table_name, column_count, ddl) for each CSV file that has a header."""
    return inference.create_table_statements(
        Delivery.of_folder(spark, csv_dir).column_types()
    )


def refresh_tables(dataset: Delivery, schema: Schema, out_dir: str) -> DataFrame:
    """Atomically replace all tables of ``schema`` in the warehouse at ``out_dir``."""
    with Warehouse(dataset.spark, out_dir).transaction() as transaction:
        return dataset.load(schema, transaction)


def build_not_loaded_report(
    spark: SparkSession, tables: Collection[str], outcome: str
) -> DataFrame:
    """Build load report rows for tables that were not loaded."""
    rows = [(table, outcome, 0) for table in tables]
    return create_local_df(
        spark, rows, "table_name string, outcome string, row_count bigint"
    )


def _get_table_name(file_name: str) -> str:
    return file_name[: -len(".csv")]


def _find_duplicates(names: Sequence[str]) -> list[str]:
    return [name for name, count in Counter(names).items() if count > 1]


def _iter_validation_errors(
    columns: Sequence[SqlColumn], stats: ColumnStats
) -> Iterator[str]:
    for position, col_stats in sorted(stats.items()):
        if position == inference.RAGGED_POSITION:
            yield f"{col_stats.row_count} record(s) with a wrong field count"
            continue
        column = columns[position - 1]
        if col_stats.null_count and not column.nullable:
            yield f"{col_stats.null_count} missing value(s) in {column.name}"
        if column.sql_type != forms.TEXT:
            matches_type = (
                col_stats.forms is None
                or col_stats.forms & forms.TYPE_BITS[column.sql_type]
            )
            if not matches_type or col_stats.blank_count > col_stats.null_count:
                yield f"a value in {column.name} that is not {column.sql_type}"


def _build_storage_schema(
    columns: Sequence[SqlColumn], stats: ColumnStats
) -> StructType:
    """Build a lossless Spark schema. Numbers beyond the maximum decimal precision stay strings."""

    def get_storage_type(sql_type: str, col_stats: Row | None) -> DataType:
        if sql_type != "NUMERIC":
            return _STORAGE_TYPES[sql_type]
        int_digits, scale = (
            (col_stats.integer_digits, col_stats.fraction_digits)
            if col_stats
            else (0, 0)
        )
        for precision in (_COMPACT_DIGITS, forms.MAX_DECIMAL_DIGITS):
            if int_digits + scale <= precision:
                return DecimalType(precision, int(scale))
        return StringType()

    return StructType(
        [
            StructField(name, get_storage_type(sql_type, stats.get(position)), nullable)
            for position, (name, sql_type, nullable) in enumerate(columns, start=1)
        ]
    )
