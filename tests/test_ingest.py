"""Tests for CSV schema inference and typed table loads. The invalid records are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.shops import to_csv_text, fill_defaults, write_files
from tillmark.jobs import ingest
from tillmark.sources import layouts
from tillmark.sources.csv_files import CsvFormatError
from tillmark.sources.csv_tables import (
    SchemaMismatchError,
    infer_catalog,
    scan_csv,
    scan_csv_raw,
)
from tillmark.sources.schema_file import SqlColumn, read_schema
from tillmark.sources.warehouse import Warehouse

LONG_NUMERIC_KEY = "0" + "7" * 43
HEADER = "id,price,note,seen,key,ok\n"
DELIVERY_FILES = {
    "things.csv": f'{HEADER}007, 1.5 ,"",2024-1-5,{LONG_NUMERIC_KEY},TRUE\n2,1e-3,,,{LONG_NUMERIC_KEY},false\n',
    'A "b".CSV': '"odd ""name"", too",x.y\n2024-09-08T00:30:00,"two\nlines"\n',
    "header_only.csv": "a\n",
    "nothing.csv": "",
    "things.csv.bak": 'never "read\n',
}
EXPECTED_THINGS_ROWS = [
    (7, Decimal("1.5"), "", date(2024, 1, 5), LONG_NUMERIC_KEY, True),
    (2, Decimal("0.001"), None, None, LONG_NUMERIC_KEY, False),
]
SCHEMA_DDL = '''\
CREATE TABLE "A ""b""" (
    "odd ""name"", too" TIMESTAMP NOT NULL,
    "x.y" TEXT NOT NULL
);

CREATE TABLE "header_only" (
    "a" TEXT
);

CREATE TABLE "things" (
    "id" BIGINT NOT NULL,
    "price" NUMERIC NOT NULL,
    "note" TEXT,
    "seen" DATE,
    "key" NUMERIC NOT NULL,
    "ok" BOOLEAN NOT NULL
);
'''


@pytest.fixture
def load(spark, tmp_path, tmp_path_factory):
    """Return a function that loads CSV files into the test's warehouse."""

    def load_files(files, ddl=SCHEMA_DDL):
        write_files(tmp_path, {"schema.sql": ddl})
        csv_dir = write_files(tmp_path_factory.mktemp("delivery"), files)
        return ingest.load_csv_folder(
            spark, csv_dir, f"{tmp_path}/schema.sql", str(tmp_path)
        )

    return load_files


def test_schema_file_has_one_statement_per_csv_with_header(spark, tmp_path):
    csv_dir = write_files(tmp_path / "in", DELIVERY_FILES)
    schema_file = tmp_path / "out" / "schema.sql"
    statements_df = ingest.generate_schema_ddl(spark, csv_dir, str(schema_file))
    assert schema_file.read_text() == SCHEMA_DDL
    assert_same_rows(infer_catalog(spark, csv_dir), statements_df.collect())
    assert {
        path.name: path.read_text() for path in (tmp_path / "in").iterdir()
    } == DELIVERY_FILES

    schema_file.write_text(SCHEMA_DDL.replace('"id" BIGINT', '"id" TEXT'))
    edited_schema = read_schema(spark, str(schema_file))
    assert edited_schema["things"][0] == SqlColumn("id", "TEXT", False)
    assert edited_schema['A "b"'][0] == SqlColumn('odd "name", too', "TIMESTAMP", False)


@pytest.mark.parametrize(
    ("files", "error"),
    [({"notes.txt": "a\n"}, FileNotFoundError), ({"t.csv": "a,b,a\n"}, CsvFormatError)],
)
def test_schema_generation_fails_on_missing_files_or_duplicate_columns(
    spark, tmp_path, files, error
):
    with pytest.raises(error):
        ingest.generate_schema_ddl(
            spark, write_files(tmp_path, files), f"{tmp_path}/schema.sql"
        )


def test_load_preserves_precision_and_distinguishes_null_from_empty(
    spark, tmp_path, load
):
    report_df = load(DELIVERY_FILES)
    assert_same_rows(
        report_df,
        [('A "b"', "loaded", 1), ("header_only", "loaded", 0), ("things", "loaded", 2)],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_rows(warehouse.read("things"), EXPECTED_THINGS_ROWS)
    assert warehouse.read('A "b"').first().asDict() == {
        'odd "name", too': datetime(2024, 9, 8, 0, 30),
        "x.y": "two\nlines",
    }


def test_edited_schema_preserves_leading_zeros(spark, tmp_path, load):
    load({"t.csv": "id\n007\n"}, 'CREATE TABLE "t" ("id" TEXT);')
    assert_same_rows(Warehouse(spark, str(tmp_path)).read("t"), [("007",)])
    with pytest.raises(ValueError, match="no supported type"):
        load({}, 'CREATE TABLE "t" ("id" UUID);')


def test_missing_file_logs_warning_and_truncates_table(spark, tmp_path, load, caplog):
    load({"things.csv": DELIVERY_FILES["things.csv"]})
    report_df = load(
        {"header_only.csv": "renamed\nvalue\n", "other.csv": '"never read'}
    )
    assert ("things", "missing", 0) in report_df.collect()
    assert "no file for table things" in caplog.text
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.read("things").isEmpty()
    assert warehouse.read("header_only").first().asDict() == {"a": "value"}


@pytest.mark.parametrize(
    ("record", "reason"),
    [
        ("1,1,,,1", "wrong field count"),
        ("1,1,,,1,true,", "wrong field count"),
        (",1,,,1,true", r"missing value\(s\) in id"),
        ("1.0,1,,,1,true", "id that is not BIGINT"),
        ('1,1,,"",1,true', "seen that is not DATE"),
        ("1,1,,,1,yes", "ok that is not BOOLEAN"),
    ],
)
def test_invalid_record_rolls_back_entire_load(spark, tmp_path, load, record, reason):
    load({"header_only.csv": "a\nold\n"})
    with pytest.raises(SchemaMismatchError, match=reason):
        load(
            {
                "header_only.csv": "a\nnew\n",
                "things.csv": f"{DELIVERY_FILES['things.csv']}{record}\n",
            }
        )
    assert_same_rows(Warehouse(spark, str(tmp_path)).read("header_only"), [("old",)])


def test_deliveries_are_validated_independently(spark, tmp_path):
    files = {
        "initial/a.csv": "n\n1\n1\n",
        "initial/b.csv": "n\n2\n",
        "partial/a.CSV": "n\n3\n",
        "spoiled/a.csv": "n\n4\n",
        "spoiled/b.csv": "n\nfive\n",
        "torn/a.csv": 'n\n"6',
    }
    report_df = ingest.load_csv_folders(spark, write_files(tmp_path, files))
    assert_same_rows(
        report_df,
        [
            ("initial", "a", "loaded", 2),
            ("initial", "b", "loaded", 1),
            ("partial", "a", "loaded", 1),
            ("partial", "b", "missing", 0),
            *[
                (folder, name, "rolled_back", 0)
                for folder in ("spoiled", "torn")
                for name in "ab"
            ],
        ],
    )


def test_hidden_files_and_bare_quotes_load_without_data_loss(spark, tmp_path):
    bare_quote_csv = 'id,name,size\n1,pipe 12",5\n2,bolt,x\n3,pipe 8",7\n'
    files = {
        "initial/a.csv": bare_quote_csv,
        "initial/_b.csv": "n\n1\n",
        "initial/.c.csv/0": "n\n1\n2\n",
    }
    root = write_files(tmp_path, files)
    statements = dict(
        infer_catalog(spark, f"{root}/initial").select("table_name", "ddl").collect()
    )
    assert statements.keys() == {"a", "_b", ".c"} and '"size" TEXT' in statements["a"]
    counts_df = ingest.load_csv_folders(spark, root).select("table_name", "row_count")
    assert_same_rows(counts_df, [("a", 3), ("_b", 1), (".c", 2)])
    assert_same_rows(
        ingest.archive_deliveries(spark, root).select("record_count"), zip([1, 2, 3])
    )


def test_rereads_file_with_late_multiline_record_or_repeated_header(
    spark, tmp_path, load
):
    prefix = "n,text\n" + "1,plain\n" * 20_000
    files = {
        "a.csv": f'{prefix}2,"two\nlines"\n',
        "b.csv": f"{prefix}n,text\n",
        "c.csv": prefix,
    }
    ddl = "\n\n".join(
        f'CREATE TABLE "{name}" ("n" TEXT, "text" TEXT);' for name in "abc"
    )
    counts_df = load(files, ddl).select("table_name", "row_count")
    assert_same_rows(counts_df, [("a", 20_001), ("b", 20_001), ("c", 20_000)])


def test_simple_csv_is_scanned_once_for_schema_or_profile_and_twice_for_load(
    spark, tmp_path
):
    text = "total,created_at\n" + "1,plain\n" * 200_000
    root = write_files(tmp_path, {"initial/a.csv": text})

    def count_scans() -> float:
        counters = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return counters.get("file").getLong("bytesRead") / len(text)

    spark.read.text(root)
    baseline = count_scans()
    infer_catalog(spark, f"{root}/initial").collect()
    assert round(count_scans() - baseline) == 1
    ingest.load_csv_folders(spark, root).collect()
    assert round(count_scans() - baseline) == 3
    ingest.orders_csv_profile(spark, f"{root}/initial/a.csv").collect()
    assert round(count_scans() - baseline) == 4


def test_raw_and_typed_scans_handle_ragged_records(spark, tmp_path):
    path = f"{write_files(tmp_path, {'t.csv': 'n,x\n01, 2.50\nshort\n3,4,5\n'})}/t.csv"
    assert_same_rows(scan_csv_raw(spark, path), [("01", " 2.50")])
    typed_df = scan_csv(spark, path)
    assert typed_df.dtypes == [("n", "bigint"), ("x", "decimal(18,2)")]
    assert_same_rows(typed_df, [(1, Decimal("2.5")), (None, None), (3, Decimal(4))])


@pytest.mark.parametrize(
    ("records", "figures"),
    [
        (
            "9.5,2024-01-02T03:04:05,\n10,,\n,2023-1-1 0:0:0,\n",
            (
                datetime(2023, 1, 1),
                datetime(2024, 1, 2, 3, 4, 5),
                Decimal("9.5"),
                10,
                9.75,
            ),
        ),
        (',,\n"","",\n , ,\n', (None,) * 5),
    ],
)
def test_raw_profile_compares_numerically_and_skips_empty_fields(
    spark, tmp_path, records, figures
):
    write_files(tmp_path, {"orders.csv": f"total,created_at,other\n{records}"})
    profile_df = ingest.orders_csv_profile(spark, f"{tmp_path}/orders.csv")
    assert_same_rows(profile_df, [(3, 3, *figures)])


def test_raw_profile_accepts_header_only_file_and_rejects_missing_columns(
    spark, tmp_path
):
    write_files(
        tmp_path, {"orders.csv": "total,created_at\n", "other.csv": "total\n1\n"}
    )
    profile_df = ingest.orders_csv_profile(spark, f"{tmp_path}/orders.csv")
    assert_same_rows(profile_df, [(0, 2, *[None] * 5)])
    with pytest.raises(CsvFormatError, match="lacks created_at"):
        ingest.orders_csv_profile(spark, f"{tmp_path}/other.csv")


def test_raw_profile_counts_ragged_records_and_detects_late_multiline_record(
    spark, tmp_path
):
    records = (
        "2,2024-1-2,x\n" * 9_998 + '"10001",2024-1-3 4:5:6,"a\n7,2030-1-1,b"\n0,x\n'
    )
    write_files(tmp_path, {"orders.csv": f"total,created_at,note\n{records}"})
    time_range = datetime(2024, 1, 2), datetime(2024, 1, 3, 4, 5, 6)
    profile_df = ingest.orders_csv_profile(spark, f"{tmp_path}/orders.csv")
    assert_same_rows(profile_df, [(10_000, 3, *time_range, 2, 10_001, 3.0)])


@pytest.mark.parametrize(
    ("job", "layout", "rows"),
    [
        (
            ingest.load_invoices_typed,
            layouts.FISCAL_INVOICES,
            [dict(nfe_access_key=LONG_NUMERIC_KEY)] * 2,
        ),
        (
            ingest.load_stock_movements_typed,
            layouts.STOCK_MOVEMENTS,
            [
                dict(notes=note)
                for note in (None, "", ' a,\n\n"b" \\', "NULL", "é" * 50_000)
            ],
        ),
    ],
)
def test_typed_loads_round_trip_or_fail_atomically(spark, tmp_path, job, layout, rows):
    valid_csv = to_csv_text(layout, rows)
    write_files(
        tmp_path,
        {"good.csv": valid_csv, "bad.csv": to_csv_text(layout, [{}, dict(id="seven")])},
    )
    expected = [fill_defaults(layout, row).values() for row in rows]
    assert_same_rows(job(spark, f"{tmp_path}/good.csv", str(tmp_path)), expected)

    with pytest.raises(Exception, match="bad_value in column id: seven"):
        job(spark, f"{tmp_path}/bad.csv", str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_rows(warehouse.read(*warehouse.names), expected)
