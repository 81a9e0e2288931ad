"""Tests for splitting CSV files into records. The malformed files are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same_rows
from tests.shops import to_csv_line, write_files
from tillmark.jobs.ingest import archive_deliveries
from tillmark.sources.csv_files import (
    CsvFormatError,
    compute_folder_fingerprint,
    read_csv_files,
)
from tillmark.sources.shop import Shop


def read(spark, folder, files, **options):
    names = sorted({name.split("/")[0] for name in files})
    return read_csv_files(spark, write_files(folder, files), names, **options)


def collect_record_bodies(export):
    return sorted(row.body for row in export.records.collect())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_preserved_across_partition_boundaries(
    session_with, tmp_path, line_end
):
    rng = random.Random(5)
    fragments = ["a", "é🐟", ",", '"', "\n", "\n\n", "\r\n", "\\", " "]
    records = [
        to_csv_line(
            [
                row_id,
                *(
                    "".join(rng.choices(fragments, k=rng.randrange(6)))
                    for _ in range(2)
                ),
            ]
        )
        for row_id in range(150)
    ]
    records.insert(70, to_csv_line([0, "spans several splits\n" * 40, None]))
    for bare_quote_record in (
        '0,pipe 12",x',
        '0,3" by 4","wrapped\nto 5"" wide"',
        '0,"one\ntwo",8"',
    ) * 9:
        records.insert(rng.randrange(len(records)), bare_quote_record)
    text = "".join(line + line_end for line in ["id,a,b", *records])

    spark = session_with(
        {
            "spark.sql.files.maxPartitionBytes": 211,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    export = read(spark, tmp_path, {"f.csv": text}, numbered=True)
    assert_same_rows(export.files, [("f.csv", "id,a,b")])
    assert [
        row.body for row in export.records.orderBy("record_id").collect()
    ] == records
    assert collect_record_bodies(read(spark, tmp_path, {"f.csv": text})) == sorted(
        records
    )


def test_files_without_multiline_records_are_scanned_in_place(spark, tmp_path):
    files = {
        "f.csv": '\N{BYTE ORDER MARK}a,b\r\n1,"x,y"\r\n\r\n2,z',
        "wrapped.csv": 'a\n"1\n2"',
    }
    export = read(spark, tmp_path, files).only("f.csv")
    assert_same_rows(export.files, [("f.csv", "a,b")])
    assert collect_record_bodies(export) == ['1,"x,y"', "2,z"]
    assert all(
        source.startswith(tmp_path.as_uri()) for source in export.records.inputFiles()
    )
    assert export.records.rdd.getNumPartitions() == 1


def test_keeps_record_identical_to_header(spark, tmp_path):
    assert collect_record_bodies(
        read(spark, tmp_path, {"f.csv": "a,b\n1,2\na,b\n"})
    ) == ["1,2", "a,b"]


def test_reads_multiline_header(spark, tmp_path):
    export = read(spark, tmp_path, {"f.csv": '"first\nname",b\n1,2\n'})
    assert export.files.first().header == '"first\nname",b'
    assert collect_record_bodies(export) == ["1,2"]


def test_handles_part_files_empty_files_and_special_characters_in_paths(
    spark, tmp_path
):
    files = {
        "big.csv/_SUCCESS": "not data",
        "big.csv/part-0": "",
        "big.csv/part-1": "n\n1\n",
        "big.csv/part-2": "n\n2\n",
        "a+b %20 [ç]*.csv": "n\n3\n",
        "empty.csv": "",
    }
    export = read(spark, tmp_path / "in {1} folder", files)
    assert dict(export.files.collect()) == {
        "big.csv": "n",
        "a+b %20 [ç]*.csv": "n",
        "empty.csv": None,
    }
    assert_same_rows(
        export.records.select("file_path", "body"),
        [("big.csv", "1"), ("big.csv", "2"), ("a+b %20 [ç]*.csv", "3")],
    )


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({"f.csv": 'a\n"open\n1\n'}, "never closed in f.csv"),
        ({"f.csv/0": "a\n1\n", "f.csv/1": "b\n2\n"}, "different headers"),
    ],
)
def test_rejects_malformed_files(spark, tmp_path, files, message):
    with pytest.raises(CsvFormatError, match=message):
        read(spark, tmp_path, files)


def test_archive_keeps_every_file_with_line_numbers(spark, tmp_path):
    files = {"one/a.csv": 'x,y\n1,"p\nq"\n2\n', "one/a.bak": "x\n9\n", "two/a.csv": ""}
    audit_df = archive_deliveries(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert_same_rows(
        audit_df.select("file_path", "state", "record_count", "short_count"),
        [
            ("one/a.csv", "read", 2, 1),
            ("one/a.bak", "ignored", 1, None),
            ("two/a.csv", "empty", 0, None),
        ],
    )
    archived = Shop(spark, str(tmp_path / "out")).archive("one/a.csv")
    assert_same_rows(archived.records.drop("file_path"), [(2, '1,"p\nq"'), (4, "2")])


def test_fingerprint_depends_only_on_csv_files(spark, tmp_path):
    def write_and_fingerprint(files):
        return compute_folder_fingerprint(spark, write_files(tmp_path, files))

    baseline = write_and_fingerprint({"a.csv": "n\n1\n", "b.csv/part-0": "n\n"})
    assert write_and_fingerprint({"notes.txt": "unrelated"}) == baseline
    assert (
        len(
            {
                baseline,
                write_and_fingerprint({"b.csv/part-0": "n\n2\n"}),
                write_and_fingerprint({"c.csv": ""}),
            }
        )
        == 3
    )
