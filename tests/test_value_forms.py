"""Tests for CSV column type inference. The malformed values are synthetic."""

from __future__ import annotations

import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tillmark.functions import value_forms as forms
from tillmark.operators.inference import infer_column_types, infer_numeric_storage
from tillmark.operators.records import CsvExport
from tillmark.plans.literal import create_local_df

# (two raw column values, expected SQL type, expected nullability)
TYPE_INFERENCE_CASES = [
    (("TRUE", "false"), "BOOLEAN", False),
    (("0", "1"), "BIGINT", False),
    (("yes", "no"), "TEXT", False),
    (("true", "1"), "TEXT", False),
    (("007", "+5"), "BIGINT", False),
    (("20240105", '"12"'), "BIGINT", False),
    (("9223372036854775807", "-9223372036854775808"), "BIGINT", False),
    (("9223372036854775808", "1"), "NUMERIC", False),
    (("1", "2.50"), "NUMERIC", False),
    (("1e3", ".5"), "NUMERIC", False),
    (("4" * 44, "0" * 44), "NUMERIC", False),
    (("NaN", "1"), "TEXT", False),
    (("1_000", "1"), "TEXT", False),
    (('"1,5"', "1"), "TEXT", False),
    (("2024-01-05", "2024-1-5"), "DATE", False),
    (("2024-02-29", "2023-02-29"), "TEXT", False),
    (("2024-01-05 10:00:00", "2024-01-05T1:2:3"), "TIMESTAMP", False),
    (("2024-01-05 10:00:00", "2024-01-05 10:00:00.5"), "TEXT", False),
    (("2024-01-05 10:00:00", "2024-01-05 10:00:00Z"), "TEXT", False),
    (("2024-01-05 10:00:00", "2024-01-05"), "TEXT", False),
    (("\t7\N{NO-BREAK SPACE}", ""), "BIGINT", True),
    (('""', " "), "TEXT", True),
]


def make_csv_export(spark, columns):
    header = ",".join(str(index) for index in range(len(columns)))
    records = [
        (record_id, "f.csv", ",".join(row))
        for record_id, row in enumerate(zip(*columns))
    ]
    return CsvExport(
        create_local_df(spark, [("f.csv", header)], "file_path string, header string"),
        create_local_df(
            spark, records, "record_id bigint, file_path string, body string"
        ),
    )


@pytest.fixture(scope="module")
def inferred(spark):
    types_df = infer_column_types(
        make_csv_export(spark, [fields for fields, _, _ in TYPE_INFERENCE_CASES])
    )
    return {
        TYPE_INFERENCE_CASES[row.position - 1][0]: (row.sql_type, row.nullable)
        for row in types_df.collect()
    }


@pytest.mark.parametrize(("fields", "sql_type", "nullable"), TYPE_INFERENCE_CASES)
def test_infers_narrowest_type_that_fits_all_values(
    inferred, fields, sql_type, nullable
):
    assert inferred[fields] == (sql_type, nullable)


def reference_type_mask(text):
    def can_parse(parser, *args):
        try:
            parser(*args)
        except (ValueError, ArithmeticError):
            return False
        return True

    has_valid_spacing = not re.search(r"^\s|\s$|[-:T ][T ]", text)
    type_matches = {
        "BOOLEAN": text.lower() in ("true", "false"),
        "BIGINT": can_parse(int, text) and -(2**63) <= int(text) < 2**63,
        "NUMERIC": can_parse(float, text),
        "DATE": can_parse(datetime.strptime, text, "%Y-%m-%d"),
        "TIMESTAMP": can_parse(
            datetime.strptime, text.replace("T", " "), "%Y-%m-%d %H:%M:%S"
        ),
    }
    return sum(
        bit
        for sql_type, bit in forms.TYPE_BITS.items()
        if has_valid_spacing and type_matches[sql_type]
    )


def test_type_mask_matches_python_parsers_on_fuzzed_values(frame):
    rng = random.Random(3)
    seeds = [
        "true",
        "-12.50e+3",
        str(2**63 - 1),
        "2024-02-29",
        "1999-12-31T23:59:59",
        "10",
    ]

    def mutate(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice([*"0123456789+-.e:T ", ""])
            + text[pos + rng.randrange(2) :]
        )

    values = {mutate(mutate(rng.choice(seeds))) for _ in range(8000)} - {""}
    masks_df = frame("v string", *zip(values)).selectExpr(
        "v", forms.infer_type_mask("v")
    )
    assert_same_rows(
        masks_df, [(value, reference_type_mask(value)) for value in values]
    )


def test_digit_counts_represent_value_without_loss(frame):
    numbers = ["0.5", "-007.10", "12.", "1e3", "1.25E-2", "+.5e+2", "123.456e1"]
    digit_counts_df = frame("v string", *zip(numbers)).selectExpr(
        "v", forms.integer_digits("v"), forms.fraction_digits("v")
    )
    for text, integer_digits, fraction_digits in digit_counts_df.collect():
        assert abs(Decimal(text)) < 10 ** int(integer_digits)
        assert Decimal(text) == round(Decimal(text), int(fraction_digits))


def test_storage_type_preserves_leading_zeros_and_long_keys(spark):
    columns = [
        ("01", "2"),
        ("1" * 39, "2"),
        ("0", "-7"),
        ("0.50", "12."),
        ("1e3", "1"),
        ("", ""),
    ]
    assert_same_rows(
        infer_numeric_storage(make_csv_export(spark, columns)).drop("file_path"),
        [
            ("0", 1, 0, 1, "string"),
            ("1", 39, 0, 0, "string"),
            ("2", 1, 0, 0, "bigint"),
            ("3", 2, 2, 0, "decimal"),
        ],
    )
