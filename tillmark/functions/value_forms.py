"""Spark SQL expressions for inferring the types of CSV values and casting them.

Spark's casts alone are too lenient for this (``yes`` is a boolean, ``2024`` a date), so a value
must match the type's regex and, where the regex admits invalid values, also cast successfully.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillmark.functions.csv_fields import field_value
from tillmark.functions.text import full_match

TEXT = "TEXT"

# Non-text types, narrowest first, each mapped to its bit in a type mask.
TYPE_BITS = {"BOOLEAN": 1, "BIGINT": 2, "NUMERIC": 4, "DATE": 8, "TIMESTAMP": 16}

MAX_DECIMAL_DIGITS = 38

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_PLAIN_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_TYPE_PATTERNS = {
    "BOOLEAN": r"(?i:true|false)",
    "BIGINT": r"[+-]?(?=[0-9])0*+[0-9]{0,19}+",
    "NUMERIC": _PLAIN_NUMBER_PATTERN + r"(?:[eE][+-]?[0-9]++)?",
    "DATE": _DATE_PATTERN,
    "TIMESTAMP": _DATE_PATTERN + r"[ T](?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]",
}

_SPARK_TO_SQL_TYPE = {
    BooleanType: "BOOLEAN",
    IntegerType: "BIGINT",
    LongType: "BIGINT",
    DecimalType: "NUMERIC",
    DoubleType: "NUMERIC",
    DateType: "DATE",
    TimestampNTZType: "TIMESTAMP",
}


def infer_type_mask(value: str) -> str:
    """Return the bitmask of types a trimmed value matches: 0 for plain text, null if blank."""
    matches = {
        sql_type: full_match(value, pattern)
        for sql_type, pattern in _TYPE_PATTERNS.items()
    }
    boolean, bigint, numeric, date, timestamp = TYPE_BITS.values()
    # Numbers and dates start with a sign, decimal point or digit, which all sort before letters.
    return f"""CASE
        WHEN {value} = '' OR {value} IS NULL THEN NULL
        WHEN {value} >= 'A' THEN IF(length({value}) <= 5 AND {matches["BOOLEAN"]}, {boolean}, 0)
        WHEN contains({value}, ':') THEN IF(
            {matches["TIMESTAMP"]} AND try_cast({value} AS TIMESTAMP_NTZ) IS NOT NULL,
            {timestamp}, 0
        )
        WHEN {matches["BIGINT"]} AND try_cast({value} AS BIGINT) IS NOT NULL THEN {bigint | numeric}
        WHEN {matches["NUMERIC"]} THEN {numeric}
        WHEN {matches["DATE"]} AND try_cast({value} AS DATE) IS NOT NULL THEN {date}
        ELSE 0
    END"""


def has_type(type_mask: str, sql_type: str) -> str:
    """Return a predicate that checks whether ``type_mask`` includes ``sql_type``."""
    return f"(({type_mask} & {TYPE_BITS[sql_type]}) != 0)"


def narrowest_type(type_mask: str) -> str:
    """Return the narrowest type in ``type_mask``, or TEXT if the mask is 0 or null."""
    when_clauses = " ".join(
        f"WHEN {has_type(type_mask, name)} THEN '{name}'" for name in TYPE_BITS
    )
    return f"CASE {when_clauses} ELSE '{TEXT}' END"


def is_plain_number(value: str) -> str:
    """Return a predicate that checks whether a trimmed value is a number with no exponent."""
    return full_match(value, _PLAIN_NUMBER_PATTERN)


def _mantissa(number: str) -> str:
    return f"substring_index(substring_index({number}, 'e', 1), 'E', 1)"


def _exponent(number: str) -> str:
    exponent = f"substr({number}, length({_mantissa(number)}) + 2)"
    return f"IF(contains({number}, 'e') OR contains({number}, 'E'), CAST({exponent} AS DOUBLE), 0)"


def integer_digits(number: str) -> str:
    """Count the digits a NUMERIC value needs before the decimal point, excluding leading zeros."""
    integer_part = (
        f"trim(LEADING '+-0' FROM substring_index({_mantissa(number)}, '.', 1))"
    )
    return f"greatest(length({integer_part}) + {_exponent(number)}, 0)"


def fraction_digits(number: str) -> str:
    """Count the digits a NUMERIC value needs after the decimal point, including trailing zeros."""
    scale = f"IF(contains({number}, '.'), length({_mantissa(number)}) - instr({number}, '.'), 0)"
    return f"greatest({scale} - {_exponent(number)}, 0)"


def cast_field(field: str, data_type: DataType) -> str:
    """Cast a raw CSV field to ``data_type``, yielding null if it is empty or invalid.

    A single regex strips quotes and whitespace and validates the format. This keeps the code that
    Spark generates for a whole record small enough for the JVM to compile.
    """
    if isinstance(data_type, StringType):
        return field_value(field)
    if type(data_type) not in _SPARK_TO_SQL_TYPE:
        raise ValueError(f"CSV text cannot be read as {data_type.simpleString()}")
    type_pattern = _TYPE_PATTERNS[_SPARK_TO_SQL_TYPE[type(data_type)]]
    field_pattern = rf'\A("?+){_PADDING_PATTERN}({type_pattern}){_PADDING_PATTERN}\1\z'
    value = f"nullif(regexp_extract({field}, r'{field_pattern}', 2), '')"
    return f"try_cast({value} AS {data_type.simpleString()})"
