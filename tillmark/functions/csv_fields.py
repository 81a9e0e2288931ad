"""Spark SQL expressions for parsing raw CSV records and their file paths.

The expressions support any number of fields, so one job can process every file in a delivery.
"""

from __future__ import annotations

QUOTE = "'\"'"

# A quote opens a quoted field only at the field's start; elsewhere it is literal (e.g. an inch mark).
# Possessive quantifiers prevent regex stack overflows on long fields.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'((?:{_QUOTED_PREFIX_PATTERN}")?+[^,]*+),'
_QUOTED_TEXT_PATTERN = rf'(?<![^,]){_QUOTED_PREFIX_PATTERN}"'

# Matches a line that starts a record and ends inside a quoted field.
UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}'
)

_CSV_EXTENSION_PATTERN = r"(?i)\.csv\z"


def count_occurrences(text: str, character: str) -> str:
    """Count the occurrences of an ASCII character in a string."""
    return f"(octet_length({text}) - octet_length(replace({text}, {character})))"


def has_unclosed_quote(line: str) -> str:
    """Check whether a record's first line ends inside a quoted field, making it multiline."""
    return (
        rf"(contains({line}, {QUOTE}) AND {line} RLIKE r'\A{UNCLOSED_QUOTE_PATTERN}\z')"
    )


def field_count(record: str) -> str:
    """Count the fields in a record, ignoring commas inside quoted fields."""
    without_quoted = f"regexp_replace({record}, r'{_QUOTED_TEXT_PATTERN}', '')"
    comma_count = count_occurrences(
        f"IF(contains({record}, {QUOTE}), {without_quoted}, {record})", "','"
    )
    return f"({comma_count} + 1)"


def split_record(record: str) -> str:
    """Split a record into raw fields, keeping quotes. Only records with a quote use the slower regex."""
    regex_fields = f"regexp_extract_all({record} || ',', r'{_FIELD_PATTERN}', 1)"
    return f"IF(contains({record}, {QUOTE}), {regex_fields}, split({record}, ','))"


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = (
        f"replace(substr({field}, 2, length({field}) - 2), repeat({QUOTE}, 2), {QUOTE})"
    )
    return f"IF(startswith({field}, {QUOTE}) AND endswith({field}, {QUOTE}), {unescaped}, {field})"


def field_value(field: str) -> str:
    """Parse a field for loading. An unquoted empty field is null and ``""`` is an empty string."""
    return f"IF({field} = '', NULL, {unquote(field)})"


def is_csv(path: str) -> str:
    """Check whether a path has a ``.csv`` extension (case-insensitive)."""
    return f"({path} RLIKE r'{_CSV_EXTENSION_PATTERN}')"


def file_name(path: str) -> str:
    """Extract the file name from a path."""
    return f"substring_index({path}, '/', -1)"


def table_name(path: str) -> str:
    """Derive the target table name from a CSV path by removing the directory and extension."""
    return f"regexp_replace({file_name(path)}, r'{_CSV_EXTENSION_PATTERN}', '')"
