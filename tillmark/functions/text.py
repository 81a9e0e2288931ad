"""Spark SQL string expressions."""

from __future__ import annotations

# Code points with the Unicode White_Space property. By default, Spark trims only the ASCII space.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def identifier(name: str) -> str:
    """Quote a column name for Spark SQL. The name may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip(value: str) -> str:
    """Trim leading and trailing Unicode whitespace.

    Trimming a character set is slow, so values that start and end with visible ASCII skip it.
    """
    last_byte = f"substr(binary({value}), -1)"
    is_trimmed = f"{value} >= '!' AND {value} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"IF({is_trimmed}, {value}, btrim({value}, '{WHITE_SPACE}'))"


def is_blank(value: str) -> str:
    """Check whether a value is empty or all whitespace. Null input yields null."""
    return f"({strip(value)} = '')"


def full_match(value: str, pattern: str) -> str:
    """Check whether the entire value matches a regular expression."""
    return rf"({value} RLIKE r'\A(?:{pattern})\z')"


def quote_identifier(value: str) -> str:
    """Format a value as a double-quoted ANSI SQL identifier, doubling any embedded quotes."""
    return f"""concat('"', replace({value}, '"', '""'), '"')"""
