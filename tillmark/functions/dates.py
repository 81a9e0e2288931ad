"""Date expressions. For TIMESTAMP_NTZ inputs, results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from tillmark.functions.text import text_literal

# Portuguese weekday names used in reports, starting with Monday.
DAY_NAMES = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)


def month_start(date_expr: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(date({date_expr}), 'month')"


def midnight(day: date) -> str:
    """Return the start of ``day`` as a TIMESTAMP_NTZ literal, which allows predicate pushdown."""
    return f"TIMESTAMP_NTZ'{day} 00:00:00'"


def iso_dow(day: str) -> str:
    """Return the ISO weekday number (Monday = 1, Sunday = 7)."""
    return f"(weekday({day}) + 1)"


def day_name(dow: str, names: Sequence[str] = DAY_NAMES) -> str:
    """Map an ISO weekday number to its name."""
    return f"elt({dow}, {', '.join(map(text_literal, names))})"


def add_months(day: date, months: int) -> date:
    """Return the first day of the month ``months`` months after ``day`` (before, if negative)."""
    month_index = day.month - 1 + months
    return date(day.year + month_index // 12, month_index % 12 + 1, 1)
