"""Calendars and time series gap filling. Daily and monthly means must include empty periods."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import add_months
from tillmark.functions.windows import over
from tillmark.plans.parallel import repartition_by_keys

# Sentinel bounds for an empty DataFrame; a calendar that starts or ends with them is empty.
_EMPTY_DATE_RANGE = date(9000, 1, 1), date(1900, 1, 1)


@dataclass(frozen=True)
class Holdout:
    """A test period of ``length`` whole months, starting on ``first``."""

    first: date = date(2026, 1, 1)
    length: int = 3

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.length < 1:
            raise ValueError("A holdout is one or more whole months")

    def __str__(self) -> str:
        return f"{self.first:%Y-%m}:{self.length}"

    @classmethod
    def parse(cls, text: str) -> Holdout:
        """Parse the first month and, optionally, the number of months, as in ``2026-01:3``."""
        month, _, length = text.partition(":")
        return cls(date.fromisoformat(f"{month}-01"), int(length or cls.length))

    @property
    def months(self) -> list[date]:
        return [add_months(self.first, offset) for offset in range(self.length)]

    @property
    def last(self) -> date:
        return self.months[-1]

    @property
    def last_day(self) -> date:
        return add_months(self.first, self.length) - timedelta(1)

    @property
    def train_end(self) -> date:
        return self.first - timedelta(1)

    def months_before(self, months: int) -> date:
        return add_months(self.first, -months)


HOLDOUT = Holdout()


@dataclass(frozen=True)
class Calendar:
    """Every ``"day"`` or ``"month"`` from ``first`` to ``last``; empty if ``first`` is later.

    A period's *step* is its 0-based index in the calendar.
    """

    period: str
    first: date
    last: date

    @classmethod
    def days(cls, first: date, last: date) -> Calendar:
        return cls("day", first, last)

    @classmethod
    def months(cls, first: date, last: date) -> Calendar:
        return cls("month", first.replace(day=1), last.replace(day=1))

    @property
    def length(self) -> int:
        if self.period == "day":
            return max((self.last - self.first).days + 1, 0)
        years = self.last.year - self.first.year
        months = self.last.month - self.first.month
        return max(years * 12 + months + 1, 0)

    def step_of(self, ts_expr: str) -> str:
        """Return SQL for the step of a date or timestamp, which may lie outside the calendar."""
        if self.period == "day":
            return f"datediff(date({ts_expr}), DATE'{self.first}')"
        return f"((year({ts_expr}) - {self.first.year}) * 12 + month({ts_expr}) - {self.first.month})"

    def period_at(self, step_expr: str) -> str:
        """Return SQL for the start date of the period at a step."""
        add_function = "date_add" if self.period == "day" else "add_months"
        return f"{add_function}(DATE'{self.first}', {step_expr})"

    def clamp(self, ts_expr: str) -> str:
        """Return SQL for a timestamp's period, clamped to one period beyond either calendar end."""
        return self.period_at(
            f"least(greatest({self.step_of(ts_expr)}, -1), {self.length})"
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the calendar as a DataFrame with one column, named after its period."""
        steps = spark.range(self.length, numPartitions=1)
        return steps.selectExpr(f"{self.period_at('int(id)')} AS {self.period}")


def date_bounds(df: DataFrame, ts_col: str = "placed_at") -> tuple[date, date]:
    """Eagerly collect the min and max date of a timestamp column so that filters can use them."""
    ((first, last),) = df.selectExpr(
        f"date(min({ts_col}))", f"date(max({ts_col}))"
    ).collect()
    return _EMPTY_DATE_RANGE if first is None else (first, last)


def day_calendar(df: DataFrame, ts_col: str = "placed_at") -> Calendar:
    """Return a daily calendar from the earliest to the latest timestamp."""
    return Calendar.days(*date_bounds(df, ts_col))


def month_calendar(df: DataFrame, end: date, ts_col: str = "placed_at") -> Calendar:
    """Return a monthly calendar from the earliest timestamp through the month of ``end``."""
    first, _ = date_bounds(df, ts_col)
    return Calendar.months(first, end)


def fill_gaps(df: DataFrame, calendar: Calendar, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per calendar period and series, zero-filling the missing periods.

    ``df`` must be unique by ``keys`` and period. Rows outside the calendar are dropped, but their
    series still appear. With keys there is no join: each row generates the periods up to the next
    row of its series, and the result stays partitioned by ``keys`` for downstream window functions.
    """
    period = calendar.period
    if not keys:
        return calendar.frame(df.sparkSession).join(df, period, "left").fillna(0)

    value_cols = [column for column in df.columns if column not in (*keys, period)]
    window = over(keys, period)
    return (
        repartition_by_keys(df, *keys)
        .selectExpr("*", f"{calendar.step_of(period)} AS _own")
        .selectExpr(
            "*",
            f"IF(lag(_own) {window} IS NULL, 0, greatest(_own, 0)) AS _start",
            f"least(lead(_own) {window}, {calendar.length}) - 1 AS _stop",
        )
        .selectExpr(
            "*", "explode(IF(_start <= _stop, sequence(_start, _stop), NULL)) AS _step"
        )
        .selectExpr(
            *keys,
            f"{calendar.period_at('_step')} AS {period}",
            *[f"IF(_step = _own, {column}, 0) AS {column}" for column in value_cols],
        )
    )
