"""Reporting periods and calendar helpers."""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, datediff, expr, get, lit, next_day

from claimloom.functions.columns import ColumnLike, as_column


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. The range is empty if `end` is None, as happens with empty feeds."""

    start: date
    end: date | None

    def holds(self, date_col: ColumnLike = "claim_date") -> Column:
        if self.end is None:
            return lit(False)
        if isinstance(date_col, str):
            return expr(
                f"{date_col} >= DATE '{self.start}' AND {date_col} <= DATE '{self.end}'"
            )
        return date_col.between(self.start, self.end)


def get_to_date_period_starts(as_of: date, launch: date) -> dict[str, date]:
    """Return the start dates of the launch-, year-, quarter- and month-to-date periods for `as_of`."""
    return {
        "LTD": launch,
        "YTD": as_of.replace(month=1, day=1),
        "QTD": as_of.replace(month=as_of.month - (as_of.month - 1) % 3, day=1),
        "MTD": as_of.replace(day=1),
    }


def get_to_date_periods(end: date | None, launch: date) -> dict[str, DateRange]:
    """Return the LTD, YTD, QTD and MTD date ranges ending on `end`."""
    return {
        name: DateRange(start, end)
        for name, start in get_to_date_period_starts(end or launch, launch).items()
    }


def previous_saturday(as_of: date) -> date:
    """Return the end date of the last complete Sunday-to-Saturday week."""
    return as_of - timedelta(days=(as_of.weekday() - calendar.SUNDAY) % 7 + 1)


def week_start(date_col: ColumnLike, weekday: str) -> Column:
    """Return the most recent `weekday` (e.g. 'Fri') on or before the date."""
    return date_sub(next_day(date_col, weekday), 7)


def first_repeat_within(dates: ColumnLike, max_gap_days: int) -> Column:
    """Return the first date within `max_gap_days` of the previous one. `dates` must be distinct and ascending."""
    dates = as_column(dates)
    return get(
        F.filter(
            dates,
            lambda day, index: datediff(day, get(dates, index - 1)) <= max_gap_days,
        ),
        0,
    )
