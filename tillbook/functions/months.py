"""Calendar month helpers. A month is always represented by its month-end date."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_end(date_col: Column | str) -> Column:
    """Return the last day of the month containing a date or timestamp."""
    return F.last_day(date_col)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month containing a date or timestamp."""
    return F.trunc(date_col, "month")


def shift_month(month: Column | str, num_months: Column | int) -> Column:
    """Return the month-end date ``num_months`` calendar months later, or earlier if negative."""
    return F.last_day(F.add_months(month, num_months))


def month_index(month: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(month) * 12 + F.month(month) - 1


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return month_index(end) - month_index(start)


def month_from_index(index: Column) -> Column:
    """Convert a ``month_index`` value back to a month-end date."""
    return F.last_day(F.make_date(F.floor(index / 12), F.pmod(index, 12) + 1, F.lit(1)))


def month_before(month: date) -> date:
    return month.replace(day=1) - timedelta(days=1)


def month_after(month: date) -> date:
    return month_before(month.replace(day=1) + timedelta(days=63))
