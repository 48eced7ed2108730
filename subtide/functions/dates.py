"""Calendar arithmetic in whole months."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, lit, make_date, trunc


def month_start(day: Column | str) -> Column:
    """Truncate `day` to the first day of its month."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months map to consecutive integers."""
    return F.year(day) * 12 + F.month(day) - 1


def date_to_month_number(day: date) -> int:
    """Return the `month_number` of a Python date."""
    return day.year * 12 + day.month - 1


def next_month_end(day: date) -> date:
    """Return the last day of the month following `day`."""
    year, month = divmod(date_to_month_number(day) + 2, 12)
    return date(year, month + 1, 1) - timedelta(days=1)


def month_from_number(month_index: Column | str) -> Column:
    """Convert a `month_number` back to the first day of that month."""
    return add_months(make_date(lit(0), lit(1), lit(1)), month_index)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between `start` and `end`, e.g. 1 for 31 May to 1 June.

    Spark's `months_between` measures elapsed time instead and would give 0 whole months for those dates.
    """
    return month_number(end) - month_number(start)


def service_end_date(as_of: date) -> Column:
    """Return the customer's churn date, falling back to `as_of` when it is null."""
    return coalesce("churn_date", lit(as_of))


def tenure_in_months(as_of: date) -> Column:
    """Count the month boundaries from signup to the end of service; negative if the dates are reversed."""
    return calendar_months_between("signup_date", service_end_date(as_of))
