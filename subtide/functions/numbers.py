"""Numeric column helpers. Monetary amounts stay exact decimals; division returns doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, rint, try_divide

MONEY_TYPE = "decimal(20,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def money(value: Column | str) -> Column:
    """Cast `value` to the decimal type used for all reported amounts."""
    return _to_column(value).cast(MONEY_TYPE)


def money_or_zero(value: Column | str) -> Column:
    """Cast `value` to `MONEY_TYPE`, replacing null with 0."""
    return money(coalesce(value, lit(0)))


def sum_money(amount: Column | str) -> Column:
    """Compute the exact sum of source amounts (at most ten digits each); null if there are none.

    Amounts are summed as integer cents. Spark would use BigDecimal for a decimal sum of this precision,
    which makes a pass over an event log about 50% slower. Sums above 9e16 raise the usual overflow error.
    """
    cents = rint(_to_column(amount).cast("double") * 100).cast("bigint")
    return money(F.sum(cents) * expr("0.01"))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null instead of raising on division by zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is 0."""
    return safe_divide(_to_column(part) * 100, total)


def integer_part(value: Column | str) -> Column:
    """Truncate a non-negative double, first rounding to six decimals to absorb floating-point error."""
    return floor(_to_column(value) + 0.0000005)
