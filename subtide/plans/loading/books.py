"""Period close and restatement of the monthly revenue table.

Each close covers the days since the previous one. A row is late-arriving if it was recorded after the close that
covered its event date. The `is_late` flag is persisted, so later closes never change earlier figures.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, lit, to_date

from subtide.functions.dates import month_start
from subtide.functions.events import recorded_before
from subtide.functions.numbers import money_or_zero, sum_money
from subtide.operators.frames import aggregate
from subtide.storage.scratch import staged
from subtide.storage.warehouse import Warehouse

MONTHLY_REVENUE_TABLE = "monthly_revenue"


def _get_close_dates(warehouse: Warehouse) -> list[date]:
    return [date.fromisoformat(day) for day in warehouse.notes.get("book_closings", [])]


def _build_ledger_entries(revenue: DataFrame, is_late: bool) -> DataFrame:
    return revenue.distinct().withColumns(
        {"is_late": lit(is_late), "revenue_month": month_start("event_date")}
    )


def _recorded_by(cutoff_date: date) -> Column:
    return recorded_before(cutoff_date + timedelta(days=1))


def close(warehouse: Warehouse, revenue: DataFrame, as_of: date) -> None:
    """Close the period ending on `as_of`, unless it is already closed.

    Appends the deduplicated rows dated since the last close and recorded by the end of `as_of`.
    """
    close_dates = _get_close_dates(warehouse)
    if close_dates and as_of <= close_dates[-1]:
        return
    open_period_rows = (
        revenue.filter(col("event_date") > close_dates[-1]) if close_dates else revenue
    )
    on_time_rows = open_period_rows.filter(
        (col("event_date") <= as_of) & _recorded_by(as_of)
    )
    if not close_dates:
        warehouse.drop(MONTHLY_REVENUE_TABLE)
    warehouse.append(
        MONTHLY_REVENUE_TABLE,
        _build_ledger_entries(on_time_rows, is_late=False),
        partition_by="revenue_month",
    )
    warehouse.notes["book_closings"] = [str(day) for day in (*close_dates, as_of)]
    warehouse.commit()


def restate(warehouse: Warehouse, revenue: DataFrame) -> None:
    """Add late-arriving rows that are not yet stored, rewriting only the affected month partitions."""
    ledger = warehouse.read(MONTHLY_REVENUE_TABLE)
    close_dates = _get_close_dates(warehouse)
    period_close_date = array_min(
        F.filter(lit(close_dates), lambda day: day >= col("event_date"))
    )
    candidates = revenue.filter(
        (col("event_date") <= close_dates[-1]) & ~_recorded_by(close_dates[0])
    )
    late_rows = _build_ledger_entries(
        candidates.filter(to_date("recorded_at") > period_close_date), is_late=True
    )
    with staged(
        warehouse.spark,
        late_rows.join(ledger.filter("is_late"), "event_id", "left_anti"),
    ) as missing_rows:
        affected_months = [
            row.revenue_month
            for row in missing_rows.select("revenue_month").distinct().collect()
        ]
        if affected_months:
            restated = warehouse.read(
                MONTHLY_REVENUE_TABLE, partitions=affected_months
            ).unionByName(missing_rows)
            warehouse.replace_partitions(
                MONTHLY_REVENUE_TABLE, restated, "revenue_month"
            )
            warehouse.commit()


def build_restatement_report(ledger: DataFrame, as_of: date) -> DataFrame:
    """Compare revenue at close with restated revenue for each month up to `as_of`."""
    return aggregate(
        ledger.filter(col("event_date") <= as_of),
        ["revenue_month"],
        closed_revenue=money_or_zero(sum_money(expr("if(is_late, NULL, amount)"))),
        late_count="count_if(is_late)",
        restated_revenue=money_or_zero(sum_money("amount")),
        is_restated="bool_or(is_late)",
    )
