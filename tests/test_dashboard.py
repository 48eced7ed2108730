"""Tests for slicer-filtered dashboard visuals, month rollover and the report pack."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from subtide.functions.dates import next_month_end
from subtide.plans.delivery import pack
from tests.support.compare import connect, run_reference_sql
from tests.support.tables import make_payment, make_touch, update

JUNE, JULY = date(2024, 6, 30), date(2024, 7, 31)
EVENT_TABLES = {
    "marketing_touchpoints": [make_touch(1, 1, "Fair", "2024-01-01")],
    "revenue_events": [make_payment(1, 1, None)],
}


def unpivot_report(name: str, data_dir: str, measures: list[str]) -> list[tuple]:
    report = run_reference_sql(name, data_dir)
    records = [dict(zip(report.columns, row), item=row[0]) for row in report.fetchall()]
    return [
        (row["item"] and str(row["item"]), measure, row[measure])
        for row in records
        for measure in measures
    ]


def test_next_month_end_handles_year_rollover():
    dates = [date(2023, 11, 30), date(2023, 12, 31), date(2024, 1, 1)]
    assert list(map(next_month_end, dates)) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
