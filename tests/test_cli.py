"""Tests for the command-line interface."""

from datetime import date

import pytest

from subtide import cli
from subtide.catalog import discover_jobs
from subtide.storage.warehouse import Warehouse
from tests.support.tables import make_customer, make_payment


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_options_are_parsed_as_job_parameter_types():
    options = cli.build_parser().parse_args(
        ["risk_band", "export", "--as-of", "2024-01-31", "--limits", "20", "50"]
    )
    assert (options.data_dir, options.as_of, options.limits) == (
        "export",
        date(2024, 1, 31),
        [20, 50],
    )


def test_result_is_printed_and_saved(spark, export, output_dir, capsys):
    export_dir = export(customers=[make_customer(1, "2024-01-15")])
    cli.main(
        ["billing_schedule", export_dir, "--as-of", "2024-03-01", "--save", output_dir]
    )
    assert "2024-02-14" in capsys.readouterr().out
    assert Warehouse(spark, output_dir).read("billing_schedule").count() == 2


def test_report_rows_are_sorted_for_display(spark, export, capsys):
    revenue_by_tier = {"Growth": 300, "Enterprise": 200, "Starter": 100}
    export_dir = export(
        customers=[
            make_customer(i, tier=tier)
            for i, tier in enumerate([*revenue_by_tier, "Unpaid"])
        ],
        revenue_events=[
            make_payment(i, i, "2024-02-01", amount)
            for i, amount in enumerate(revenue_by_tier.values())
        ],
    )
    cli.main(["ltv_by_plan", export_dir])
    first_column = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert first_column == ["plan_tier", *revenue_by_tier, "Unpaid"]
