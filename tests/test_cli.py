"""Tests for running jobs from the command line."""

from datetime import date
from pathlib import Path

import pytest

from lastword import cli
from lastword.feeds import LOCATION, SALES, SUPPLIER
from lastword.jobs import JOBS
from lastword.statements import load_sql
from tests.compare import assert_matches_sql
from tests.tables import write_landing_file, generate_edge_case_rows


@pytest.fixture
def run(spark, output):
    tenant_args = ["--root", output.root, "--tenant", output.tenant]
    return lambda *args: cli.run(spark, cli.parse_args([*args, *tenant_args]))


def test_job_publishes_to_tenant_directory(run, odd_source, output, capsys):
    run(
        "current_snapshots_run",
        "--source",
        odd_source,
        "--feeds",
        "location",
        "--single-file",
    )
    assert Path(output.snapshot(LOCATION)).is_file()
    assert not Path(output.snapshot(SALES)).exists()
    assert LOCATION.snapshot_path in capsys.readouterr().out


def test_save_as_writes_report(spark, run, odd_source, output):
    run("product_abc_classes", "--source", odd_source, "--save-as", "abc")
    saved = spark.read.parquet(output.table("abc"))
    assert_matches_sql(saved, load_sql("product_abc_classes"), odd_source)


def test_streaming_job_processes_available_data_and_stops(run, landing, output):
    write_landing_file(
        landing, SUPPLIER, "first", generate_edge_case_rows(SUPPLIER, 10)
    )
    run("follow_snapshot", "--landing", landing, "--feed", "supplier")
    assert Path(output.snapshot(SUPPLIER)).exists()


def test_options_are_parsed_to_parameter_types():
    arguments = (
        "sales_as_of_backfill --source in --root out --days 2024-01-31 2024-02-29"
    )
    assert cli.parse_args(arguments.split()).days == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        "sales_current --source in",
        "margin_rollup --source in --save-as margins",
        "refresh_snapshots --landing in --root out --feeds sails",
        "price_delivery_rollback --source in --root out",
        "no_such_job",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.parse_args(arguments.split())


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
