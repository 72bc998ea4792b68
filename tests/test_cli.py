"""Tests for the command-line interface."""

import inspect
import json
from dataclasses import asdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    make_payload,
    make_profile,
    collect_sorted_rows,
)
from wardflow import cli
from wardflow.jobs import JOBS, STREAMS
from wardflow.sources.database import create_embedded_database
from wardflow.sources.table import Table
from wardflow.streaming.totals import BILLING_TOTALS


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command_line: cli.main(command_line.split())


def test_job_filters_by_date_range_and_facilities_and_writes_result(
    spark, run, source, output
):
    source_dir = source(
        prescriptions=[
            {},
            {"facility_id": 2},
            {"facility_id": 3},
            {"entered_at": "2024-01-16"},
        ]
    )
    path_args = f"--source {source_dir} --output {output} --result {output}/result"
    assert (
        run(
            f"daily_prescriptions {path_args} --start 2024-01-15 --end 2024-01-16 --facilities 1,3"
        )
        == 0
    )
    result_df = spark.read.parquet(f"{output}/result")
    assert collect_sorted_rows(result_df, "facility_id", "day") == [
        (1, date(2024, 1, 15)),
        (3, date(2024, 1, 15)),
    ]


def test_passwords_are_not_printed(run, source, output, capsys):
    run(
        f"flatten_profiles --source {source(profile_payloads=[{'payload': make_payload(make_profile())}])} --output {output}"
    )
    stdout = capsys.readouterr().out
    assert "asha" in stdout
    assert "password" not in stdout


def test_loads_database_config_from_file(spark, run, source, tmp_path, capsys):
    config_path = tmp_path / "database.json"
    config_path.write_text(json.dumps(asdict(create_embedded_database(spark))))
    source_dir = source(stays=[{"discharged_at": "2024-01-20"}])
    run(
        f"database_table_copy --source {source_dir} --table stays --database {config_path} --result {tmp_path}/copy"
    )
    run(f"discharges_at_source --source {config_path}")
    assert "2024-01-20" in capsys.readouterr().out


def test_stream_ingests_files_from_landing_directory(
    spark, run, source, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("first", "second"):
        pq.write_table(
            make_arrow_table("payments", [{}]), landing_dir / f"{name}.parquet"
        )
    source_dir = source(payment_modes=[{"mode_name": "Cash"}])
    assert (
        run(
            f"billing_keeper --source {source_dir} --landing {landing_dir} --output {output} --files-per-batch 1"
        )
        == 0
    )
    totals_table = Table(spark, output, BILLING_TOTALS)
    assert (
        totals_table.position,
        collect_sorted_rows(totals_table.read(), "total_bill"),
    ) == (1, [(20,)])


def test_failed_nightly_run_returns_nonzero_exit_code(run, tmp_path, output):
    assert (
        run(
            f"nightly_run --source {tmp_path}/absent --output {output} --as-of 2024-01-16"
        )
        == 1
    )


@pytest.mark.parametrize(
    "command", ["nightly_run", "load_periods", "update_ledger_day"]
)
def test_command_requires_explicit_date(run, command):
    with pytest.raises(SystemExit):
        run(f"{command} --source tables --output results")


def test_every_command_has_docstring_and_readme_entry():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    for name, function in (JOBS | STREAMS).items():
        assert inspect.getdoc(function)
        assert f"`{name}`" in readme
