"""Tests for staging, loading, reconciling and logging a metric, standalone and in the nightly run."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import Crash, collect_sorted_rows
from wardflow import Scope, examples
from wardflow.audit.ledger import COUNT_LEDGER
from wardflow.audit.logs import ALERT_OUTBOX, FAILURE_LOG, SUCCESS_LOG
from wardflow.audit.reconcile import CountMismatchError
from wardflow.audit.reliability import compute_task_stats
from wardflow.audit.run import Run, TaskAttempt, read_journal
from wardflow.plans import metric_jobs, transfer
from wardflow.plans.metric_jobs import (
    DAILY_PRESCRIPTIONS,
    DAILY_VISITS,
    daily_prescriptions,
    daily_visits,
)
from wardflow.plans.nightly import get_due_jobs, nightly_run
from wardflow.session import run_concurrently
from wardflow.sources.staging import read_staged
from wardflow.sources.table import read_table

DAY = date(2024, 1, 15)
NEXT_DAY = date(2024, 1, 16)
HOSPITALS = [
    {"facility_id": 1, "facility_name": "North"},
    {"facility_id": 2, "facility_name": "South"},
]
TWO_DAY_VISITS = [
    {"facility_id": code, "entered_at": str(day)}
    for code in (1, 2)
    for day in (DAY, NEXT_DAY)
]


def read_stored_rows(spark, output, spec, *columns):
    return collect_sorted_rows(read_table(spark, output, spec.name), *columns)


def make_flaky_job(job, times):
    """Return a copy of ``job`` whose extract step fails on the first ``times`` attempts."""
    failures = iter(range(times))

    def extract(*args):
        if next(failures, None) is not None:
            raise Crash("the source is away")
        return job.extract(*args)

    return replace(job, extract=extract)


def test_load_is_timestamped_counted_and_logged_per_hospital(spark, source, output):
    daily_visits(
        spark, source(visits=TWO_DAY_VISITS, facilities=HOSPITALS), output=output
    )

    assert read_stored_rows(
        spark,
        output,
        COUNT_LEDGER,
        "dag_id",
        "source_row",
        "destination_row",
        "outcome",
    ) == [
        ("daily_visits", 4, 4, "matched"),
        ("daily_visits.1", 2, 2, "matched"),
        ("daily_visits.2", 2, 2, "matched"),
    ]
    log_entries = read_stored_rows(
        spark, output, SUCCESS_LOG, "task_id", "hospital_name"
    )
    assert {task for task, _ in log_entries} == {"create", "export", "load", "compare"}
    assert {("compare", "North"), ("compare", "South")} < set(log_entries)
    assert all(
        loaded_at
        for (loaded_at,) in read_stored_rows(
            spark, output, DAILY_VISITS.destination, "date_time"
        )
    )
    assert read_stored_rows(spark, output, ALERT_OUTBOX) == []
    assert list(Path(output, "staging").iterdir()) == []


def test_rerun_replaces_only_days_and_facilities_in_scope(spark, source, output):
    daily_prescriptions(spark, source(prescriptions=TWO_DAY_VISITS), output=output)
    for _ in range(2):
        daily_prescriptions(
            spark,
            source(prescriptions=TWO_DAY_VISITS * 3),
            Scope.day(DAY, facilities=(2,)),
            output,
        )

    counts = read_stored_rows(
        spark, output, DAILY_PRESCRIPTIONS.destination, "facility_id", "day", "rx_count"
    )
    assert counts == [(1, DAY, 1), (1, NEXT_DAY, 1), (2, DAY, 3), (2, NEXT_DAY, 1)]


def test_concurrent_runs_are_all_recorded_in_shared_ledger(spark, output):
    def run_job(name):
        with Run(spark, output) as run, run.task(
            TaskAttempt(name, "compare", source_row=1, destination_row=1)
        ):
            pass

    run_concurrently(spark, *(partial(run_job, name) for name in "abc"))
    for spec in (COUNT_LEDGER, SUCCESS_LOG):
        assert read_stored_rows(spark, output, spec, "dag_id") == [
            ("a",),
            ("b",),
            ("c",),
        ]


def test_missing_row_records_one_mismatch_one_failure_and_one_alert(
    spark, source, output, monkeypatch
):
    monkeypatch.setattr(
        transfer, "read_staged", lambda *args: read_staged(*args).limit(3)
    )
    with pytest.raises(CountMismatchError):
        daily_prescriptions(spark, source(prescriptions=TWO_DAY_VISITS), output=output)

    assert read_stored_rows(
        spark, output, COUNT_LEDGER, "source_row", "destination_row", "outcome"
    ) == [(4, 3, "mismatched")]
    assert read_stored_rows(spark, output, FAILURE_LOG, "error_message") == [
        ("Row count mismatch detected.",)
    ]
    [(body,)] = read_stored_rows(spark, output, ALERT_OUTBOX, "body")
    assert body.endswith(
        "<br>Source Row Count: 4</br>\n<br>Destination Row Count: 3</br>"
    )
    assert ("compare",) not in read_stored_rows(spark, output, SUCCESS_LOG, "task_id")


def test_per_hospital_mismatch_raises_alerts_even_when_totals_match(
    spark, source, output, monkeypatch
):
    def read_with_wrong_facility(*args):
        return read_staged(*args).withColumns(
            {"facility_id": F.lit(1), "facility_name": F.lit("North")}
        )

    monkeypatch.setattr(transfer, "read_staged", read_with_wrong_facility)
    with pytest.raises(CountMismatchError):
        daily_visits(
            spark, source(visits=TWO_DAY_VISITS, facilities=HOSPITALS), output=output
        )

    assert read_stored_rows(spark, output, ALERT_OUTBOX, "hospital_name") == [
        ("North",),
        ("South",),
    ]


def test_failed_export_succeeds_on_retry_without_alert(
    spark, source, output, retry_delays
):
    job = make_flaky_job(DAILY_PRESCRIPTIONS, times=1)
    assert (
        transfer.run_single_transfer(
            spark, job, source(prescriptions=TWO_DAY_VISITS), output=output
        ).count()
        == 4
    )

    assert retry_delays == [60]
    assert read_stored_rows(spark, output, ALERT_OUTBOX) == []
    stats_df = compute_task_stats(read_journal(spark, f"{output}/journal"))
    assert collect_sorted_rows(
        stats_df.where("rescued_runs = 1"), "task_id", "tries"
    ) == [("export", 2)]


def test_visit_history_quarantines_undated_visits_and_adds_no_duplicates(
    spark, source, output
):
    history_df = examples.visit_history(
        spark, source(visits=[{}, {"entered_at": None}]), output=output
    )

    assert collect_sorted_rows(history_df) == [(1, DAY, 1)]
    quarantine_spec = metric_jobs.VISIT_HISTORY.side_table
    assert read_stored_rows(
        spark, output, quarantine_spec, "facility_id", "day", "visit_count"
    ) == [(1, None, 1)]


def test_monthly_job_is_due_only_on_first_day_of_month():
    assert "monthly_avg_visits" not in [
        due.job.name for due in get_due_jobs(date(2024, 1, 2))
    ]
    scopes = {
        due.job.name: due.scope
        for due in get_due_jobs(date(2024, 1, 1), facilities=(7,))
    }
    assert scopes["monthly_avg_visits"] == Scope(
        date(2023, 12, 1), date(2024, 1, 1), (7,)
    )
    assert scopes["daily_billing"] == Scope(date(2023, 12, 31), date(2024, 1, 1), (7,))
    assert scopes["visit_history"] == Scope(facilities=(7,))


def test_nightly_run_continues_after_job_failure_and_can_be_rerun(
    spark, source, output, monkeypatch
):
    folder = source(
        visits=TWO_DAY_VISITS, prescriptions=TWO_DAY_VISITS, facilities=HOSPITALS
    )
    monkeypatch.setattr(
        metric_jobs, "DAILY_PRESCRIPTIONS", make_flaky_job(DAILY_PRESCRIPTIONS, times=2)
    )
    report_df = nightly_run(spark, folder, NEXT_DAY, facilities=(2,), output=output)

    assert collect_sorted_rows(report_df.where("NOT matched")) == [
        ("daily_prescriptions", None, None, False, None)
    ]
    assert read_stored_rows(spark, output, FAILURE_LOG, "task_id", "error_message") == [
        ("export", "Crash: the source is away")
    ]
    assert read_stored_rows(spark, output, ALERT_OUTBOX, "dag_id") == [
        ("daily_prescriptions",)
    ]
    successes = read_stored_rows(spark, output, SUCCESS_LOG, "dag_id", "hospital_name")
    assert len(successes) == 7
    assert ("daily_visits", "South") in successes

    nightly_run(spark, folder, NEXT_DAY, facilities=(2,), output=output)
    ledger_rows = read_stored_rows(
        spark, output, COUNT_LEDGER, "execution_date", "local_run_time", "outcome"
    )
    assert (
        ledger_rows
        == [(datetime(2024, 1, 15, 18, 30), "2024-01-16T00:00:00+05:30", "matched")] * 8
    )
    assert read_stored_rows(spark, output, SUCCESS_LOG, "dag_id") == read_stored_rows(
        spark, output, COUNT_LEDGER, "dag_id"
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in metric_jobs.METRICS.items()
        if "source_row_count" in job.destination.columns
    ],
)
def test_single_facility_rerun_is_idempotent(spark, odd_source, output, name):
    job = metric_jobs.METRICS[name]
    all_rows = collect_sorted_rows(
        transfer.run_single_transfer(spark, job, odd_source, output=output)
    )
    assert (
        0
        < transfer.run_single_transfer(
            spark, job, odd_source, Scope(facilities=(1,)), output
        ).count()
        < len(all_rows)
    )
    assert read_stored_rows(spark, output, job.destination) == all_rows


def test_per_hospital_loads_maintain_daily_total_and_record_period_in_ledger(
    spark, source, output
):
    folder = source(prescriptions=TWO_DAY_VISITS)
    for facility_id in (1, 2):
        daily_prescriptions(
            spark, folder, Scope.day(DAY, facilities=(facility_id,)), output
        )
    assert read_stored_rows(
        spark,
        output,
        DAILY_PRESCRIPTIONS.destination,
        "facility_id",
        "source_row_count",
    ) == [(1, 2), (2, 2)]
    assert (
        read_stored_rows(spark, output, COUNT_LEDGER, "first_day", "data_day")
        == [(DAY, DAY)] * 2
    )


def test_non_numeric_facility_id_is_rejected_without_retry(spark, source, retry_delays):
    folder = source(prescriptions=[{"facility_id": -4}, {"facility_id": 4}])
    assert collect_sorted_rows(
        daily_prescriptions(spark, folder, Scope(facilities=(" -4",))), "facility_id"
    ) == [(-4,)]
    with pytest.raises(ValueError, match="4l003"):
        daily_prescriptions(spark, folder, Scope(facilities=(4, "4l003")))
    with pytest.raises(ValueError, match="4l003"):
        nightly_run(spark, folder, NEXT_DAY, facilities=("4l003",))
    assert retry_delays == []
