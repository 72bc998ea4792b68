"""Test idempotency and crash recovery of reloads, backfills and merges."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SAMPLE_JOBS,
    assert_matches_sql,
    crash_before_publishing,
    make_payload,
    make_profile,
    collect_sorted_rows,
)
from wardflow.audit.ledger import EXPORT_LEDGER
from wardflow.examples import load_periods, restate_late_billing
from wardflow.incremental.billing import (
    CURRENT_RECEIPTS,
    RUNNING_TOTALS,
    merge_receipt_corrections,
)
from wardflow.incremental.profiles import CURRENT_PROFILES, upsert_profiles
from wardflow.plans.reloads import (
    RELOADED_PRESCRIPTIONS,
    RELOADED_VISITS,
    ensure_destination,
    repair_stale_days,
)
from wardflow.sources.table import Table, read_table


@pytest.mark.parametrize(
    ("name", "table", "version"),
    [
        ("load_periods", RELOADED_VISITS, 2),
        ("reload_facilities", RELOADED_PRESCRIPTIONS, 2),
        ("update_ledger_day", EXPORT_LEDGER, 2),
        ("restate_late_billing", RUNNING_TOTALS, 2),
        ("merge_receipt_corrections", CURRENT_RECEIPTS, 4),
        ("upsert_profiles", CURRENT_PROFILES, 4),
    ],
)
def test_crashed_job_leaves_table_readable_and_completes_on_rerun(
    spark, odd_source, output, name, table, version
):
    with crash_before_publishing(table, version):
        SAMPLE_JOBS[name](spark, odd_source, output=output)
    assert Table(spark, output, table).read().count() > 0
    for _ in range(2):
        assert_matches_sql(
            SAMPLE_JOBS[name](spark, odd_source, output=output), odd_source, name
        )


@pytest.mark.parametrize(
    "name",
    [
        "count_ledger",
        "reconcile_ledger",
        "success_log",
        "failure_log",
        "alert_outbox",
        "facility_daily_scorecard",
    ],
)
def test_job_is_idempotent(spark, odd_source, output, name):
    SAMPLE_JOBS[name](spark, odd_source, output=output)
    assert_matches_sql(
        SAMPLE_JOBS[name](spark, odd_source, output=output), odd_source, name
    )


def test_ensure_destination_preserves_existing_rows(spark, source, output):
    ensure_destination(spark, source(visits=[{}]), output)
    summary_df = ensure_destination(
        spark, source(visits=[{"facility_id": 2}, {"facility_id": 3}]), output
    )
    assert set(collect_sorted_rows(summary_df, "filled_rows")) == {(1,)}


def test_reload_clears_day_when_cancellation_has_different_date(spark, source):
    visit = {"visit_no": 1, "entered_at": "2024-02-17 09:00"}
    cancellation = {
        "visit_no": 1,
        "entered_at": None,
        "is_valid": 0,
        "arrived_at": "2024-04-01",
    }
    loaded_df = load_periods(spark, source(visits=[{}, visit, cancellation]))
    assert collect_sorted_rows(loaded_df) == [(1, date(2024, 1, 15), 1, 1)]


def test_second_repair_finds_no_stale_days(spark, odd_source, output):
    assert repair_stale_days(spark, odd_source, output=output).count() > 0
    assert repair_stale_days(spark, odd_source, output=output).count() == 0


def test_later_valid_version_restores_cancelled_receipt(spark, source, output):
    versions = [
        {"receipt_no": 1, "arrived_at": "0001-01-01"},
        {"receipt_no": 1, "is_valid": None, "arrived_at": "2024-01-20"},
        {"receipt_no": 1, "amount": None, "arrived_at": "2024-03-01"},
    ]
    snapshots = [
        collect_sorted_rows(
            merge_receipt_corrections(
                spark, source(payments=versions[:num_versions]), output
            ),
            "amount",
        )
        for num_versions in (1, 2, 3)
    ]
    assert snapshots == [[(10,)], [], [(None,)]]


def test_merges_keep_rows_with_tied_or_out_of_order_arrival_times(
    spark, source, output
):
    arrivals = ["2024-03-05", "2042-01-01", "2024-03-05", "2024-03-06", "2023-01-01"]
    payments = [
        {"receipt_no": number, "arrived_at": time}
        for number, time in enumerate(arrivals)
    ]
    body = make_payload(make_profile())
    responses = [
        {"response_id": number, "fetched_at": time, "payload": body}
        for number, time in enumerate(arrivals)
    ]
    for num_rows in (2, 5, 5):
        source_dir = source(
            payments=payments[:num_rows], profile_payloads=responses[:num_rows]
        )
        assert merge_receipt_corrections(spark, source_dir, output).count() == num_rows
        assert collect_sorted_rows(
            upsert_profiles(spark, source_dir, output), "responses"
        ) == [(num_rows,)]
    for num_copies in (1, 2, 2):
        source_dir = source(
            payments=payments[:2] * num_copies + payments[2:] * (num_copies - 1)
        )
        totals_df = restate_late_billing(spark, source_dir, output)
        assert collect_sorted_rows(totals_df, "total_bill") == [
            ({1: 20, 2: 70}[num_copies],)
        ]


def test_incremental_batch_does_not_rewrite_existing_rows(spark, source, output):
    def count_rows_written(spec):
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(output, spec.name).rglob("*.parquet")
        )

    payments = [
        {"receipt_no": n, "arrived_at": datetime(2024, 1 + n % 2, 1)}
        for n in range(500)
    ]
    responses = [
        {"response_id": n, "payload": make_payload(make_profile(f"user{n}"))}
        for n in range(500)
    ]
    cancellation = {"receipt_no": 7, "is_valid": 0, "arrived_at": "2024-02-20"}
    stale_receipt = {"receipt_no": 7, "arrived_at": "2024-02-10"}
    refetched = {
        "response_id": 900,
        "fetched_at": "2024-02-20",
        "payload": make_payload(make_profile("user7")),
    }
    for new_payments, new_responses in (
        ([], []),
        ([cancellation], [refetched]),
        ([cancellation, stale_receipt], [refetched]),
    ):
        source_dir = source(
            payments=payments + new_payments, profile_payloads=responses + new_responses
        )
        arrived_from = date(2024, 2, 5) if new_payments else None
        merge_receipt_corrections(spark, source_dir, output, arrived_from)
        upsert_profiles(spark, source_dir, output, arrived_from)
    assert (
        count_rows_written(CURRENT_RECEIPTS),
        count_rows_written(CURRENT_PROFILES),
    ) == (502, 501)
    assert [
        read_table(spark, output, spec.name).count()
        for spec in (CURRENT_RECEIPTS, CURRENT_PROFILES)
    ] == [499, 500]
