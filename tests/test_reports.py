"""Test boundary conditions of the report rules against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import make_source_df, collect_sorted_rows
from wardflow import Scope
from wardflow.audit.reliability import find_incidents, find_run_gaps
from wardflow.incremental.histories import build_stay_versions
from wardflow.reports.billing import find_duplicate_charges
from wardflow.reports.inpatients import (
    attribute_bills_to_stays,
    compute_occupancy,
    count_readmissions,
    merge_stays_into_spells,
    summarise_length_of_stay,
)
from wardflow.reports.patients import (
    find_abandoned_sessions,
    compute_visit_funnel,
    compute_retention_cohorts,
)
from wardflow.reports.visits import compute_open_day_averages, compute_trends

NEW_YEAR = datetime(2024, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def at_hour(hours: float) -> datetime:
    return NEW_YEAR + timedelta(hours=hours)


def make_stay(
    admission_no: int,
    admitted_at: datetime,
    discharged_at: datetime | None,
    **overrides: object
) -> dict:
    return {
        "admission_no": admission_no,
        "admitted_at": admitted_at,
        "discharged_at": discharged_at,
        **overrides,
    }


def test_funnel_attributes_events_to_latest_visit_within_24_hours(spark):
    visits_df = make_source_df(
        spark, "visits", [{"entered_at": at_hour(n)} for n in (0, 0, 2)]
    )
    prescriptions_df = make_source_df(
        spark, "prescriptions", [{"entered_at": at_hour(n)} for n in (-1, 0.5, 1, 2)]
    )
    lab_orders_df = make_source_df(spark, "lab_orders", [{"entered_at": at_hour(26)}])
    payments_df = make_source_df(
        spark,
        "payments",
        [
            {"paid_at": at_hour(26) + ONE_MICROSECOND},
            {"paid_at": at_hour(1), "facility_id": 2},
        ],
    )
    assert collect_sorted_rows(
        compute_visit_funnel(visits_df, prescriptions_df, lab_orders_df, payments_df)
    ) == [(1, NEW_YEAR.date(), 2, 2, 1, 0, 15.0)]


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    drafts = [
        {"rx_no": n, "entered_at": at_hour(hour), "is_autosave": 1}
        for n, hour in ((1, -0.5), (1, -0.5), (2, 0))
    ]
    for final_save_at, expected in (
        (at_hour(0.5), []),
        (at_hour(0.5) + ONE_MICROSECOND, [(1, 1, at_hour(-0.5), at_hour(0), 2)]),
    ):
        prescriptions_df = make_source_df(
            spark, "prescriptions", [*drafts, {"entered_at": final_save_at}]
        )
        assert (
            collect_sorted_rows(find_abandoned_sessions(prescriptions_df)) == expected
        )


def test_cohorts_break_first_visit_ties_by_lowest_facility_id(spark):
    visits = [
        {"facility_id": 2},
        {"facility_id": 1},
        {"facility_id": 3, "entered_at": "2024-03-01"},
        {"patient_id": 2},
    ]
    cohorts_df = compute_retention_cohorts(
        make_source_df(spark, "visits", visits)
    ).drop("cohort_month")
    assert collect_sorted_rows(cohorts_df) == [(1, 0, 2, 2, 1.0), (1, 2, 1, 2, 0.5)]


def test_duplicate_charge_is_within_300_seconds_of_previous_receipt(spark):
    five_minutes = timedelta(minutes=5)
    times = [
        NEW_YEAR,
        NEW_YEAR,
        NEW_YEAR + five_minutes,
        NEW_YEAR + 2 * five_minutes + ONE_MICROSECOND,
    ]
    receipts = [
        {"receipt_no": number, "paid_at": time} for number, time in enumerate(times)
    ]
    duplicates_df = find_duplicate_charges(
        make_source_df(spark, "payments", receipts * 2)
    )
    assert collect_sorted_rows(duplicates_df, "receipt_no", "previous_receipt_no") == [
        (1, 0),
        (2, 1),
    ]


def test_occupancy_counts_simultaneous_discharge_and_admission_once(spark):
    stays = [
        make_stay(1, at_hour(-100), at_hour(10)),
        make_stay(2, at_hour(10), at_hour(48)),
        make_stay(3, at_hour(30), None),
    ]
    occupancy_df = compute_occupancy(
        make_source_df(spark, "stays", stays), Scope(date(2024, 1, 1), date(2024, 1, 5))
    )
    assert [row[2:] for row in collect_sorted_rows(occupancy_df)] == [
        (1, 1),
        (1, 2),
        (1, 1),
        (1, 1),
    ]


def test_length_of_stay_percentiles_are_interpolated(spark):
    stays = [
        make_stay(number, NEW_YEAR, at_hour(length))
        for number, length in enumerate((0, 10, 20, 50, -1))
    ]
    [(_, _, *stats)] = collect_sorted_rows(
        summarise_length_of_stay(make_source_df(spark, "stays", stays))
    )
    assert stats == pytest.approx([4, 20, 15, 41, 50])


@pytest.mark.parametrize(
    ("elsewhere_at", "expected"),
    [
        (at_hour(0), (1, 0)),
        (at_hour(720), (1, 1)),
        (at_hour(720) + ONE_MICROSECOND, (1, 0)),
    ],
)
def test_cross_facility_readmission_is_counted_after_same_facility_readmission(
    spark, elsewhere_at, expected
):
    stays = [
        make_stay(1, at_hour(-5), at_hour(0)),
        make_stay(2, at_hour(9), None),
        make_stay(3, elsewhere_at, None, facility_id=2),
    ]
    assert collect_sorted_rows(
        count_readmissions(make_source_df(spark, "stays", stays)),
        "readmitted",
        "readmitted_elsewhere",
    ) == [expected]


def test_receipt_is_attributed_to_outer_stay_after_nested_stay_ends(spark):
    stays_df = make_source_df(
        spark,
        "stays",
        [
            make_stay(1, at_hour(0), None),
            make_stay(2, at_hour(5), at_hour(6)),
            make_stay(3, at_hour(9), at_hour(8)),
        ],
    )
    times = [
        at_hour(0) - ONE_MICROSECOND,
        at_hour(0),
        at_hour(5),
        at_hour(6),
        at_hour(6),
        at_hour(6) + ONE_MICROSECOND,
    ]
    bills_df = attribute_bills_to_stays(
        stays_df,
        make_source_df(spark, "payments", [{"paid_at": time} for time in times]),
    )
    assert collect_sorted_rows(
        bills_df, "admission_no", "receipt_count", "total_bill"
    ) == [(1, 2, 20), (2, 3, 30), (3, 0, 0)]


def test_spell_merges_stays_within_12_hours_of_latest_discharge(spark):
    stays = [
        make_stay(4, at_hour(0), at_hour(100)),
        make_stay(3, at_hour(1), at_hour(2), facility_id=2),
        make_stay(2, at_hour(112), at_hour(120), facility_id=None),
        make_stay(1, at_hour(132) + ONE_MICROSECOND, None),
    ]
    assert collect_sorted_rows(
        merge_stays_into_spells(make_source_df(spark, "stays", stays)).drop(
            "patient_id"
        )
    ) == [
        (1, at_hour(132) + ONE_MICROSECOND, None, 1, 1),
        (2, at_hour(0), at_hour(120), 3, 2),
    ]


def test_reverted_state_creates_new_version_but_redelivery_does_not(spark):
    updates = [
        {"admission_no": 1, "status_code": s, "arrived_at": at_hour(n)}
        for n, s in enumerate((12, 12, None, 12))
    ]
    versions_df = build_stay_versions(make_source_df(spark, "stays", updates))
    assert collect_sorted_rows(
        versions_df, "version_no", "status_code", "known_from", "known_to"
    ) == [
        (1, 12, at_hour(0), at_hour(2)),
        (2, None, at_hour(2), at_hour(3)),
        (3, 12, at_hour(3), None),
    ]


def test_missing_run_is_a_gap_but_does_not_end_failure_streak(spark):
    runs = [
        {"execution_date": at_hour(18.5 + 24 * day_offset)}
        for day_offset in (0, 3, 4, 5)
    ]
    runs[2]["task_id"] = "compare"
    attempts_df = make_source_df(spark, "task_runs", runs)
    assert collect_sorted_rows(find_run_gaps(attempts_df)) == [
        ("job", date(2024, 1, 3), date(2024, 1, 4), 2)
    ]
    assert collect_sorted_rows(
        find_incidents(attempts_df), "failed_runs", "recovered_at"
    ) == [(1, None), (2, runs[2]["execution_date"])]


def test_open_days_exclude_sundays(spark):
    visits_df = make_source_df(
        spark,
        "visits",
        [{"entered_at": day} for day in ("2023-02-01", "2024-02-29", "2024-03-01")],
    )
    assert collect_sorted_rows(compute_open_day_averages(visits_df), "open_days") == [
        (24,),
        (25,),
        (26,),
    ]


def test_trends_fill_missing_days_and_reset_running_total_monthly(spark):
    visits_df = make_source_df(
        spark,
        "visits",
        [{"entered_at": "2024-01-26"}] * 7 + [{"entered_at": "2024-02-02"}],
    )
    series = [
        row[2:]
        for row in collect_sorted_rows(
            compute_trends(visits_df, Scope(date(2024, 1, 25), date(2024, 2, 3)))
        )
    ]
    assert series[:2] == [(0, None, None, 0), (7, None, None, 7)]
    assert series[6:] == [
        (0, 1.0, None, 7),
        (0, 1.0, 0, 0),
        (1, pytest.approx(1 / 7), -6, 1),
    ]


def test_trends_require_bounded_period_with_start_before_end(spark):
    with pytest.raises(ValueError, match="needs a period"):
        compute_trends(
            make_source_df(spark, "visits", [{}]), Scope(start=date(2024, 1, 1))
        )
    with pytest.raises(ValueError, match="before it starts"):
        Scope(date(2024, 1, 2), date(2024, 1, 1))
