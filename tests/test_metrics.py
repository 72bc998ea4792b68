"""Tests for metric definitions, using hand-calculated expected values."""

from datetime import date

import pytest

from tests.support import make_source_df, collect_sorted_rows
from wardflow import Scope
from wardflow.metrics.billing import billing_totals, prorated_totals
from wardflow.metrics.exchange import (
    LINK_CALL,
    SHARE_CALL,
    count_daily_calls,
    exchange_counts,
    numeric_exchange_counts,
)
from wardflow.metrics.visits import (
    monthly_visit_averages,
    named_visit_counts,
    visit_counts,
)

DAY = date(2024, 1, 15)
CASH_PAYMENT_MODE = {"mode_id": 1, "mode_name": "Cash"}
LINK_CALL_ROW = {
    "facility_id": "1",
    "api_key": LINK_CALL,
    "response_body": '{"acknowledgement":{"status":"SUCCESS"}}',
}
SHARE_CALL_ROW = {"facility_id": "1", "api_key": SHARE_CALL, "request_body": "{}"}


def test_visit_counts_count_non_null_patient_ids_without_deduplicating(spark):
    rows = [
        {"patient_id": 7},
        {"patient_id": 7},
        {"patient_id": None},
        {"patient_id": None, "facility_id": 2},
    ]
    assert collect_sorted_rows(visit_counts(make_source_df(spark, "visits", rows))) == [
        (1, DAY, 2),
        (2, DAY, 0),
    ]


def test_day_scope_includes_start_and_excludes_next_midnight(spark):
    timestamps = [
        "2024-01-14 23:59:59.999999",
        "2024-01-15 00:00",
        "2024-01-15 23:59:59.999999",
        "2024-01-16 00:00",
    ]
    visits_df = make_source_df(
        spark, "visits", [{"entered_at": timestamp} for timestamp in timestamps]
    )
    assert collect_sorted_rows(visit_counts(visits_df, Scope.day(DAY))) == [(1, DAY, 2)]


def test_lookup_join_drops_unmatched_keys_and_fans_out_on_duplicates(spark):
    visits_df = make_source_df(
        spark, "visits", [{"facility_id": facility_id} for facility_id in (1, 2, 3)]
    )
    facility_rows = [{"facility_name": name} for name in ("A", "A", "B")] + [
        {"facility_id": 2, "is_valid": 0}
    ]
    counts_df = named_visit_counts(
        visits_df, make_source_df(spark, "facilities", facility_rows)
    )
    assert collect_sorted_rows(counts_df) == [(1, DAY, "A", 2), (1, DAY, "B", 1)]


@pytest.mark.parametrize(("full_last_day", "expected"), [(False, 1), (True, 2)])
def test_monthly_average_cuts_off_at_start_of_last_day_unless_full_last_day(
    spark, full_last_day, expected
):
    visits_df = make_source_df(
        spark,
        "visits",
        [
            {"entered_at": "2024-01-31 00:00"},
            {"entered_at": "2024-01-31 00:00:00.000001"},
        ],
    )
    averages_df = monthly_visit_averages(visits_df, full_last_day=full_last_day)
    assert collect_sorted_rows(averages_df, "visit_count", "run_stamp") == [
        (expected, "2024-02-01T00:00:00+05:30")
    ]


@pytest.mark.parametrize(("half_even", "expected"), [(False, 3), (True, 2)])
def test_monthly_average_excludes_sundays_from_count_but_not_denominator(
    spark, half_even, expected
):
    visits_df = make_source_df(
        spark,
        "visits",
        [{"entered_at": "2024-04-01"}] * 75 + [{"entered_at": "2024-04-07"}] * 10,
    )
    assert collect_sorted_rows(
        monthly_visit_averages(visits_df, half_even=half_even),
        "visit_count",
        "avg_visits",
    ) == [(75, expected)]


@pytest.mark.parametrize(
    ("amount", "expected"),
    [("2900.00", 100), ("14.50", 1), ("-14.50", -1), (None, None)],
)
def test_billing_is_prorated_by_length_of_month_containing_next_day(
    spark, amount, expected
):
    payments_df = make_source_df(
        spark, "payments", [{"paid_at": "2024-01-31 09:00", "amount": amount}]
    )
    prorated_df = prorated_totals(
        payments_df, make_source_df(spark, "payment_modes", [CASH_PAYMENT_MODE])
    )
    assert collect_sorted_rows(prorated_df, "avg_bill", "year", "month") == [
        (expected, 2024, 1)
    ]


def test_reserved_tokens_are_matched_on_raw_text_only(spark):
    bodies = [
        '{"tokenNumber":"007"}',
        '{"tokenNumber":"070"}',
        '{"tokenNumber": "007"}',
        "{}",
        None,
    ]
    calls_df = make_source_df(
        spark,
        "exchange_log",
        [SHARE_CALL_ROW | {"request_body": body, "is_valid": 0} for body in bodies],
    )
    assert collect_sorted_rows(
        count_daily_calls(calls_df), "record_count", "token_count"
    ) == [(0, 3)]
    assert collect_sorted_rows(exchange_counts(calls_df)) == []


def test_facility_codes_are_cast_to_numeric_after_aggregation(spark):
    rows = [
        call | {"facility_id": code}
        for code in ("7", "007", "HF-7")
        for call in (LINK_CALL_ROW, SHARE_CALL_ROW)
    ]
    counts_df = numeric_exchange_counts(make_source_df(spark, "exchange_log", rows))
    assert collect_sorted_rows(counts_df, "source_code", "facility_id") == [
        ("007", 7),
        ("7", 7),
        ("HF-7", None),
    ]
