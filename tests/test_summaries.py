"""Boundary tests for aggregations and audits, with hand-computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import make_payload, make_profile, collect_sorted_rows
from wardflow import Scope
from wardflow.audit.quality import (
    exchange_body_audit,
    lookup_fanout_audit,
    one_sided_days,
)
from wardflow.audit.reconcile import reconcile_receipts
from wardflow.audit.timeliness import arrival_delays, run_punctuality
from wardflow.incremental.histories import compact_appended_history
from wardflow.ingest.profiles import explode_profiles
from wardflow.metrics.exchange import LINK_CALL
from wardflow.reports.billing import billing_rollup, monthly_avg_billing
from wardflow.reports.facilities import monthly_top_lab_tests
from wardflow.reports.visits import visit_volume_anomalies


def test_rollup_level_distinguishes_null_key_from_subtotal(spark, source):
    payments = [
        {},
        {"amount": "-4.00"},
        {"facility_id": None, "amount": None},
        {"payment_status": 0},
    ]
    rollup_df = billing_rollup(spark, source(payments=payments)).drop(
        "month_start", "mode_id"
    )
    assert rollup_df.count() == 4 * 2 + 4
    assert collect_sorted_rows(rollup_df.where("level IN (3, 7)")) == [
        (3, None, 1, None, 0),
        (3, 1, 2, 6, -4),
        (7, None, 3, 6, -4),
    ]


def test_monthly_billing_rounds_half_away_from_zero_and_compares_with_previous_calendar_month(
    spark, source
):
    amounts = {
        "2024-01-31 23:59:59.999999": "46.50",
        "2024-02-01": "-14.50",
        "2024-04-01": "14.99",
    }
    payments = [
        {"paid_at": paid_at, "amount": amount} for paid_at, amount in amounts.items()
    ]
    folder = source(payments=payments, payment_modes=[{}])
    assert collect_sorted_rows(
        monthly_avg_billing(spark, folder),
        "month_start",
        "payment_mode",
        "avg_bill",
        "avg_change",
    ) == [
        (date(2024, 1, 1), None, 2, None),
        (date(2024, 2, 1), None, -1, -3),
        (date(2024, 4, 1), None, 0, None),
    ]


def test_top_lab_tests_break_ties_by_code_and_compute_share_of_all_orders(
    spark, source
):
    lab_tests = [{"test_code": code} for code in range(1, 12)] + [
        {"test_code": 11, "test_name": name} for name in "aZ"
    ]
    orders = [{"test_code": code} for code in (*range(1, 12), 11, 99)]
    ranked_df = monthly_top_lab_tests(
        spark, source(lab_tests=lab_tests, lab_orders=orders)
    )
    top_rows = collect_sorted_rows(ranked_df.drop("facility_id", "month_start"))
    assert top_rows == [
        (1, 11, "Z", 2, 2 / 12),
        *((code + 1, code, None, 1, 1 / 12) for code in range(1, 10)),
    ]


def test_day_is_anomalous_only_when_deviation_exceeds_threshold(spark, source):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(9)]
    counts = [5, 5, 5, 5, 5, 9, 10, 1, 0]
    visits = [
        {"entered_at": str(day)}
        for day, count in zip(mondays, counts, strict=True)
        for _ in range(count)
    ]
    anomalies_df = visit_volume_anomalies(
        spark, source(visits=visits), Scope(date(2023, 12, 1), date(2024, 2, 27))
    )
    verdicts = ["normal"] * 6 + ["surge", "normal", "drop"]
    expected = [
        (1, day, count, 5, 0, verdict)
        for day, count, verdict in zip(mondays, counts, verdicts, strict=True)
    ]
    assert collect_sorted_rows(anomalies_df.where("weekday(day) = 0")) == expected


def test_lookup_audit_classifies_each_join_key_issue(spark, source):
    visits = [{"facility_id": code} for code in (None, 1, 2, 3, 4, 4)] + [
        {"facility_id": 5, "is_valid": 0}
    ]
    facilities = [{"facility_id": code} for code in (None, 1, 4, 4, 4)]
    facilities += [{"facility_id": code, "is_valid": 0} for code in (1, 3)]
    assert collect_sorted_rows(
        lookup_fanout_audit(spark, source(visits=visits, facilities=facilities)).drop(
            "code_list"
        )
    ) == [
        (None, "null_code", 1, 0, 0),
        (2, "missing", 1, 0, 0),
        (3, "retired", 1, 0, 0),
        (4, "multiplied", 2, 3, 6),
    ]


def test_receipt_reconciliation_reports_only_differences_from_midnight_snapshot(
    spark, source
):
    midnight_arrival = {"arrived_at": "2024-01-16"}
    payments = [
        *(
            {"receipt_no": receipt_no, "arrived_at": "2024-01-15 23:59:59.999999"}
            for receipt_no in (2, 3, 4)
        ),
        {"receipt_no": 1, **midnight_arrival},
        {"receipt_no": 2, "is_valid": 0, **midnight_arrival},
        {"receipt_no": 3, "amount": None, "patient_id": 2, **midnight_arrival},
        {"receipt_no": 4, **midnight_arrival},
    ]
    assert collect_sorted_rows(
        reconcile_receipts(spark, source(payments=payments))
    ) == [
        (1, "missing", None, Decimal(10), None),
        (2, "extra", None, None, Decimal(10)),
        (3, "changed", "patient_id,amount", None, Decimal(10)),
    ]


def test_history_compaction_keeps_latest_valid_line_per_day(spark, source):
    lines = [
        (9, 2, "2024-01-01 00:00:00,7"),
        (1, 3, '"2024-01-01 09:00:00",7'),
        (2, 3, "2024-01-01 00:00:00,-8"),
    ]
    lines += [(3, 4, "2024-01-01 00:00:00,2147483648"), (8, 2, "2023-12-31 00:00:00,1")]
    staged_lines = [
        {
            "line_id": line_id,
            "layout": "history",
            "execution_date": datetime(2024, 1, run_day),
            "line_text": text,
        }
        for line_id, run_day, text in lines
    ]
    assert collect_sorted_rows(
        compact_appended_history(spark, source(staged_lines=staged_lines)).drop(
            "dag_id"
        )
    ) == [
        (date(2023, 12, 31), 1, datetime(2024, 1, 2), 1, 1, 1),
        (date(2024, 1, 1), -8, datetime(2024, 1, 3), 7, 3, 2),
    ]


def test_explode_profiles_preserves_positions_including_incomplete_results(
    spark, source
):
    payload = make_payload(
        make_profile(username=7), None, make_profile(login={"username": "no password"})
    )
    responses = [
        {"payload": payload},
        {"payload": payload, "http_status": 500},
        {"payload": make_payload()},
    ]
    exploded_df = explode_profiles(spark, source(profile_payloads=responses))
    expected = [(0, "7", True), (1, None, False), (2, "no password", False)]
    assert (
        collect_sorted_rows(exploded_df, "position", "username", "complete") == expected
    )


def test_arrival_delay_counts_calendar_days_and_clamps_negatives_to_zero(spark, source):
    arrival_times = [
        "2024-01-01",
        "2024-01-15 23:59:59.999999",
        "2024-01-16",
        "2024-01-18",
    ]
    visits = [{"arrived_at": arrived_at} for arrived_at in arrival_times] + [
        {"entered_at": None},
        {"is_valid": 0},
    ]
    assert collect_sorted_rows(arrival_delays(spark, source(visits=visits))) == [
        ("visits", 0, 2, 0.5),
        ("visits", 1, 1, 0.75),
        ("visits", 3, 1, 1.0),
    ]


def test_run_punctuality_allows_fifteen_minutes_and_groups_by_local_month(
    spark, source
):
    def make_check(day_offset, delay, loaded_count=5):
        start = datetime(2024, 1, 31, 18, 30) + timedelta(days=day_offset)
        counts = {"source_row": 5, "destination_row": loaded_count}
        return {
            "task_id": "compare",
            "execution_date": start,
            "ended_at": start + delay,
            **counts,
        }

    sla = timedelta(minutes=15)
    attempts = [
        make_check(0, sla),
        make_check(0, 9 * sla),
        make_check(1, sla + timedelta(seconds=30)),
        make_check(2, sla, loaded_count=4),
    ]
    assert collect_sorted_rows(run_punctuality(spark, source(task_runs=attempts))) == [
        ("job", date(2024, 2, 1), 3, 1, 1, 1, 15.5)
    ]


def test_one_sided_days_flags_facilities_with_only_admissions_or_only_discharges(
    spark, source
):
    stays = [
        {"discharged_at": "2024-01-15 23:59:59.999999"},
        {"facility_id": 2, "discharged_at": "2024-01-16"},
        {"facility_id": 2, "discharged_at": "2024-01-15 13:00", "status_code": 14},
        {"facility_id": 3, "admission_no": None},
    ]
    assert collect_sorted_rows(
        one_sided_days(spark, source(stays=stays)).drop("metric")
    ) == [
        ("2", date(2024, 1, 15), "admissions", 2),
        ("2", date(2024, 1, 16), "discharges", 1),
    ]


def test_body_audit_accepts_deeply_nested_json_and_flags_malformed_json(spark, source):
    success_prefix = '{"acknowledgement":{"status":"SUCCESS"}'
    # The last body is deliberately corrupted for the test.
    bodies = [
        f'{success_prefix},"x":{"[" * 1200}{"]" * 1200}}}',
        f'{success_prefix},"x":{"7" * 1200}}}',
        f'],"items":[{success_prefix}}}',
    ]
    calls = [
        {"facility_id": "1", "api_key": LINK_CALL, "response_body": body}
        for body in bodies
    ]
    audit_df = exchange_body_audit(spark, source(exchange_log=calls))
    assert collect_sorted_rows(audit_df, "verdict", "calls") == [
        ("malformed", 1),
        ("success", 2),
    ]
