"""Tests for streaming crash recovery and out-of-order data."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    crash_before_publishing,
    make_source_df,
    collect_sorted_rows,
)
from wardflow.jobs import JOBS
from wardflow.session import SHUFFLE_PARTITIONS
from wardflow.sources.table import Table, read_table
from wardflow.streaming import appends, monitors, totals
from wardflow.streaming.feeds import start_stream


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Provide a helper that lands rows, resumes a stream job from its checkpoint and returns its result table."""
    landing_folder = tmp_path / "landing"
    file_ids = count()
    landing_folder.mkdir()

    def land_and_run(job, *rows):
        pq.write_table(
            make_arrow_table(job.feed, rows),
            landing_folder / f"{next(file_ids)}.parquet",
        )
        start_stream(spark, job, str(landing_folder), output).awaitTermination()
        return Table(spark, output, job.result).read()

    return land_and_run


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_daily_visits", totals.CLOSED_DAYS),
        ("stream_daily_prescriptions", totals.LATE_PRESCRIPTIONS),
        ("stream_daily_billing", totals.BILLING_TOTALS),
        ("stream_records_tokens", totals.COUNTED_CALLS),
        ("stream_profiles", appends.REJECTED_POLLS),
        ("stream_dedupe_visits", appends.VISIT_MESSAGES),
        ("stream_current_inpatients", monitors.STAY_REPORTS),
        ("stream_unconfirmed_loads", monitors.OPEN_ALERTS),
    ],
)
def test_crash_in_second_batch_causes_no_data_loss_or_duplicates(
    spark, odd_source, output, name, table
):
    with crash_before_publishing(table, version=2):
        JOBS[name](spark, odd_source, output)
    assert_matches_sql(JOBS[name](spark, odd_source, output), odd_source, name)


def test_published_but_uncommitted_stateful_batch_is_applied_once(
    spark, odd_source, output, monkeypatch
):
    original_upsert = Table.upsert

    def upsert_and_crash(table, df, batch_id):
        original_upsert(table, df, batch_id)
        assert batch_id != 1, "planned crash"

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(Table, "upsert", upsert_and_crash)
        totals.stream_daily_billing(spark, odd_source, output)
    assert_matches_sql(
        totals.stream_daily_billing(spark, odd_source, output),
        odd_source,
        "stream_daily_billing",
    )


def test_stream_fails_when_table_has_batches_but_checkpoint_is_missing(
    spark, output, deliver
):
    Table(spark, output, appends.VISIT_MESSAGES).append(
        make_source_df(spark, "visits", [{}]), position=0
    )
    with pytest.raises(RuntimeError, match="is lost"):
        deliver(appends.visit_deduplicator(), {})


def test_state_store_partitions_are_capped_at_default_parallelism(
    spark, source, output
):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, "8000")
    totals.stream_daily_billing(
        session, source(payments=[{}], payment_modes=[{}]), output
    )
    state_stores = list(Path(output).glob("checkpoints/*/state/0/[0-9]*"))
    assert 0 < len(state_stores) <= spark.sparkContext.defaultParallelism
    assert session.conf.get(SHUFFLE_PARTITIONS) == "8000"


def test_running_stream_ingests_new_files(spark, tmp_path, output):
    landing_folder = tmp_path / "live"
    landing_folder.mkdir()
    query = start_stream(
        spark,
        appends.visit_deduplicator(),
        str(landing_folder),
        output,
        every=timedelta(seconds=0.5),
    )
    try:
        for visit_count in (1, 2):
            pq.write_table(
                make_arrow_table(
                    "visits", [{"visit_no": n} for n in range(visit_count)]
                ),
                tmp_path / "draft",
            )
            (tmp_path / "draft").rename(landing_folder / f"{visit_count}.parquet")
            query.processAllAvailable()
            assert (
                Table(spark, output, appends.VISIT_MESSAGES).read().count()
                == visit_count
            )
    finally:
        query.stop()


def test_subsequent_replay_processes_only_new_rows(spark, source, output):
    events = [
        {"rx_no": 1, "arrived_at": "2024-01-15 12:00"},
        {"rx_no": 2, "arrived_at": "2024-01-15 12:00:00.000001"},
    ]
    for event_count in (1, 2, 2):
        counts_df = totals.stream_daily_prescriptions(
            spark, source(prescriptions=events[:event_count]), output
        )
        assert collect_sorted_rows(counts_df, "rx_count") == [(event_count,)]


def test_prescription_is_late_at_or_after_second_midnight(spark, output, deliver):
    job = totals.prescription_counter()
    deliver(job, {"rx_no": 1, "arrived_at": "2024-01-17 00:00"})
    counts_df = deliver(job, {"rx_no": 2, "arrived_at": "2024-01-16 23:59:59.999999"})
    assert collect_sorted_rows(counts_df) == [(1, date(2024, 1, 15), 1)]
    assert collect_sorted_rows(
        Table(spark, output, totals.LATE_PRESCRIPTIONS).read(), "rx_no"
    ) == [(1,)]


def test_day_is_published_once_and_not_closed_by_future_dated_visit(deliver):
    job = totals.day_closer()
    assert collect_sorted_rows(deliver(job, {}, {"entered_at": "2030-01-01"})) == []
    closed_df = deliver(
        job,
        {"arrived_at": "2024-01-16 23:00"},
        {"entered_at": "2024-01-18", "arrived_at": "2024-01-18"},
    )
    assert collect_sorted_rows(closed_df) == [(1, date(2024, 1, 15), 2)]


def test_stay_update_retracts_previous_counts_and_stale_update_is_ignored(deliver):
    job = monitors.inpatient_monitor()
    first_stay = {"admission_no": 1, "admitted_at": "2024-01-10"}
    second_stay = {"admission_no": 2, "admitted_at": "2024-01-12"}
    moved_and_discharged = first_stay | {
        "facility_id": 2,
        "discharged_at": "2024-01-16",
        "arrived_at": "2024-01-16",
    }
    cancelled = first_stay | {"is_valid": 0, "arrived_at": "2024-01-17"}
    second_stay_totals = (1, 1, 0, datetime(2024, 1, 12))

    assert collect_sorted_rows(deliver(job, first_stay, second_stay)) == [
        (1, 2, 0, datetime(2024, 1, 10))
    ]
    assert collect_sorted_rows(deliver(job, moved_and_discharged)) == [
        second_stay_totals,
        (2, 0, 1, None),
    ]
    assert collect_sorted_rows(deliver(job, cancelled)) == [second_stay_totals]
    assert collect_sorted_rows(deliver(job, first_stay)) == [second_stay_totals]


def test_alert_is_retracted_when_confirming_check_arrives_late(deliver):
    job = monitors.load_monitor()
    check = {
        "task_id": "compare",
        "source_row": 5,
        "destination_row": 5,
        "ended_at": "2024-01-14 19:10",
    }
    overdue_check = check | {"ended_at": "2024-01-14 19:10:00.000001"}

    assert collect_sorted_rows(
        deliver(job, {"ended_at": "2024-01-14 18:40"}, overdue_check), "reason"
    ) == [("unchecked",)]
    assert collect_sorted_rows(
        deliver(job, check | {"destination_row": 4}), "reason"
    ) == [("mismatch",)]
    assert collect_sorted_rows(deliver(job, check)) == []


def test_subsequent_replay_processes_new_rows_regardless_of_arrival_time(
    spark, source, output
):
    future_dated = {"rx_no": 2, "arrived_at": "2042-01-01"}
    backdated = {"rx_no": 3, "arrived_at": "2024-01-15"}
    events = [{"rx_no": 1}, future_dated, {"rx_no": 1}, backdated]
    for event_count, on_time_count in ((2, 1), (4, 3), (4, 3)):
        counts_df = totals.stream_daily_prescriptions(
            spark, source(prescriptions=events[:event_count]), output
        )
        assert collect_sorted_rows(counts_df, "rx_count") == [(on_time_count,)]


def test_multi_file_table_is_streamed_in_place(spark, tmp_path, output):
    folder = tmp_path / "visits.parquet"
    folder.mkdir()
    for parts in ((0, 1, 2), (3,)):
        for part in parts:
            pq.write_table(
                make_arrow_table("visits", [{"visit_no": 0}, {"visit_no": part}]),
                folder / f"{part}.parquet",
            )
        assert (
            appends.stream_dedupe_visits(spark, str(tmp_path), output).count()
            == parts[-1] + 1
        )
    assert not Path(output, "landing").exists()


def test_every_visit_is_published_or_diverted(spark, source, output):
    visits = [
        {"visit_no": 1},
        {"visit_no": 2, "entered_at": "2024-01-16", "arrived_at": "2024-01-16"},
        {"visit_no": 3, "arrived_at": "2042-01-01"},
        {"visit_no": 4, "entered_at": "2024-02-01"},
        {"visit_no": 5, "entered_at": None},
    ]
    first_run_df = totals.stream_daily_visits(
        spark, source(visits=visits), output, open_from=date(2024, 1, 16)
    )
    assert collect_sorted_rows(first_run_df) == [(1, date(2024, 1, 15), 1)]

    published_df = totals.stream_daily_visits(
        spark, source(visits=[*visits, {"visit_no": 6}, visits[1]]), output
    )
    assert collect_sorted_rows(published_df) == [
        (1, date(2024, 1, 15), 1),
        (1, date(2024, 1, 16), 2),
    ]
    diverted_df = read_table(spark, output, totals.DIVERTED_VISITS.name)
    assert collect_sorted_rows(diverted_df, "visit_no", "reason") == [
        (3, "late"),
        (4, "early"),
        (5, "undated"),
        (6, "closed"),
    ]
