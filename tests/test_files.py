"""Tests for file ingestion and export. All malformed lines, personal details and passwords are synthetic."""

from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameReader, SparkSession

from tests.support import crash_before_publishing, sort_rows, collect_sorted_rows
from wardflow import Scope
from wardflow.ingest.landing import LAYOUTS, load_folder
from wardflow.plans.exports import export_csv, export_metric_csv
from wardflow.sources.table import read_table


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "drop box").mkdir()
    return tmp_path / "drop box"


def account(manifest_df):
    return [
        (path.rpartition("/")[2], *rest)
        for path, *rest in collect_sorted_rows(manifest_df)
    ]


def test_billing_files_load_once_without_headers_when_split_across_partitions(
    spark, folder, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    receipts = '2024-01-02,1.50,"Cash, exact"\r\n' * 40
    (folder / "a.csv").write_text(f"2024-01-01,999,taken for the header\n{receipts}\n")
    (folder / "b.csv").write_text("day,total_bill,payment_mode\n")
    first_batch = [("a.csv", 41, 1, 40, 60, 1), ("b.csv", 0, 0, 0, 0, 1)]
    assert account(load_folder(session, str(folder), "billing", output)) == first_batch

    (folder / "c.csv").write_text("header\n2024-02-30,1,Cash\n2024-02-29,,Card")
    for _ in range(2):
        assert account(load_folder(session, str(folder), "billing", output)) == [
            *first_batch,
            ("c.csv", 2, 1, 1, 0, 2),
        ]
    assert (
        read_table(spark, output, "landed_billing")
        .where("date_time IS NOT NULL")
        .count()
        == 41
    )
    quarantine_df = read_table(spark, output, "landed_billing_quarantine")
    assert collect_sorted_rows(quarantine_df, "line_text", "reject_reason") == [
        ("", "shape"),
        ("2024-02-30,1,Cash", "day"),
    ]


@pytest.mark.parametrize("table", ["destination", "account"])
def test_interrupted_load_resumes_original_batch_and_rejects_malformed_history_file(
    spark, folder, output, table
):
    (folder / "a.csv").write_text("2024-01-01 00:00:00,3\n")
    (folder / "b.csv").write_text("2024-01-01 00:00:00,4\n2024-01-02 00:00:00,x\n")
    with crash_before_publishing(getattr(LAYOUTS["history"], table), version=1):
        load_folder(spark, str(folder), "history", output)
    (folder / "c.csv").write_text("2024-01-03 00:00:00,5\n")
    load_folder(spark, str(folder), "history", output)

    manifest_rows = account(load_folder(spark, str(folder), "history", output))
    assert manifest_rows == [
        ("a.csv", 1, 0, 1, 3, 1),
        ("b.csv", 2, 1, 0, 0, 1),
        ("c.csv", 1, 0, 1, 5, 2),
    ]
    assert collect_sorted_rows(
        read_table(spark, output, "landed_history"), "visit_count"
    ) == [(3,), (5,)]


def test_small_files_in_separate_directories_are_coalesced_into_few_tasks(
    spark, folder, output
):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    original_conf = session.conf.getAll
    file_indices = range(40 * sc.defaultParallelism)
    for index in file_indices:
        (folder / f"{index:05}").mkdir()
        (folder / f"{index:05}" / "a.csv").write_text(
            f"header\n2024-01-02,{index},Cash\nbroken\n"
        )

    sc.setLocalProperty("spark.jobGroup.id", output)
    try:
        manifest_df = load_folder(session, str(folder), "billing", output)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert account(manifest_df) == [
        ("a.csv", 2, 1, 1, index, 1) for index in file_indices
    ]
    assert (manifest_df.sparkSession, session.conf.getAll) == (session, original_conf)

    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(output)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    task_counts = [
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    ]
    assert max(task_counts) <= 4 * sc.defaultParallelism


def test_file_arriving_mid_run_is_loaded_by_next_run(
    spark, folder, output, monkeypatch
):
    original_read_text = DataFrameReader.text

    def read_then_add_file(reader, *paths, **options):
        lines_df = original_read_text(reader, *paths, **options)
        (folder / "b.csv").write_text("2024-01-02 00:00:00,4\n")
        return lines_df

    (folder / "a.csv").write_text("2024-01-01 00:00:00,3\n")
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "text", read_then_add_file)
        load_folder(spark, str(folder), "history", output)
    manifest_rows = account(load_folder(spark, str(folder), "history", output))
    assert manifest_rows == [("a.csv", 1, 0, 1, 3, 1), ("b.csv", 1, 0, 1, 4, 2)]


def test_drops_only_headers_from_split_files_above_broadcast_threshold(
    spark, folder, output, as_if_large
):
    for name in ("a.csv", "b.csv"):
        (folder / name).write_text("2024-01-02,1,Cash\n" * 10_001)
    manifest_rows = account(load_folder(spark, str(folder), "billing", output))
    assert manifest_rows == [
        (name, 10_000, 0, 10_000, 10_000, 1) for name in ("a.csv", "b.csv")
    ]


def test_load_succeeds_on_reused_session_with_application_level_config(
    spark, folder, output
):
    session = SparkSession.builder.config("spark.task.maxFailures", "1").getOrCreate()
    (folder / "a.csv").write_text("2024-01-01 00:00:00,3\n")
    assert account(load_folder(session, str(folder), "history", output)) == [
        ("a.csv", 1, 0, 1, 3, 1)
    ]


def test_loads_text_files_with_custom_separator(spark, folder, output):
    (folder / "users.txt").write_text(
        "Asha|Rao, Jr|Nowhere|asha|made-up|a@example.invalid\na|b|\\N|d|e|f\n"
    )
    assert account(
        load_folder(spark, str(folder), "profiles", output, separator="|")
    ) == [("users.txt", 2, 1, 1, 0, 1)]
    assert collect_sorted_rows(
        read_table(spark, output, "landed_profiles"), "lastname"
    ) == [("Rao, Jr",)]


def test_csv_export_round_trips_through_duckdb(spark, source, output):
    names = [
        "Dextrose 5%",
        'say "ah", twice',
        "two\r\nlines\n\n",
        " padded ",
        "",
        None,
        "\\N",
        "#1 रक्त",
    ]
    lab_tests = [
        {"test_code": code, "test_name": name} for code, name in enumerate(names)
    ]
    source_dir = source(
        lab_tests=lab_tests, lab_orders=[*lab_tests, {"facility_id": 2}]
    )
    export_metric_csv(spark, source_dir, output=output)
    export_metric_csv(
        spark, source_dir, scope=Scope(facilities=(1,)), output=output, header=True
    )

    part_glob = f"{output}/daily_lab_tests.csv/part-*"
    dialect = r"""header=true, escape='"', new_line='\n', allow_quoted_nulls=false"""
    exported = duckdb.sql(f"FROM read_csv('{part_glob}', {dialect})")
    assert exported.columns == [
        "facility_id",
        "day",
        "test_code",
        "test_name",
        "test_count",
    ]
    assert sort_rows(exported.fetchall()) == [
        (1, date(2024, 1, 15), code, name, 1) for code, name in enumerate(names)
    ]


def test_every_exported_part_file_starts_with_header(spark, output):
    assert (
        export_csv(
            spark.range(0, 6, 1, 3).selectExpr("id", "'x' AS note"),
            f"{output}/notes",
            header=True,
        )
        == 6
    )
    assert [
        path.read_text() for path in sorted(Path(output, "notes").glob("part-*"))
    ] == [f"id,note\n{first_id},x\n{first_id + 1},x\n" for first_id in (0, 2, 4)]
