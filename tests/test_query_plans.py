"""Test the physical plan properties that determine job performance at scale."""

import re
from datetime import date

import pytest

from wardflow import Scope
from wardflow.ingest.profiles import extract_first_profiles
from wardflow.ingest.staged_files import parse_history
from wardflow.metrics.visits import visit_counts
from wardflow.plans.nightly import get_due_jobs
from wardflow.reports.billing import sample_receipts_for_audit
from wardflow.sources.catalog import read_source

PERIODIC_JOBS = {
    due.job.name: due for due in get_due_jobs(date(2024, 2, 1)) if due.scope.start
}


@pytest.fixture
def read(spark, odd_source):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: read_source(session, odd_source, name)


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PERIODIC_JOBS)
def test_metric_pushes_down_date_filter_scans_once_and_avoids_python_udfs(
    read, plan, name
):
    due = PERIODIC_JOBS[name]
    plan_text = plan(due.job.extract(*map(read, due.job.inputs), due.scope))
    assert re.search(
        rf"PushedFilters: [^]]*GreaterThanOrEqual\(\w+_at,{due.scope.start}", plan_text
    )
    assert plan_text.count("FileScan") == len(due.job.inputs)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan_text)


@pytest.mark.parametrize("name", ["daily_visits", "daily_billing", "daily_lab_tests"])
def test_facts_are_aggregated_before_lookup_join(read, plan, name):
    due = PERIODIC_JOBS[name]
    plan_text = plan(due.job.extract(*map(read, due.job.inputs), due.scope))
    assert "partial_" in plan_text.partition("BroadcastHashJoin")[2]


def test_scan_pushes_down_facility_filter_and_prunes_columns(read, plan):
    plan_text = plan(visit_counts(read("visits"), Scope(facilities=(1, "2"))))
    assert "In(facility_id, [1,2])" in plan_text
    assert (
        "struct<patient_id:bigint,facility_id:bigint,is_valid:int,entered_at:timestamp_ntz>"
        in plan_text
    )


def test_filtering_parsed_values_does_not_reparse(read, plan):
    lines_df = parse_history(read("staged_lines"))
    profiles_df = extract_first_profiles(read("profile_payloads"))
    assert plan(lines_df.where("good")).count("regexp_extract_all") == 1
    assert plan(profiles_df.where("reject_reason IS NULL")).count("from_json") == plan(
        profiles_df
    ).count("from_json")


def test_audit_sample_applies_group_limit_before_shuffle(read, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan(sample_receipts_for_audit(read("payments"))),
    )
