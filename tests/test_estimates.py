"""Tests comparing approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import sort_rows, query_rows, collect_sorted_rows, write_source
from wardflow import Scope
from wardflow.reports.estimates import (
    approx_distinct_patients,
    approx_overused_patient_ids,
    approx_receipt_quantiles,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write edge-case tables with one group large enough to force sketch compression."""
    rng = Random(7)
    tables = generate_edge_case_tables(seed=3)
    for _ in range(40_000):
        tables["visits"].append(
            {
                "patient_id": rng.randrange(30_000),
                "entered_at": f"2024-0{rng.randint(1, 2)}-15",
            }
        )
        tables["payments"].append(
            {"amount": Decimal(rng.randrange(-(10**17), 10**18)) / 100}
        )
    return write_source(tmp_path_factory.mktemp("estimates"), tables)


def test_distinct_patient_counts_are_within_tolerance_at_every_grouping_level(
    spark, folder
):
    exact_sql = """
        SELECT ['facility_month', 'facility', 'month', 'all'][grouping(facility_id, month_start) + 1],
               facility_id, month_start, count(*), count(DISTINCT patient_id)
        FROM (SELECT *, date_trunc('month', entered_at)::DATE AS month_start FROM visits)
        WHERE is_valid = 1 AND patient_id IS NOT NULL AND facility_id IS NOT NULL AND entered_at IS NOT NULL
        GROUP BY CUBE (facility_id, month_start)"""
    expected = [
        (*row[:4], pytest.approx(row[4], rel=0.03, abs=1))
        for row in sort_rows(query_rows(folder, exact_sql))
    ]
    assert collect_sorted_rows(approx_distinct_patients(spark, folder)) == expected


def test_incremental_run_merges_stored_sketches_without_historical_visits(
    spark, source, output
):
    approx_distinct_patients(
        spark, source(visits=[{"patient_id": 1}, {"patient_id": 2}]), output=output
    )
    next_day_dir = source(
        visits=[
            {"patient_id": patient_id, "entered_at": "2024-01-16"}
            for patient_id in (2, 3)
        ]
    )
    estimates_df = approx_distinct_patients(
        spark, next_day_dir, Scope.day(date(2024, 1, 16)), output
    )
    assert set(collect_sorted_rows(estimates_df, "visit_count", "patients")) == {(4, 3)}


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact_sql = """
        SELECT facility_id, mode_id, list(amount ORDER BY amount) FROM payments
        WHERE is_valid = 1 AND payment_status = 1 AND facility_id + mode_id + amount IS NOT NULL
        GROUP BY ALL ORDER BY ALL"""
    groups = query_rows(folder, exact_sql)
    estimates = collect_sorted_rows(approx_receipt_quantiles(spark, folder))
    for (*key, amounts), (
        *actual_key,
        count,
        min_amount,
        p50,
        p90,
        p99,
        max_amount,
    ) in zip(groups, estimates, strict=True):
        assert (actual_key, count, min_amount, max_amount) == (
            key,
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_overused_patient_ids_match_exact_result(spark, folder):
    exact_sql = """
        SELECT patient_id, count(*) AS uses, sum(count(*)) OVER () AS total FROM visits
        WHERE is_valid = 1 AND patient_id IS NOT NULL GROUP BY patient_id QUALIFY uses * 1000 > total"""
    expected = sort_rows(query_rows(folder, exact_sql))
    assert expected
    assert collect_sorted_rows(approx_overused_patient_ids(spark, folder)) == expected
