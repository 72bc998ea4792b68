"""Test model outputs against brute-force references or by their accuracy on held-out data."""

from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest

from tests.brute_force import components_of, stationary_distribution
from tests.odd_rows import generate_edge_case_tables
from tests.support import make_source_df, sort_rows, query_rows, collect_sorted_rows
from wardflow.examples import forecast_daily_visits, readmission_risk
from wardflow.models.failure_causes import NO_MESSAGE, group_failures_by_cause
from wardflow.models.identities import PLACEHOLDER_EMAIL, profile_identity_clusters
from wardflow.models.network import facility_flow_rank, facility_peer_groups
from wardflow.models.panels import find_frequent_panels
from wardflow.models.readmission import build_discharge_examples
from wardflow.sql_files import load_sql

FROM_VALID_VISITS = "FROM visits WHERE is_valid = 1 AND facility_id IS NOT NULL AND entered_at IS NOT NULL"


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, odd_source, as_if_large):
    return str(data_dir / "sf0.01") if request.param == "sample" else odd_source


def test_identity_clusters_link_usernames_and_emails_transitively(spark, folder):
    edges = []
    profiles_sql = f"SELECT response_id, username, email FROM ({load_sql('parsed_profiles')}) WHERE position = 0"
    for response_id, *values in query_rows(folder, profiles_sql):
        for kind, value in zip(("name", "address"), values):
            identifier = kind, (value or "").strip(" ").encode().lower().decode()
            if identifier[1] and identifier != ("address", PLACEHOLDER_EMAIL):
                edges.append((response_id, identifier))
    clusters = [
        [node for node in nodes if isinstance(node, int)]
        for nodes in components_of(edges)
    ]
    expected = [
        (response_id, min(cluster), len(cluster))
        for cluster in clusters
        for response_id in cluster
    ]

    assert collect_sorted_rows(profile_identity_clusters(spark, folder)) == sort_rows(
        expected
    )


def test_flow_ranks_match_stationary_distribution_of_visit_transitions(spark, folder):
    sql_suffix = "AND patient_id IS NOT NULL ORDER BY patient_id, entered_at, visit_no, facility_id"
    visits = query_rows(
        folder, f"SELECT patient_id, facility_id {FROM_VALID_VISITS} {sql_suffix}"
    )
    transitions = Counter(
        (a, b)
        for (patient, a), (next_patient, b) in pairwise(visits)
        if patient == next_patient and a != b
    )
    scores = stationary_distribution(
        sorted({facility for _, facility in visits}), transitions, damping=0.85
    )
    outflow, inflow = (Counter(endpoints) for endpoints in zip(*transitions.elements()))
    expected = [
        (node, inflow[node], outflow[node], pytest.approx(score, rel=1e-10))
        for node, score in scores.items()
    ]

    assert collect_sorted_rows(facility_flow_rank(spark, folder)) == expected


def test_peer_groups_converge_and_are_numbered_by_lowest_facility_id(spark, folder):
    peers = facility_peer_groups(spark, folder).orderBy("facility_id").toPandas()
    visits = Counter(
        query_rows(folder, f"SELECT facility_id, hour(entered_at) {FROM_VALID_VISITS}")
    )
    counts = np.array(
        [
            [visits[facility, hour] for hour in range(24)]
            for facility in peers.facility_id
        ]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    centroids = np.stack(
        [profiles[peers.peer_group == group].mean(axis=0) for group in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert peers.visit_count.sum() == visits.total()
    assert list(peers.peak_hour) == list(counts.argmax(axis=1))
    assert list(peers.peer_group.unique()) == [1, 2, 3, 4]
    assert list(peers.peer_group - 1) == list(distances.argmin(axis=1))
    assert list(peers.distance) == pytest.approx(distances.min(axis=1))
    assert (peers.distance**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2


def test_identical_profiles_share_peer_group_with_fewer_than_four_profiles(
    spark, source
):
    visits = [{"facility_id": code} for code in (1, 3, 3)] + [
        {"facility_id": 2, "entered_at": "2024-01-15 08:00"}
    ]
    peers_df = facility_peer_groups(spark, source(visits=visits))
    assert collect_sorted_rows(peers_df) == [
        (1, 1, 12, 1, 0),
        (2, 1, 8, 2, 0),
        (3, 2, 12, 1, 0),
    ]


def test_frequent_panels_match_brute_force_subset_counts(spark):
    rng = Random(5)
    baskets = [
        rng.choices([2, 10, 11, 30, 31, 400, *range(50, 70)], k=rng.randint(1, 6))
        for _ in range(1_394)
    ]
    baskets += [[1, 2, 3, 10]] * 7 + [[4, 5, 6, 10]] * 8
    rows = [
        {"requisition_no": number, "test_code": code}
        for number, basket in enumerate(baskets)
        for code in basket
    ]
    rows += [
        {"requisition_no": -1, "test_code": None},
        {"requisition_no": -2, "is_valid": 0},
    ] + rows[:1] * 2_000
    counts = Counter(
        s
        for basket in baskets
        for size in range(2, 7)
        for s in combinations(sorted(set(basket)), size)
    )
    frequent = {
        codes: count for codes, count in counts.items() if count * 200 >= len(baskets)
    }
    expected = [
        (",".join(map(str, codes)), len(codes), n, n / len(baskets))
        for codes, n in frequent.items()
    ]

    assert (4, 5, 6, 10) in frequent
    assert (1, 2, 3, 10) not in frequent
    assert collect_sorted_rows(
        find_frequent_panels(make_source_df(spark, "lab_orders", rows))
    ) == sort_rows(expected)


def test_frequent_panels_handle_requisition_with_every_test_code(spark):
    codes = range(900)
    singles = [
        {"requisition_no": code * 10 + i, "test_code": code}
        for code in codes
        for i in range(5)
    ]
    pairs = [
        {"requisition_no": -i, "test_code": code}
        for i in range(2, 6)
        for code in (1, 2)
    ]
    all_tests = [{"requisition_no": -1, "test_code": code} for code in codes]
    panels_df = find_frequent_panels(
        make_source_df(spark, "lab_orders", singles + pairs + all_tests), one_in=10_000
    )
    assert collect_sorted_rows(panels_df, "test_codes", "requisitions") == [("1,2", 5)]


def test_forecast_beats_seasonal_naive_baseline_on_held_out_weeks(spark, data_dir):
    daily = forecast_daily_visits(spark, str(data_dir / "sf0.01")).toPandas()
    assert (daily.forecast - daily.actual).abs().sum() <= 0.85 * (
        daily.baseline - daily.actual
    ).abs().sum()


def test_forecast_includes_actual_and_baseline_for_every_known_facility(spark, folder):
    expected_sql = f"""
        WITH counts AS ({load_sql("visit_history")}),
        days AS (SELECT DISTINCT facility_id, unnest(range(28))::INT AS n FROM counts
                 WHERE day < '2024-04-01' AND visit_count > 0)
        SELECT facility_id, DATE '2024-04-01' + n,
               sum(if(day = DATE '2024-04-01' + n, visit_count, 0)),
               sum(if(day = DATE '2024-03-25' + n % 7, visit_count, 0))
        FROM days JOIN counts USING (facility_id) GROUP BY ALL"""
    forecast_df = forecast_daily_visits(spark, folder).where(
        "forecast BETWEEN 0 AND 1e9"
    )
    assert collect_sorted_rows(forecast_df.drop("forecast")) == sort_rows(
        query_rows(folder, expected_sql)
    )


def test_future_visits_do_not_leak_into_forecast(spark, source):
    past = generate_edge_case_tables(seed=2)["visits"]
    future = [
        {"facility_id": code, "entered_at": "2024-04-01 00:00"} for code in (1, 99)
    ] * 50
    forecasts = [
        forecast_daily_visits(spark, source(visits=rows)).drop("actual")
        for rows in (past, past + future)
    ]
    assert collect_sorted_rows(forecasts[0]) == collect_sorted_rows(forecasts[1])


def test_readmission_model_meets_auc_threshold_on_held_out_month(
    spark, data_dir, output
):
    scored = readmission_risk(spark, str(data_dir / "sf0.1"), output=output).toPandas()
    positives = scored.risk[scored.readmitted].to_numpy()
    negatives = scored.risk[~scored.readmitted].to_numpy()
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.62
    assert len(list(Path(output, "models").glob("*/metadata"))) == 1


def test_every_discharge_in_month_is_labelled_and_scored(
    spark, odd_source, as_if_large
):
    expected_sql = f"""
        WITH kept AS (FROM ({load_sql("latest_stays")}) WHERE is_valid = 1 AND patient_id IS NOT NULL)
        SELECT admission_no, EXISTS (
            FROM kept a WHERE a.patient_id = d.patient_id
            AND a.admitted_at > d.discharged_at AND a.admitted_at <= d.discharged_at + INTERVAL 720 HOUR)
        FROM kept d
        WHERE status_code = 16 AND discharged_at >= admitted_at AND last_day(discharged_at) = '2024-03-31'"""
    scored_df = readmission_risk(spark, odd_source).where("risk BETWEEN 0 AND 1")
    assert collect_sorted_rows(scored_df, "admission_no", "readmitted") == sort_rows(
        query_rows(odd_source, expected_sql)
    )


def test_events_at_or_after_discharge_do_not_leak_into_features(spark):
    stay = {
        "admission_no": 1,
        "admitted_at": "2024-03-01",
        "discharged_at": "2024-03-05",
    }
    later_events = [
        {"admitted_at": time, "entered_at": time}
        for time in ("2024-03-05", "2024-03-06")
    ]
    baseline, with_later_events = (
        build_discharge_examples(
            make_source_df(spark, "stays", [stay, *events]),
            make_source_df(spark, "visits", [{}, *events]),
        ).first()
        for events in ([], later_events)
    )
    assert (baseline.readmitted, with_later_events.readmitted) == (False, True)
    assert baseline.features == with_later_events.features


@pytest.mark.parametrize(
    ("history", "risk"),
    [([], 0.5), ([{"patient_id": 2, "discharged_at": "2024-01-16"}], 0)],
)
def test_history_without_readmissions_returns_fallback_risk(
    spark, source, history, risk
):
    source_dir = source(stays=[*history, {"discharged_at": "2024-03-05"}])
    assert collect_sorted_rows(readmission_risk(spark, source_dir), "risk") == [(risk,)]


def test_failure_grouping_recovers_error_templates(spark, as_if_large):
    # The error messages, hosts and usernames are synthetic.
    rng = Random(6)
    names = ["asha", "bala", "chen", "dara", "emre", "fayola"]
    errors = [
        f"no answer from db{rng.randrange(99)}.example.invalid after {n} s"
        for n in range(40)
    ]
    errors += [f"password expired for user {rng.choice(names)}" for _ in range(30)]
    errors += [
        f'cannot parse "{name} {name}"\n  at {name}.step, line 3\n  at main, line 9'
        for name in names * 2
    ]
    errors += ["table is locked by another", "", " \n", None]
    attempts_df = make_source_df(
        spark, "task_runs", [{"error_text": error} for error in errors]
    )

    assert dict(
        collect_sorted_rows(group_failures_by_cause(attempts_df), "pattern", "tries")
    ) == {
        "no answer from <*> after <*> s": 40,
        "password expired for user <*>": 30,
        "cannot parse <*>": 12,
        "table is locked by another": 1,
        NO_MESSAGE: 2,
    }
