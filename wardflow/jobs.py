"""Registry of all jobs by name. Each job takes a SparkSession and its options and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardflow.audit import (
    ledger,
    logs,
    publishing,
    quality,
    reconcile,
    reliability,
    timeliness,
)
from wardflow.incremental import billing as current_billing
from wardflow.incremental import histories
from wardflow.incremental import profiles as current_profiles
from wardflow.ingest import landing, polling, profiles, staged_files
from wardflow.models import (
    failure_causes,
    forecast,
    identities,
    network,
    panels,
    readmission,
)
from wardflow.plans import (
    backfill,
    copies,
    exports,
    metric_jobs,
    migration,
    nightly,
    reloads,
)
from wardflow.reports import (
    billing,
    estimates,
    facilities,
    inpatients,
    patients,
    visits,
)
from wardflow.streaming import appends, monitors, totals
from wardflow.streaming.feeds import StreamJob

_JOBS = (
    nightly.nightly_run,
    metric_jobs.daily_visits,
    metric_jobs.visit_history,
    metric_jobs.monthly_avg_visits,
    metric_jobs.daily_prescriptions,
    metric_jobs.daily_admissions_discharges,
    metric_jobs.daily_billing,
    metric_jobs.prorated_billing,
    metric_jobs.daily_lab_tests,
    metric_jobs.daily_records_tokens,
    metric_jobs.facility_records_tokens,
    reloads.ensure_destination,
    reloads.load_periods,
    reloads.reload_facilities,
    reloads.repair_stale_days,
    backfill.resume_backfill,
    migration.migrate_destination,
    exports.export_metric_csv,
    copies.staged_transfer,
    copies.database_table_copy,
    copies.discharges_at_source,
    profiles.poll_profiles,
    polling.poll_into_users,
    profiles.flatten_profiles,
    profiles.explode_profiles,
    landing.load_folder,
    staged_files.load_staged_billing,
    staged_files.bulk_load_history,
    staged_files.bulk_load_text,
    current_billing.restate_late_billing,
    current_billing.merge_receipt_corrections,
    current_profiles.upsert_profiles,
    histories.compact_appended_history,
    histories.stay_version_history,
    ledger.count_ledger,
    ledger.update_ledger_day,
    ledger.reconcile_ledger,
    ledger.staged_file_faults,
    reconcile.reconcile_counts,
    reconcile.reconcile_receipts,
    reconcile.compare_totals,
    logs.success_log,
    logs.failure_log,
    logs.alert_outbox,
    publishing.publish_run_audit,
    reliability.missed_runs,
    reliability.failure_streaks,
    reliability.task_reliability,
    timeliness.run_punctuality,
    timeliness.arrival_delays,
    quality.source_quality_report,
    quality.lookup_fanout_audit,
    quality.one_sided_days,
    quality.exchange_body_audit,
    facilities.facility_daily_scorecard,
    facilities.monthly_top_lab_tests,
    visits.monthly_open_day_visits,
    visits.visit_trends,
    visits.visit_volume_anomalies,
    billing.monthly_avg_billing,
    billing.billing_rollup,
    billing.double_charges,
    billing.receipt_audit_sample,
    patients.visit_follow_through,
    patients.abandoned_prescriptions,
    patients.patient_return_cohorts,
    inpatients.bed_census,
    inpatients.length_of_stay,
    inpatients.readmission_rates,
    inpatients.stay_billing,
    inpatients.care_spells,
    estimates.approx_distinct_patients,
    estimates.approx_receipt_quantiles,
    estimates.approx_overused_patient_ids,
    totals.stream_daily_visits,
    totals.stream_daily_prescriptions,
    totals.stream_daily_billing,
    totals.stream_records_tokens,
    appends.stream_profiles,
    appends.stream_dedupe_visits,
    monitors.stream_current_inpatients,
    monitors.stream_unconfirmed_loads,
    identities.profile_identity_clusters,
    network.facility_flow_rank,
    network.facility_peer_groups,
    panels.frequent_test_panels,
    forecast.forecast_daily_visits,
    readmission.readmission_risk,
    failure_causes.failure_cause_groups,
)

_STREAMS = (
    totals.day_closer,
    totals.prescription_counter,
    totals.billing_keeper,
    totals.exchange_monitor,
    appends.profile_appender,
    appends.visit_deduplicator,
    monitors.inpatient_monitor,
    monitors.load_monitor,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}

# Streams that can read from a live landing directory. The stream_* jobs replay a table through them.
STREAMS: dict[str, Callable[..., StreamJob]] = {
    stream.__name__: stream for stream in _STREAMS
}
