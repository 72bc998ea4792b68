"""Scheduled metric jobs.

Each job extracts a metric for a scope (all days and facilities by default), stages it as CSV, overwrites
that scope in its destination table, reconciles the row counts and returns the stored rows. Tables, the
ledger and logs are written under ``output``, or to ``database`` if one is given.
"""

from pyspark.sql import DataFrame, SparkSession

from wardflow.metrics import billing, clinical, exchange, visits
from wardflow.plans.transfer import TransferJob, run_single_transfer
from wardflow.scope import FULL_SCOPE, Scope
from wardflow.sources.catalog import Source
from wardflow.sources.database import Database
from wardflow.sources.spec import LOAD_TIME, TableSpec


def _daily_table_spec(name: str, columns: str) -> TableSpec:
    return TableSpec(
        name, f"facility_id bigint NOT NULL, day date NOT NULL, {columns}", period="day"
    )


DAILY_VISITS = TransferJob(
    _daily_table_spec(
        "daily_visits",
        f"facility_name string, visit_count bigint NOT NULL, {LOAD_TIME} timestamp_ntz",
    ),
    inputs=("visits", "facilities"),
    extract=visits.named_visit_counts,
    recount_source=True,
    per_hospital=True,
)
VISIT_HISTORY = TransferJob(
    _daily_table_spec(
        "visit_history", f"visit_count bigint NOT NULL, {LOAD_TIME} timestamp_ntz"
    ),
    inputs=("visits",),
    extract=visits.visit_counts,
    header=False,
    set_aside="day IS NULL",
    recount_source=True,
)
MONTHLY_AVG_VISITS = TransferJob(
    TableSpec(
        "monthly_avg_visits",
        "facility_id bigint NOT NULL, month_start date NOT NULL, year int, month int, visit_count bigint, "
        "avg_visits int, source_row_count bigint, run_stamp string",
        period="month_start",
    ),
    inputs=("visits",),
    extract=visits.monthly_visit_averages,
)
DAILY_PRESCRIPTIONS = TransferJob(
    _daily_table_spec(
        "daily_prescriptions", "rx_count bigint, source_row_count bigint"
    ),
    inputs=("prescriptions",),
    extract=clinical.prescription_counts,
)
DAILY_ADMISSIONS_DISCHARGES = TransferJob(
    _daily_table_spec(
        "daily_admissions_discharges",
        "admission_count bigint, discharge_count bigint, source_row_count bigint",
    ),
    inputs=("stays",),
    extract=clinical.admission_discharge_counts,
)
DAILY_BILLING = TransferJob(
    _daily_table_spec("daily_billing", "payment_mode string, total_bill decimal(28,2)"),
    inputs=("payments", "payment_modes"),
    extract=billing.billing_totals,
)
PRORATED_BILLING = TransferJob(
    _daily_table_spec(
        "prorated_billing",
        "payment_mode string, avg_bill decimal(28,0), year int, month int, source_row_count bigint",
    ),
    inputs=("payments", "payment_modes"),
    extract=billing.prorated_totals,
)
DAILY_LAB_TESTS = TransferJob(
    _daily_table_spec(
        "daily_lab_tests",
        "test_code bigint, test_name string, test_count bigint, source_row_count bigint",
    ),
    inputs=("lab_orders", "lab_tests"),
    extract=clinical.lab_test_counts,
)
DAILY_RECORDS_TOKENS = TransferJob(
    TableSpec(
        "daily_records_tokens",
        "facility_id string NOT NULL, day date NOT NULL, record_count bigint, token_count bigint, "
        "source_row_count bigint",
        period="day",
    ),
    inputs=("exchange_log",),
    extract=exchange.exchange_counts,
)
FACILITY_RECORDS_TOKENS = TransferJob(
    TableSpec(
        "facility_records_tokens",
        "source_code string NOT NULL, day date NOT NULL, facility_id decimal(20,0) NOT NULL, "
        "record_count decimal(20,0), token_count decimal(20,0)",
        period="day",
    ),
    inputs=("exchange_log",),
    extract=exchange.numeric_exchange_counts,
    set_aside="facility_id IS NULL",
)

METRICS = {
    job.name: job
    for job in (
        DAILY_VISITS,
        VISIT_HISTORY,
        MONTHLY_AVG_VISITS,
        DAILY_PRESCRIPTIONS,
        DAILY_ADMISSIONS_DISCHARGES,
        DAILY_BILLING,
        PRORATED_BILLING,
        DAILY_LAB_TESTS,
        DAILY_RECORDS_TOKENS,
        FACILITY_RECORDS_TOKENS,
    )
}


def daily_visits(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load outpatient visit counts per facility and day, including the facility name."""
    return run_single_transfer(spark, DAILY_VISITS, source, scope, output, database)


def visit_history(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Recompute every facility's daily visit history and load it via a headerless CSV."""
    return run_single_transfer(spark, VISIT_HISTORY, source, scope, output, database)


def monthly_avg_visits(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load average daily registrations per facility for every month that overlaps the scope."""
    loaded_df = run_single_transfer(
        spark, MONTHLY_AVG_VISITS, source, scope.whole_months(), output, database
    )
    return loaded_df.drop("month_start")


def daily_prescriptions(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load finalized prescription counts per facility and day."""
    return run_single_transfer(
        spark, DAILY_PRESCRIPTIONS, source, scope, output, database
    )


def daily_admissions_discharges(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load inpatient admission and discharge counts per facility and day."""
    return run_single_transfer(
        spark, DAILY_ADMISSIONS_DISCHARGES, source, scope, output, database
    )


def daily_billing(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load total payments received per facility, day and payment mode."""
    return run_single_transfer(spark, DAILY_BILLING, source, scope, output, database)


def prorated_billing(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load daily billing per payment mode, divided by the number of days in the run's month."""
    return run_single_transfer(spark, PRORATED_BILLING, source, scope, output, database)


def daily_lab_tests(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load lab order counts per facility, day and test."""
    return run_single_transfer(spark, DAILY_LAB_TESTS, source, scope, output, database)


def daily_records_tokens(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load counts of linked health records and issued queue tokens per facility and day."""
    return run_single_transfer(
        spark, DAILY_RECORDS_TOKENS, source, scope, output, database
    )


def facility_records_tokens(
    spark: SparkSession,
    source: Source,
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load record and token counts for numeric facility codes, quarantining rows with other codes."""
    return run_single_transfer(
        spark, FACILITY_RECORDS_TOKENS, source, scope, output, database
    )
