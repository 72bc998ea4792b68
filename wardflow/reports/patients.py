"""Longitudinal patient reports: visit funnels, abandoned prescriptions and retention cohorts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.times import (
    day_of,
    interval_literal,
    month_start,
    seconds_between,
)
from wardflow.metrics.billing import filter_paid_receipts
from wardflow.metrics.clinical import final_prescriptions
from wardflow.operators.intervals import with_chain_start
from wardflow.operators.ordered import OrderedGroups, greatest, least
from wardflow.operators.records import union_by_name, filter_valid_rows
from wardflow.sources.catalog import Source, read_source

_PATIENT_FACILITY_KEYS = ("patient_id", "facility_id")

# Event types, in tie-break order for events with the same timestamp.
_KINDS = _VISIT, _PRESCRIPTION, _LAB_ORDER, _PAYMENT = range(4)


def compute_visit_funnel(
    visits: DataFrame,
    prescriptions: DataFrame,
    lab_orders: DataFrame,
    payments: DataFrame,
    attribution_window: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count the visits that led to a prescription, a lab order and a payment, per facility and day.

    Each event is attributed to the patient's latest visit at that facility within ``attribution_window``.
    To avoid joins, the four tables are unioned into one timeline per patient, keeping only the first event
    of each type since a visit.
    """

    def to_events(df: DataFrame, time_col: str, kind: int) -> DataFrame:
        valid_rows = filter_valid_rows(df, *_PATIENT_FACILITY_KEYS, time_col)
        return valid_rows.selectExpr(
            *_PATIENT_FACILITY_KEYS, f"{time_col} AS at", f"{kind} AS kind"
        )

    timeline = union_by_name(
        to_events(visits, "entered_at", _VISIT),
        to_events(final_prescriptions(prescriptions), "entered_at", _PRESCRIPTION),
        to_events(lab_orders, "entered_at", _LAB_ORDER),
        to_events(filter_paid_receipts(payments), "paid_at", _PAYMENT),
    )
    ordered_events = OrderedGroups.of(
        timeline, _PATIENT_FACILITY_KEYS, ["at", "kind"], copies_matter=False
    )
    last_event_times = {
        f"last_{kind}": greatest(F.expr(f"if(kind = {kind}, at, NULL)"))
        for kind in _KINDS
    }
    first_events = (
        ordered_events.before(**last_event_times)
        .rows.withColumn("visit_at", F.expr(f"if(kind = {_VISIT}, at, last_{_VISIT})"))
        .withColumn("last_of_its_kind", F.array(*last_event_times)[F.col("kind")])
        .where("last_of_its_kind IS NULL OR last_of_its_kind < visit_at")
        .where(F.col("at") - interval_literal(attribution_window) <= F.col("visit_at"))
    )
    rx_wait = F.when(F.col("kind") == _PRESCRIPTION, seconds_between("visit_at", "at"))
    return first_events.groupBy("facility_id", day_of("visit_at")).agg(
        F.expr(f"count_if(kind = {_VISIT}) AS visit_count"),
        F.expr(f"count_if(kind = {_PRESCRIPTION}) AS with_rx"),
        F.expr(f"count_if(kind = {_LAB_ORDER}) AS with_lab"),
        F.expr(f"count_if(kind = {_PAYMENT}) AS with_payment"),
        F.try_divide(F.sum(rx_wait).cast("double") / 60, F.count(rx_wait)).alias(
            "mean_rx_wait_minutes"
        ),
    )


def find_abandoned_sessions(
    prescriptions: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionise prescription saves at most ``max_gap`` apart and return the sessions with only autosaves."""
    saves = filter_valid_rows(
        prescriptions, *_PATIENT_FACILITY_KEYS, "entered_at"
    ).where("is_autosave IN (0, 1)")
    draft_no_expr = "if(is_autosave = 1, rx_no, NULL) AS draft_no"
    save_events = saves.selectExpr(
        *_PATIENT_FACILITY_KEYS, "entered_at", "is_autosave", draft_no_expr
    )
    return (
        with_chain_start(
            save_events, _PATIENT_FACILITY_KEYS, "entered_at", "entered_at", max_gap
        )
        .groupBy(*_PATIENT_FACILITY_KEYS, F.col("chain_start").alias("started_at"))
        .agg(
            F.max("entered_at").alias("ended_at"),
            F.count_distinct("draft_no").alias("autosaves"),
            F.expr("every(is_autosave = 1) AS abandoned"),
        )
        .where("abandoned")
        .select("facility_id", "patient_id", "started_at", "ended_at", "autosaves")
    )


def compute_retention_cohorts(visits: DataFrame) -> DataFrame:
    """Group patients into cohorts by first-visit facility and month, and count active patients per month."""
    order_cols = ["entered_at", "facility_id"]
    valid_visits = filter_valid_rows(visits, "patient_id", *order_cols).select(
        "patient_id", *order_cols
    )
    visit = F.struct(*order_cols)
    month = month_start("entered_at")
    first_visit = F.coalesce("first_earlier", visit)
    patient_months = (
        OrderedGroups.of(valid_visits, ["patient_id"], order_cols, copies_matter=False)
        .before(first_earlier=least(visit), previous_at=greatest(F.col("entered_at")))
        .rows.where(F.isnull("previous_at") | (F.to_date("previous_at") < month))
        .select(
            first_visit["facility_id"].alias("facility_id"),
            month_start(first_visit["entered_at"]).alias("cohort_month"),
            month.alias("month"),
        )
    )
    months_later = (
        F.months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    cohort_size = F.max("active_patients").over(
        Window.partitionBy("facility_id", "cohort_month")
    )
    return (
        patient_months.groupBy("facility_id", "cohort_month", "month")
        .agg(F.count("*").alias("active_patients"))
        .select(
            "facility_id",
            "cohort_month",
            months_later,
            "active_patients",
            cohort_size.alias("cohort_size"),
        )
        .withColumn("return_rate", F.expr("active_patients / cohort_size"))
    )


def visit_follow_through(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute prescriptions, lab orders and payments to visits, and report the prescription wait time."""
    table_names = ("visits", "prescriptions", "lab_orders", "payments")
    return compute_visit_funnel(
        *(read_source(spark, source, name) for name in table_names)
    )


def abandoned_prescriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Find prescription drafts that were autosaved but never finalised, which the daily count excludes."""
    return find_abandoned_sessions(read_source(spark, source, "prescriptions"))


def patient_return_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly retention for each facility's new-patient cohorts."""
    return compute_retention_cohorts(read_source(spark, source, "visits"))
