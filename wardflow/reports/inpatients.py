"""Inpatient stay reports. Stays are deduplicated to their latest version by arrival time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.numbers import money_sum
from wardflow.functions.times import (
    day_of,
    interval_literal,
    timestamp_literal,
    month_start,
    seconds_between,
)
from wardflow.metrics.billing import filter_paid_receipts
from wardflow.metrics.clinical import DISCHARGED
from wardflow.operators.intervals import with_chain_start, with_covering_span
from wardflow.operators.ordered import OrderedGroups, nearest_non_null, total
from wardflow.operators.percentiles import percentile, with_group_positions
from wardflow.operators.records import (
    get_latest_versions,
    union_by_name,
    filter_valid_rows,
)
from wardflow.operators.series import fill_missing_days
from wardflow.operators.skew import Skew
from wardflow.scope import Scope
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import checkpoint_to_storage

COMPLETED_STAY_CONDITION = (
    f"status_code = {DISCHARGED} AND discharged_at >= admitted_at"
)
READMISSION_WINDOW = timedelta(days=30)


def get_current_stays(stays: DataFrame, *required_cols: str) -> DataFrame:
    """Return each stay's latest version if it is valid and has non-null ``admitted_at`` and ``required_cols``."""
    return filter_valid_rows(
        get_latest_versions(stays, "admission_no"), "admitted_at", *required_cols
    )


def compute_occupancy(stays: DataFrame, scope: Scope) -> DataFrame:
    """Compute start-of-day (midnight) and peak bed occupancy for each facility and day in the period.

    Admissions and discharges are netted per timestamp and accumulated within each facility-day, so the
    running total across days only processes one row per day.
    """
    start, end = scope.bounds()
    group_keys = ["facility_id", "day"]

    def to_bed_events(df: DataFrame) -> DataFrame:
        events = df.selectExpr(
            "facility_id", "stack(2, admitted_at, 1, discharged_at, -1) AS (at, beds)"
        )
        # Clamp earlier events to the period start. Zero out later ones so that their facility still appears.
        before_end = F.col("at") < timestamp_literal(end)
        at = F.greatest(F.when(before_end, F.col("at")), timestamp_literal(start))
        return events.withColumns(
            {
                "at": at,
                "day": day_of(at),
                "beds": F.when(before_end, F.col("beds")).otherwise(0),
            }
        )

    valid = get_current_stays(stays, "facility_id").where(
        "discharged_at IS NULL OR discharged_at > admitted_at"
    )
    scoped_stays = Scope(facilities=scope.facilities).select(valid)
    net_changes = (
        to_bed_events(scoped_stays)
        .groupBy(*group_keys, "at")
        .agg(F.sum("beds").alias("change"))
    )
    skew = Skew.measure(
        to_bed_events(stays).where(F.col("at") > timestamp_literal(start)), group_keys
    )
    daily_changes = (
        OrderedGroups.of(net_changes, group_keys, ["at"], skew)
        .before(earlier=total(F.col("change")))
        .rows.groupBy(*group_keys)
        .agg(
            F.sum("change").alias("net"),
            F.expr(
                "sum(if(at = CAST(day AS timestamp_ntz), change, 0)) AS at_midnight"
            ),
            F.expr("max(coalesce(earlier, 0) + change) AS highest"),
        )
    )
    opening_beds = F.sum("net").over(
        Window.partitionBy("facility_id").orderBy("day")
    ) - F.col("net")
    return fill_missing_days(daily_changes, "facility_id", start, end).select(
        "facility_id",
        "day",
        (opening_beds + F.col("at_midnight")).alias("midnight_beds"),
        (opening_beds + F.greatest("at_midnight", "highest")).alias("peak_beds"),
    )


def summarise_length_of_stay(stays: DataFrame) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of completed stay hours per facility and discharge month."""
    group_keys = ["facility_id", "month_start"]

    def to_durations(df: DataFrame) -> DataFrame:
        return df.where(COMPLETED_STAY_CONDITION).select(
            "facility_id",
            month_start("discharged_at").alias("month_start"),
            "admission_no",
            seconds_between("admitted_at", "discharged_at").alias("seconds"),
        )

    current = to_durations(get_current_stays(stays, "facility_id"))
    skew = Skew.measure(to_durations(stays), group_keys)
    return (
        with_group_positions(current, group_keys, "seconds", "admission_no", skew)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("stay_count"),
            F.expr("double(sum(seconds)) / count(*) / 3600 AS mean_hours"),
            (percentile("seconds", 0.5) / 3600).alias("median_hours"),
            (percentile("seconds", 0.9) / 3600).alias("p90_hours"),
            F.expr("double(max(seconds)) / 3600 AS max_hours"),
        )
    )


def _measure_patient_skew(stays: DataFrame) -> Skew:
    return Skew.measure(stays.where("patient_id IS NOT NULL"), ["patient_id"])


def count_readmissions(
    stays: DataFrame, readmission_window: timedelta = READMISSION_WINDOW
) -> DataFrame:
    """Count discharges followed by a readmission, overall and at other facilities, per facility and month."""
    # An admission sorts before a discharge with the same timestamp, so it does not count as a readmission.
    events = get_current_stays(stays, "patient_id", "facility_id").selectExpr(
        "patient_id",
        "facility_id",
        "admission_no",
        f"stack(2, admitted_at, false, if({COMPLETED_STAY_CONDITION}, discharged_at, NULL), true) AS (at, is_discharge)",
    )
    order_cols = ["at", "is_discharge", "admission_no"]
    skew = _measure_patient_skew(stays)
    # If the next admission is at the same facility, the first one elsewhere is the next change of facility.
    facility_change_at = F.expr(
        "if(next_admission.facility_id != facility_id, next_admission.at, NULL)"
    )
    discharges = (
        OrderedGroups.of(
            events.where("at IS NOT NULL"), ["patient_id"], order_cols, skew
        )
        .after(
            next_admission=nearest_non_null(
                F.expr("if(is_discharge, NULL, struct(at, facility_id))")
            )
        )
        .after(
            next_change=nearest_non_null(
                F.when(~F.col("is_discharge"), facility_change_at)
            )
        )
        .rows.where("is_discharge")
    )
    window_end = F.col("at") + interval_literal(readmission_window)
    counts = discharges.groupBy(
        "facility_id", month_start("at").alias("month_start")
    ).agg(
        F.count("*").alias("discharges"),
        F.count_if(F.col("next_admission.at") <= window_end).alias("readmitted"),
        F.count_if(F.coalesce(facility_change_at, "next_change") <= window_end).alias(
            "readmitted_elsewhere"
        ),
    )
    return counts.withColumn("readmission_rate", F.expr("readmitted / discharges"))


def attribute_bills_to_stays(stays: DataFrame, payments: DataFrame) -> DataFrame:
    """Total the receipts paid during each stay. If stays overlap, attribute receipts to the latest admission."""
    patient_keys = ["patient_id", "facility_id"]
    spans = checkpoint_to_storage(
        get_current_stays(stays, *patient_keys).selectExpr(
            *patient_keys,
            "admission_no AS span_id",
            "admitted_at AS start",
            "discharged_at AS end",
        )
    )
    receipts = filter_paid_receipts(payments, *patient_keys, "paid_at")
    receipt_totals = receipts.groupBy(*patient_keys, F.col("paid_at").alias("at")).agg(
        F.count("*").alias("receipts"), F.sum("amount").alias("amount")
    )
    attributed = with_covering_span(
        receipt_totals,
        spans,
        Skew.measure(union_by_name(spans, receipts), patient_keys),
    )
    return (
        union_by_name(spans, attributed)
        .groupBy(F.col("span_id").alias("admission_no"), "facility_id", "patient_id")
        .agg(
            F.expr("coalesce(sum(receipts), 0) AS receipt_count"),
            money_sum(F.expr("coalesce(amount, 0)")).alias("total_bill"),
        )
    )


def merge_stays_into_spells(
    stays: DataFrame, max_gap: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Merge a patient's stays that overlap or are at most ``max_gap`` apart into care spells, across facilities."""
    valid_stays = get_current_stays(stays, "patient_id").where(
        "discharged_at IS NULL OR discharged_at >= admitted_at"
    )
    spans = valid_stays.select(
        "patient_id", "admitted_at", "admission_no", "discharged_at", "facility_id"
    )
    skew = _measure_patient_skew(stays)
    spells = (
        with_chain_start(
            spans, ["patient_id"], "admitted_at", "discharged_at", max_gap, skew
        )
        .groupBy("patient_id", F.col("chain_start").alias("started_at"))
        .agg(
            F.min("admission_no").alias("spell_id"),
            F.expr(
                "if(any(discharged_at IS NULL), NULL, max(discharged_at)) AS ended_at"
            ),
            F.count("*").alias("stay_count"),
            F.count_distinct("facility_id").alias("facility_count"),
        )
    )
    return spells.select(
        "spell_id",
        "patient_id",
        "started_at",
        "ended_at",
        "stay_count",
        "facility_count",
    )


def bed_census(spark: SparkSession, source: Source, scope: Scope) -> DataFrame:
    """Report each facility's daily midnight and peak bed occupancy."""
    return compute_occupancy(read_source(spark, source, "stays"), scope)


def length_of_stay(spark: SparkSession, source: Source) -> DataFrame:
    """Report the mean, median, p90 and maximum length of completed stays per facility and month."""
    return summarise_length_of_stay(read_source(spark, source, "stays"))


def readmission_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Report the 30-day readmission rate per facility and month."""
    return count_readmissions(read_source(spark, source, "stays"))


def stay_billing(spark: SparkSession, source: Source) -> DataFrame:
    """Assign receipts to the inpatient stay during which they were paid, and total them per stay."""
    return attribute_bills_to_stays(
        read_source(spark, source, "stays"), read_source(spark, source, "payments")
    )


def care_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Merge overlapping and transferred stays into spells, so that transfers do not count as new admissions."""
    return merge_stays_into_spells(read_source(spark, source, "stays"))
