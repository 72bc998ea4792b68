"""Predict the risk of readmission within 30 days of discharge."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.times import (
    interval_literal,
    timestamp_literal,
    seconds_between,
)
from wardflow.operators.ordered import OrderedGroups, nearest_non_null, total
from wardflow.operators.records import drop_incomplete_rows, filter_valid_rows
from wardflow.operators.skew import Skew
from wardflow.reports.inpatients import (
    COMPLETED_STAY_CONDITION,
    READMISSION_WINDOW,
    get_current_stays,
)
from wardflow.scope import Scope
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.files import unique_path
from wardflow.sources.scratch import checkpoint_to_storage, resolve_output_folder

# Event types, in tie-break order for equal timestamps. Each admission is emitted twice, sorting before and after
# a simultaneous discharge, so that it counts as neither a readmission nor a prior admission.
_ADMISSION_TO_COME, _DISCHARGE, _ADMISSION_KNOWN = range(3)

_RECENT_DAYS = 30
_EVEN_ODDS = 0.5


def build_discharge_examples(stays: DataFrame, visits: DataFrame) -> DataFrame:
    """Return one row per discharge with its ``readmitted`` label and point-in-time ``features``."""
    events = get_current_stays(stays, "patient_id").selectExpr(
        "patient_id",
        "admission_no",
        "admitted_at",
        f"stack(3, {_ADMISSION_TO_COME}, admitted_at, {_ADMISSION_KNOWN}, admitted_at,"
        f" {_DISCHARGE}, if({COMPLETED_STAY_CONDITION}, discharged_at, NULL)) AS (kind, at)",
    )
    skew = Skew.measure(drop_incomplete_rows(stays, "patient_id"), ["patient_id"])
    discharges = (
        OrderedGroups.of(
            drop_incomplete_rows(events, "at"),
            ["patient_id"],
            ["at", "kind", "admission_no"],
            skew,
        )
        .before(admissions=total(F.expr(f"int(kind = {_ADMISSION_KNOWN})")))
        .after(
            next_admission=nearest_non_null(
                F.expr(f"if(kind = {_ADMISSION_TO_COME}, at, NULL)")
            )
        )
        .rows.where(f"kind = {_DISCHARGE}")
    )
    readmitted = F.col("next_admission") <= F.col("at") + interval_literal(
        READMISSION_WINDOW
    )
    return skew.join(discharges, _collect_visit_days(visits), "left").select(
        "admission_no",
        F.col("at").alias("discharged_at"),
        readmitted.eqNullSafe(True).alias("readmitted"),
        _build_features().alias("features"),
    )


def _collect_visit_days(visits: DataFrame) -> DataFrame:
    """Collect each patient's distinct visit dates. The set size is bounded by the date range, not the visit count."""
    visits_by_patient = filter_valid_rows(visits, "patient_id").groupBy("patient_id")
    return visits_by_patient.agg(
        F.collect_set(F.to_date("entered_at")).alias("visit_days")
    )


def _build_features() -> Column:
    """Build the feature array: length of stay, admission hour, and counts of other stays and recent visit days."""
    stay_days = seconds_between("admitted_at", "at").cast("double") / 86_400
    hour_angle = F.radians(F.hour("admitted_at") * 15)
    other_stays = F.expr("coalesce(admissions, 0) - int(admitted_at < at)")
    recent_days = f"filter(visit_days, day -> date_diff(to_date(at), day) BETWEEN 1 AND {_RECENT_DAYS})"
    recent_visits = F.expr(f"double(coalesce(array_size({recent_days}), 0))")
    return F.array(
        F.log1p(stay_days),
        F.sin(hour_angle),
        F.cos(hour_angle),
        F.log1p(other_stays),
        recent_visits,
    )


def train(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression on the output of ``build_discharge_examples`` and save it to a new folder."""
    labelled = examples.select(
        array_to_vector("features").alias("features"),
        F.expr("double(readmitted) AS label"),
    )
    LogisticRegression(family="binomial", regParam=0.001, tol=1e-4).fit(labelled).save(
        path
    )


def score(examples: DataFrame, path: str) -> DataFrame:
    """Predict ``risk`` for the output of ``build_discharge_examples`` using the model saved at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        "admission_no", "readmitted", vector_to_array("probability")[1].alias("risk")
    )


def readmission_risk(
    spark: SparkSession, source: Source, as_of: date, output: str | None = None
) -> DataFrame:
    """Score discharges in the month of ``as_of``, training on those whose outcome was known before that month.

    If there is no training data, every risk defaults to 0.5.
    """
    month = Scope.month(as_of)
    stays = read_source(spark, source, "stays")
    visits = read_source(spark, source, "visits", Scope(end=month.end))
    examples = checkpoint_to_storage(
        Scope(end=month.end).select(
            build_discharge_examples(stays, visits), "discharged_at"
        )
    )
    training_df = examples.where(
        F.col("discharged_at") < timestamp_literal(month.start - READMISSION_WINDOW)
    )
    scoring_df = month.select(examples, "discharged_at")
    if training_df.isEmpty():
        return scoring_df.select(
            "admission_no", "readmitted", F.lit(_EVEN_ODDS).alias("risk")
        )
    path = unique_path(f"{resolve_output_folder(spark, output)}/models", "readmission")
    train(training_df, path)
    return score(scoring_df, path)
