"""Forecast daily outpatient visit volume.

A facility's forecast is its level multiplied by its weekday share of visits. The level is an exponentially
weighted mean of daily visits that favours recent weeks. Weekday shares are noisy for small facilities, so they
are shrunk towards the network-wide shares. The model is computed entirely by aggregating daily counts.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.operators.series import fill_missing_days
from wardflow.reports.visits import get_attended_days
from wardflow.scope import Scope
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import checkpoint_to_storage

# Half-life of the exponential weights used to estimate the level.
_HALF_LIFE_WEEKS = 6
# Prior strength of the network-wide weekday shares, as an equivalent number of facility visits.
_NETWORK_WEIGHT = 500


def forecast_visits(
    visits: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast ``horizon_days`` days starting at ``start_date``, using only earlier visits.

    Each row has the ``forecast``, the ``actual`` count and a seasonal naive ``baseline``: the count for the
    same weekday in the week before ``start_date``.
    """
    end_date = start_date + timedelta(days=horizon_days)
    counts = checkpoint_to_storage(get_attended_days(visits, Scope(end=end_date)))
    age_days = F.date_diff(F.lit(start_date), "day") - 1
    is_past = age_days >= 0
    count = F.col("visit_count")
    past_visits = F.sum(F.when(is_past, count).otherwise(0))

    totals = dict(counts.groupBy(F.weekday("day")).agg(past_visits).collect())
    network_shares = F.lit(
        [totals.get(weekday, 0) / max(sum(totals.values()), 1) for weekday in range(7)]
    )

    # Ordering the window fixes the floating-point summation order, which keeps forecasts deterministic.
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    w_facility = (
        Window.partitionBy("facility_id").orderBy("day").rowsBetween(*full_frame)
    )
    w_weekday = Window.partitionBy("facility_id", F.weekday("day"))
    weight = F.when(is_past, F.pow(0.5, F.floor(age_days / 7) / _HALF_LIFE_WEEKS))
    share = (
        past_visits.over(w_weekday) + network_shares[F.weekday("day")] * _NETWORK_WEIGHT
    ) / (past_visits.over(w_facility) + _NETWORK_WEIGHT)
    weekly_level = F.try_divide(
        F.sum(weight * count).over(w_facility),
        F.sum(weight * F.col("share")).over(w_facility),
    )
    return (
        fill_missing_days(counts, "facility_id", None, end_date)
        .withColumn("share", share)
        .select(
            "facility_id",
            "day",
            count.alias("actual"),
            F.sum(F.when(age_days.between(0, 6), count).otherwise(0))
            .over(w_weekday)
            .alias("baseline"),
            (weekly_level * F.col("share")).alias("forecast"),
        )
        .where(~is_past & F.col("forecast").isNotNull())
    )


def forecast_daily_visits(
    spark: SparkSession, source: Source, as_of: date
) -> DataFrame:
    """Forecast each facility's daily visits for the four weeks starting at ``as_of``, using its prior history."""
    return forecast_visits(read_source(spark, source, "visits"), as_of)
