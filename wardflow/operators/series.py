"""Gap filling for daily time series."""

from datetime import date

from pyspark.sql import DataFrame


def fill_missing_days(
    df: DataFrame, key_col: str, start: date | None, end: date
) -> DataFrame:
    """Return one row per key and day in ``[start, end)``, filling missing days with 0.

    ``df`` has ``key_col``, a ``day`` in that range and numeric measures, with at most one row per key and day,
    so the date range bounds each window partition. Without ``start``, each series begins on its own first day.
    """
    window = f"OVER (PARTITION BY {key_col} ORDER BY day)"
    first_day = (
        f"if(lag(day) {window} IS NULL, DATE '{start}', day)" if start else "day"
    )
    last_day = f"coalesce(lead(day) {window}, DATE '{end}') - 1"
    date_ranges = df.selectExpr("*", f"{first_day} AS _first", f"{last_day} AS _last")
    days = date_ranges.selectExpr("*", "explode(sequence(_first, _last)) AS _day")
    measures = (
        f"if(_day = day, {name}, 0) AS {name}"
        for name in df.columns
        if name not in (key_col, "day")
    )
    return days.selectExpr(key_col, "_day AS day", *measures)
