"""Data quality checks for source issues that would silently distort the metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.json_documents import with_parsed_json
from wardflow.functions.times import day_of
from wardflow.metrics import exchange
from wardflow.metrics.clinical import stay_event_counts
from wardflow.operators.records import union_by_name, filter_valid_rows
from wardflow.session import run_concurrently
from wardflow.sources.catalog import Source, read_source, verify_schema
from wardflow.sources.scratch import checkpoint_to_storage, resolve_output_folder
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table

QUALITY_REPORT = TableSpec(
    "source_quality_report",
    "source_table string, facility_id bigint, row_count bigint, invalid_rows bigint, "
    "null_patient_rows bigint, null_time_rows bigint, repeated_rows bigint, late_rows bigint, "
    "known_facility boolean",
)
MALFORMED_BODIES = TableSpec(
    "malformed_bodies",
    "log_id bigint, facility_id string, entered_at timestamp_ntz, api_key string, body string, calls bigint",
)

# SQL expression for the event time of each fact table.
EVENT_TIME_EXPRS = {
    "visits": "entered_at",
    "prescriptions": "entered_at",
    "stays": "coalesce(discharged_at, admitted_at)",
    "payments": "paid_at",
    "lab_orders": "entered_at",
}

# Each entry is (lookup table, fact table, join key).
_LOOKUPS = (
    ("facilities", "visits", "facility_id"),
    ("payment_modes", "payments", "mode_id"),
    ("lab_tests", "lab_orders", "test_code"),
)


class MalformedBodiesError(ValueError):
    """Raised when a strict audit finds request or response bodies that are not valid JSON."""


def count_quality_issues(df: DataFrame, time_expr: str) -> DataFrame:
    """Count invalid, incomplete, exact-duplicate and late-arriving rows per facility.

    A row is late if it arrived after the date of ``time_expr``.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return distinct_rows.groupBy("facility_id").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(if(is_valid <=> 1, 0, copies)) AS invalid_rows"),
        F.expr("sum(if(patient_id IS NULL, copies, 0)) AS null_patient_rows"),
        F.expr(f"sum(if({time_expr} IS NULL, copies, 0)) AS null_time_rows"),
        F.expr("sum(copies - 1) AS repeated_rows"),
        F.expr(
            f"sum(if(to_date(arrived_at) > to_date({time_expr}), copies, 0)) AS late_rows"
        ),
    )


def find_lookup_violations(
    fact_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the join key values of valid fact rows that do not match exactly one valid lookup row."""
    fact_counts = (
        filter_valid_rows(fact_df)
        .groupBy(join_key)
        .agg(F.count("*").alias("fact_rows"))
    )
    lookup_counts = lookup_df.groupBy(join_key).agg(
        F.expr("count_if(is_valid = 1) AS entries")
    )
    violation_type = (
        F.when(F.col(join_key).isNull(), "null_code")
        .when(F.col("entries").isNull(), "missing")
        .when(F.col("entries") == 0, "retired")
        .otherwise("multiplied")
    )
    return (
        fact_counts.join(lookup_counts, join_key, "left")
        .where("NOT entries <=> 1")
        .select(
            F.col(join_key).alias("code"),
            violation_type.alias("problem"),
            "fact_rows",
            F.expr("coalesce(entries, 0) AS valid_entries"),
            F.expr("coalesce(entries, 0) * fact_rows AS joined_rows"),
        )
    )


def find_unpaired_days(counts: DataFrame, metric: str, **sides: str) -> DataFrame:
    """Return the facility-days that a paired ``metric`` drops because only one side has data.

    ``sides`` maps the label of each of the two sides to its count column.
    """
    unpaired = counts.where("NOT has_both").select(
        F.lit(metric).alias("metric"),
        F.col("facility_id").cast("string").alias("facility_code"),
        "day",
        *(F.col(column).alias(side) for side, column in sides.items()),
    )
    unreported = unpaired.unpivot(
        ["metric", "facility_code", "day"],
        list(sides),
        "present_side",
        "unreported_count",
    )
    return unreported.where("unreported_count > 0")


def classify_call_bodies(exchange_log: DataFrame) -> DataFrame:
    """Return link and share calls with the ``body`` their metric reads and a ``verdict`` classifying it.

    A reserved token is ``excluded`` if the metric's raw-text filter matches it, and ``evaded`` if it is
    only detected after parsing.
    """
    is_link = F.col("api_key") == exchange.LINK_CALL
    body = F.col("body")
    token = F.col("document.tokenNumber")
    calls = exchange_log.where(
        F.col("api_key").isin(exchange.LINK_CALL, exchange.SHARE_CALL)
    ).withColumn(
        "body", F.when(is_link, F.col("response_body")).otherwise(F.col("request_body"))
    )
    verdict = (
        F.when(body.isNull(), "missing")
        .when(~F.col("well_formed"), "malformed")
        .when(
            is_link
            & (F.col("document.acknowledgement.status") == exchange.ACKNOWLEDGED),
            "success",
        )
        .when(is_link, "other")
        .when(body.contains(exchange.RESERVED_TOKEN_TEXT), "excluded")
        .when(token.startswith("00"), "evaded")
        .when(token.isNull(), "no_token")
        .otherwise("issued")
    )
    parsed = with_parsed_json(
        calls, body, f"{exchange.ACKNOWLEDGEMENT_SCHEMA}, tokenNumber string"
    )
    return parsed.select(
        "log_id",
        "facility_id",
        "entered_at",
        "api_key",
        "body",
        verdict.alias("verdict"),
    )


def source_quality_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the fact table schemas and report data quality issues per facility before loading."""
    run_concurrently(
        spark,
        *(
            partial(verify_schema, spark, source, name)
            for name in (*EVENT_TIME_EXPRS, "facilities")
        ),
    )
    issue_counts = union_by_name(
        *(
            count_quality_issues(
                read_source(spark, source, name), time_expr
            ).withColumn("source_table", F.lit(name))
            for name, time_expr in EVENT_TIME_EXPRS.items()
        )
    )
    facilities = filter_valid_rows(read_source(spark, source, "facilities"))
    known_facilities = facilities.selectExpr(
        "facility_id", "true AS known_facility"
    ).distinct()
    report = Table(spark, resolve_output_folder(spark, output), QUALITY_REPORT)
    report.replace(
        issue_counts.join(known_facilities, "facility_id", "left").fillna(
            {"known_facility": False}
        )
    )
    return report.read()


def lookup_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find the codes for which the metrics' lookup joins silently drop or duplicate fact rows."""
    read = partial(read_source, spark, source)
    return union_by_name(
        *(
            find_lookup_violations(read(facts), read(lookup), join_key).selectExpr(
                f"'{lookup}' AS code_list", "*"
            )
            for lookup, facts, join_key in _LOOKUPS
        )
    )


def one_sided_days(spark: SparkSession, source: Source) -> DataFrame:
    """Find admissions, discharges, records and tokens left unreported because their paired count is missing."""
    stay_counts = stay_event_counts(read_source(spark, source, "stays"))
    call_counts = exchange.count_daily_calls(read_source(spark, source, "exchange_log"))
    return union_by_name(
        find_unpaired_days(
            stay_counts,
            "daily_admissions_discharges",
            admissions="admission_count",
            discharges="discharge_count",
        ),
        find_unpaired_days(
            call_counts,
            "daily_records_tokens",
            records="record_count",
            tokens="token_count",
        ),
    )


def exchange_body_audit(
    spark: SparkSession, source: Source, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Count exchange log bodies by day, call type and verdict, and quarantine the malformed ones.

    With ``strict``, the job writes the quarantine table and then fails if it is not empty.
    """
    classified_calls = classify_call_bodies(read_source(spark, source, "exchange_log"))
    # Include malformed call details in the grouping key, so the log is parsed only once for both outputs.
    malformed_call = F.expr(
        "if(verdict = 'malformed', struct(log_id, facility_id, entered_at, body), NULL) AS call"
    )
    grouped = classified_calls.groupBy(
        day_of("entered_at"), "api_key", "verdict", malformed_call
    )
    counts = checkpoint_to_storage(grouped.agg(F.count("*").alias("calls")))
    quarantine = Table(spark, resolve_output_folder(spark, output), MALFORMED_BODIES)
    quarantine.replace(
        counts.where("call IS NOT NULL").select("call.*", "api_key", "calls")
    )
    if strict and not quarantine.read().isEmpty():
        raise MalformedBodiesError(
            f"The exchange log has malformed bodies; they are in {quarantine.path}"
        )
    return counts.groupBy("day", "api_key", "verdict").agg(
        F.sum("calls").alias("calls")
    )
