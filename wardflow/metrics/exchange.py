"""Metrics from the health-record exchange's API call log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.json_documents import with_parsed_json
from wardflow.functions.numbers import parse_numeric_code
from wardflow.functions.times import day_of
from wardflow.metrics.shared import with_period_row_count
from wardflow.operators.records import drop_incomplete_rows
from wardflow.scope import FULL_SCOPE, Scope

# Values defined by the exchange: API call names, success statuses and the raw JSON prefix of a reserved token.
LINK_CALL = "on-add_care_context"
SHARE_CALL = "ON_PROFILE_SHARE_HIP"
CALL_DONE = "1"
ACKNOWLEDGED = "SUCCESS"
RESERVED_TOKEN_TEXT = '"tokenNumber":"00'

# The only field needed from a link response.
ACKNOWLEDGEMENT_SCHEMA = "acknowledgement struct<status: string>"


def filter_countable_calls(exchange_log: DataFrame) -> DataFrame:
    """Return the calls that linked a health record (``is_record``) or issued a queue token.

    A record is a valid link call whose response is well-formed and acknowledges success. A token is a share
    call, valid or not, whose raw request body is non-null and does not contain a reserved token number.
    """
    # Skip JSON parsing unless the response contains the success status or a Unicode escape that could encode it.
    may_acknowledge = F.col("response_body").contains(ACKNOWLEDGED) | F.col(
        "response_body"
    ).contains("\\u")
    is_link = (
        (F.col("api_key") == LINK_CALL) & (F.col("is_valid") == 1) & may_acknowledge
    )
    is_token = (F.col("api_key") == SHARE_CALL) & ~F.col("request_body").contains(
        RESERVED_TOKEN_TEXT
    )
    completed = drop_incomplete_rows(exchange_log, "facility_id", "entered_at").where(
        F.col("status") == CALL_DONE
    )
    calls = completed.where(is_link | is_token).withColumn(
        "is_record", F.col("api_key") == LINK_CALL
    )
    response = F.when(F.col("is_record"), F.col("response_body"))
    parsed = with_parsed_json(calls, response, ACKNOWLEDGEMENT_SCHEMA)
    countable_calls = parsed.where(
        ~F.col("is_record") | (F.col("document.acknowledgement.status") == ACKNOWLEDGED)
    )
    return countable_calls.select("log_id", "facility_id", "entered_at", "is_record")


def record_and_token_counts() -> tuple[Column, Column]:
    """Return the record and token count aggregates for the output of ``filter_countable_calls``."""
    return F.expr("count_if(is_record) AS record_count"), F.expr(
        "count_if(NOT is_record) AS token_count"
    )


def count_daily_calls(exchange_log: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Count linked records and issued tokens per day and facility code string, with a ``has_both`` flag."""
    calls = filter_countable_calls(scope.select(exchange_log, "entered_at"))
    counts = calls.groupBy("facility_id", day_of("entered_at")).agg(
        *record_and_token_counts()
    )
    return counts.selectExpr("*", "record_count > 0 AND token_count > 0 AS has_both")


def exchange_counts(exchange_log: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return linked record and issued token counts for the facility codes and days that have both."""
    return with_period_row_count(
        count_daily_calls(exchange_log, scope).where("has_both").drop("has_both")
    )


def numeric_exchange_counts(
    exchange_log: DataFrame, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return ``exchange_counts`` with facility codes parsed as numbers. Non-numeric codes become null.

    Codes are parsed after aggregation, so ``041003`` and ``41003`` remain separate rows for facility 41003.
    """
    counts = exchange_counts(exchange_log, Scope(scope.start, scope.end)).select(
        F.col("facility_id").alias("source_code"),
        "day",
        parse_numeric_code("facility_id", 20).alias("facility_id"),
        F.col("record_count").cast("decimal(20,0)"),
        F.col("token_count").cast("decimal(20,0)"),
    )
    return scope.select(counts, "day")
