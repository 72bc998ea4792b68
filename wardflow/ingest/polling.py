"""End-to-end profile ingestion, from HTTP requests to the users table.

Each run derives its remaining work from the landed responses: a URL is pending until it has a response with
status 200, and a response is pending until it is in the users or rejects table. An interrupted run is
therefore completed by the next one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.times import timestamp_literal
from wardflow.ingest.profiles import (
    PROFILE_COLUMNS,
    PROFILE_FIELDS,
    extract_first_profiles,
    read_urls,
)
from wardflow.sources.database import Database, DatabaseTable
from wardflow.sources.http import HTTP_OK, Sender, fetch, make_get_sender
from wardflow.sources.named_tables import CatalogTable, get_or_create_table
from wardflow.sources.scratch import checkpoint_to_storage, resolve_output_folder
from wardflow.sources.spec import LOAD_TIME, TableSpec, utc_now
from wardflow.sources.staging import read_staged, staging_folder, write_staged
from wardflow.sources.table import Table

LANDED_RESPONSES = TableSpec(
    "landed_responses",
    "url string, run_no int, calls int, fetched_at timestamp_ntz, http_status int, payload string",
)
REQUESTED_USERS = TableSpec(
    "requested_users",
    f"url string, {PROFILE_COLUMNS}, {LOAD_TIME} timestamp_ntz",
    ("url",),
)
REJECTED_REQUESTS = TableSpec(
    "rejected_requests",
    "url string, fetched_at timestamp_ntz, reject_reason string",
    key=("url",),
)


def poll_and_load(
    requests: DataFrame,
    send: Sender,
    output: str | None = None,
    database: Database | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Send pending requests with one retry, load the accepted profiles and return the status of every URL so far.

    ``requests`` has one row per ``url``. ``send`` receives that row with its ``earlier_calls`` count. The
    users table is stored in ``database`` if given, otherwise in the session's ``schema``.
    """
    spark = requests.sparkSession
    output = resolve_output_folder(spark, output)
    responses = Table(spark, output, LANDED_RESPONSES)
    users = get_or_create_table(spark, REQUESTED_USERS, output, database, schema)
    run_no = (responses.position or 0) + 1
    pending = (
        requests.join(_get_request_progress(responses), "url", "left")
        .where("fetched_in_run IS NULL")
        .drop("fetched_in_run")
    )
    new_responses = fetch(
        pending.withColumnRenamed("calls", "earlier_calls").fillna(0, "earlier_calls"),
        send,
    )
    responses.append(
        new_responses.withColumns(
            {"run_no": F.lit(run_no), "fetched_at": timestamp_literal(utc_now())}
        ),
        run_no,
    )
    _load_pending_responses(responses, users, output)

    output_fields = [name for name in PROFILE_FIELDS if name != "password"]
    outcome = (
        F.when(F.isnull("fetched_in_run"), "unreachable")
        .when(F.col("loaded"), "loaded")
        .otherwise("rejected")
    )
    loaded_users = users.read().withColumn("loaded", F.lit(True))
    request_status = _get_request_progress(responses).join(loaded_users, "url", "left")
    return request_status.select(
        "url", "calls", "fetched_in_run", outcome.alias("outcome"), *output_fields
    )


def poll_into_users(
    spark: SparkSession,
    addresses: str,
    output: str,
    database: Database | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Fetch the pending URLs listed in a text file and load their profiles into the users table."""
    return poll_and_load(
        read_urls(spark, addresses), make_get_sender(), output, database, schema
    )


def _get_request_progress(responses: Table) -> DataFrame:
    fetched_in_run = F.expr(
        f"min(run_no) FILTER (WHERE http_status = {HTTP_OK}) AS fetched_in_run"
    )
    return (
        responses.read()
        .groupBy("url")
        .agg(F.sum("calls").cast("int").alias("calls"), fetched_in_run)
    )


def _load_pending_responses(
    responses: Table, users: DatabaseTable | CatalogTable, output: str
) -> None:
    spark = responses.spark
    rejects = Table(spark, output, REJECTED_REQUESTS)
    pending = users.lacking(
        rejects.lacking(responses.read().where(F.col("http_status") == HTTP_OK))
    )
    profiles = checkpoint_to_storage(extract_first_profiles(pending, "url"))
    accepted = profiles.where("reject_reason IS NULL").select("url", *PROFILE_FIELDS)
    with staging_folder(spark, output, users.spec.name) as staging_path:
        write_staged(accepted, staging_path, header=False)
        users.append(read_staged(spark, staging_path, accepted.schema, header=False))
    rejects.append(profiles.where("reject_reason IS NOT NULL"))
