"""Fetching the profile service's JSON responses and flattening them into the users table.

Payloads contain passwords. Errors raised here never include a payload, and rejected responses are recorded
by ID only.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.json_documents import with_parsed_json
from wardflow.functions.times import timestamp_literal
from wardflow.session import run_concurrently
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.database import Database, DatabaseTable
from wardflow.sources.files import unique_path
from wardflow.sources.http import HTTP_OK, Sender, fetch, make_get_sender
from wardflow.sources.scratch import cached, resolve_output_folder
from wardflow.sources.spec import LOAD_TIME, TableSpec, utc_now
from wardflow.sources.staging import read_staged, staging_folder, write_staged
from wardflow.sources.table import Table

# Maps each column of the users table to its JSON path within an element of a response's results array.
PROFILE_FIELDS = {
    "firstname": "name.first",
    "lastname": "name.last",
    "country": "location.country",
    "username": "login.username",
    "password": "login.password",
    "email": "email",
}
_PAYLOAD_SCHEMA = """results array<struct<
    name: struct<first: string, last: string>,
    location: struct<country: string>,
    login: struct<username: string, password: string>,
    email: string>>"""

PROFILE_COLUMNS = ", ".join(f"{name} string NOT NULL" for name in PROFILE_FIELDS)

USERS = TableSpec(
    "users",
    f"response_id bigint, {PROFILE_COLUMNS}, {LOAD_TIME} timestamp_ntz",
    key=("response_id",),
)
REJECTED_RESPONSES = TableSpec(
    "rejected_responses",
    "response_id bigint, fetched_at timestamp_ntz, http_status int, reject_reason string",
    key=("response_id",),
)


def _parse_payloads(responses: DataFrame) -> DataFrame:
    return with_parsed_json(
        responses,
        F.when(F.col("http_status") == HTTP_OK, F.col("payload")),
        _PAYLOAD_SCHEMA,
    )


def _extract_profile_fields(profile_expr: str) -> dict[str, Column]:
    return {
        name: F.expr(f"{profile_expr}.{path}") for name, path in PROFILE_FIELDS.items()
    }


def _is_complete() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in PROFILE_FIELDS))


def extract_first_profiles(
    responses: DataFrame, id_column: str = "response_id"
) -> DataFrame:
    """Extract the six profile fields from each response's first result, with a ``reject_reason`` if any is missing."""
    reject_reason = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "failed_call")
        .when(~F.col("well_formed"), "malformed")
        .when(F.expr("coalesce(array_size(document.results), 0) = 0"), "no_results")
        .when(~_is_complete(), "missing_field")
    )
    profiles = _parse_payloads(responses).withColumns(
        _extract_profile_fields("get(document.results, 0)")
    )
    return profiles.select(
        id_column,
        "fetched_at",
        "http_status",
        *PROFILE_FIELDS,
        reject_reason.alias("reject_reason"),
    )


def extract_all_profiles(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per result, adding a ``complete`` flag and dropping the password."""
    results = _parse_payloads(responses).selectExpr(
        "response_id", "posexplode(document.results) AS (position, profile)"
    )
    return (
        results.withColumns(_extract_profile_fields("profile"))
        .withColumn("complete", _is_complete())
        .drop("profile", "password")
    )


def land_responses(
    requests: DataFrame, send: Sender, landing: str | None = None
) -> DataFrame:
    """Send the requests, retrying failures once, and write the responses to a new landing subfolder.

    The files have the columns of ``profile_payloads``, so the profile stream can use the folder as its source.
    Returns each ``url`` with its ``calls``, ``http_status`` and ``payload``.
    """
    spark = requests.sparkSession
    folder = unique_path(resolve_output_folder(spark, landing), "poll")
    responses = fetch(requests, send).withColumns(
        {
            "response_id": F.xxhash64("url", F.lit(folder)),
            "fetched_at": timestamp_literal(utc_now()),
        }
    )
    responses.write.parquet(folder)
    return (
        spark.read.schema(responses.schema)
        .parquet(folder)
        .drop("response_id", "fetched_at")
    )


def read_urls(spark: SparkSession, addresses: str) -> DataFrame:
    return spark.read.text(addresses).toDF("url").where("url != ''").distinct()


def poll_profiles(spark: SparkSession, addresses: str, landing: str) -> DataFrame:
    """Fetch every URL listed in a text file or folder (one per line) over HTTP and land the responses."""
    return land_responses(read_urls(spark, addresses), make_get_sender(), landing)


def flatten_profiles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load the first profile of each new response into the users table, and quarantine invalid responses.

    The users table is stored in ``database`` if given.
    """
    output = resolve_output_folder(spark, output)
    users = (
        DatabaseTable(spark, database, USERS).create_if_absent()
        if database
        else Table(spark, output, USERS)
    )
    rejects = Table(spark, output, REJECTED_RESPONSES)
    responses = rejects.lacking(
        users.lacking(read_source(spark, source, "profile_payloads"))
    )
    with cached(extract_first_profiles(responses)) as profiles, staging_folder(
        spark, output, USERS.name
    ) as staging_path:
        accepted = profiles.where("reject_reason IS NULL").select(
            "response_id", *PROFILE_FIELDS
        )
        write_staged(accepted, staging_path, header=False)
        run_concurrently(
            spark,
            lambda: users.append(
                read_staged(spark, staging_path, accepted.schema, header=False)
            ),
            lambda: rejects.append(profiles.where("reject_reason IS NOT NULL")),
        )
    return users.read().drop(LOAD_TIME)


def explode_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten every profile in every response, not only the first, without exposing passwords."""
    return extract_all_profiles(read_source(spark, source, "profile_payloads"))
