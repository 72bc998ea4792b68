"""Deduplication of polled responses into one current profile per username."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.times import month_start
from wardflow.incremental.batches import iter_new_batches
from wardflow.ingest.profiles import extract_first_profiles
from wardflow.scope import Scope
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import resolve_output_folder
from wardflow.sources.spec import TableSpec
from wardflow.sources.table import Table

_DETAIL_COLUMNS = ("firstname", "lastname", "country", "email")

# Any user can reappear in any batch, so updating in place would rewrite the whole table every time.
CURRENT_PROFILES = TableSpec(
    "current_profiles",
    "username string, firstname string, lastname string, country string, email string, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz, responses bigint, last_response_id bigint",
    key=("username",),
    fold=(
        f"max(struct(last_seen, last_response_id, {', '.join(_DETAIL_COLUMNS)}))",
        "struct(min(first_seen) AS first_seen, sum(responses) AS responses)",
    ),
)


def sightings(responses: DataFrame) -> DataFrame:
    """Return each response with its profile, excluding the password. Rejected responses get a null profile."""
    profile_expr = f"if(reject_reason IS NULL, struct(username, {', '.join(_DETAIL_COLUMNS)}), NULL) AS profile"
    return extract_first_profiles(responses).selectExpr(
        "response_id", "fetched_at", profile_expr
    )


def upsert_profiles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    arrived_from: date | None = None,
) -> DataFrame:
    """Maintain one current profile per username by upserting the polled responses in monthly batches.

    If ``arrived_from`` is set, earlier days are not scanned for new responses.
    """
    profiles = Table(spark, resolve_output_folder(spark, output), CURRENT_PROFILES)
    responses = Scope(arrived_from).select(
        read_source(spark, source, "profile_payloads"), "fetched_at"
    )
    for batch, position in iter_new_batches(
        profiles, responses, "fetched_at", month_start("fetched_at"), sightings
    ):
        updates = batch.where("profile IS NOT NULL").selectExpr(
            "profile.*",
            "fetched_at AS first_seen",
            "fetched_at AS last_seen",
            "1L AS responses",
            "response_id AS last_response_id",
        )
        profiles.append(CURRENT_PROFILES.folded(updates), position)
    return profiles.read().drop("last_response_id")
