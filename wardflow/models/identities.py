"""Identity resolution for polled profiles."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.ingest.profiles import extract_first_profiles
from wardflow.operators.components import connected_components
from wardflow.operators.skew import lookup_join, salted_join
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import checkpoint_to_storage

# The profile service returns this value for people with no email address.
PLACEHOLDER_EMAIL = "none@example.invalid"


def _normalise_identifier(col_name: str) -> Column:
    return F.nullif(
        F.translate(F.trim(col_name), ascii_uppercase, ascii_lowercase), F.lit("")
    )


def extract_identifiers(responses: DataFrame) -> DataFrame:
    """Extract the username and email from each response's first profile, as up to two rows per response."""
    identifiers = extract_first_profiles(responses).select(
        "response_id",
        _normalise_identifier("username").alias("username"),
        F.nullif(_normalise_identifier("email"), F.lit(PLACEHOLDER_EMAIL)).alias(
            "email"
        ),
    )
    unpivoted = identifiers.selectExpr(
        "response_id", "stack(2, false, username, true, email) AS (is_email, value)"
    )
    return unpivoted.where("value IS NOT NULL")


def cluster_identities(responses: DataFrame) -> DataFrame:
    """Cluster responses that are transitively linked by shared identifiers.

    Each response gets a ``cluster_id`` (the lowest response ID in its cluster) and a ``cluster_size``.
    To avoid pairwise matching, each response is linked to the first response that used each of its identifiers.
    Connected components are then computed over those first responses only.
    """
    identifiers = checkpoint_to_storage(extract_identifiers(responses))
    first_occurrences = identifiers.groupBy("value", "is_email").agg(
        F.min("response_id").alias("first_use")
    )
    edges = checkpoint_to_storage(
        salted_join(identifiers, first_occurrences, ["value", "is_email"])
        .groupBy("response_id")
        .agg(F.min("first_use").alias("node"), F.max("first_use").alias("other_node"))
    )
    components = connected_components(edges.select("node", "other_node"))
    labelled = lookup_join(edges, components, ["node"], "left")
    members = checkpoint_to_storage(
        labelled.selectExpr("response_id", "coalesce(component, node) AS component")
    )
    clusters = members.groupBy("component").agg(
        F.min("response_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return salted_join(members, clusters, ["component"]).drop("component")


def profile_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve polled profiles to identities by matching on shared usernames and email addresses."""
    return cluster_identities(read_source(spark, source, "profile_payloads"))
