"""Schema evolution for the visit-count table, backward compatible with jobs that write the old schema."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardflow.metrics.visits import named_visit_counts, visit_counts
from wardflow.operators.records import drop_incomplete_rows
from wardflow.scope import Scope
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import resolve_output_folder
from wardflow.sources.spec import LOAD_TIME, TableSpec
from wardflow.sources.table import Table

NAME_COLUMN = "facility_name string"
VISITS_WITHOUT_NAME = TableSpec(
    "shared_visit_counts",
    f"facility_id bigint NOT NULL, day date NOT NULL, visit_count bigint NOT NULL, {LOAD_TIME} timestamp_ntz",
    period="day",
)
VISITS_WITH_NAME = replace(
    VISITS_WITHOUT_NAME, columns=f"{VISITS_WITHOUT_NAME.columns}, {NAME_COLUMN}"
)


def migrate_destination(
    spark: SparkSession, source: Source, scope: Scope, output: str | None = None
) -> DataFrame:
    """Add ``facility_name`` to the visit-count table and load all days, populating it only within ``scope``.

    Days before the scope are written before the column is added and are not backfilled. Days after it are
    written by a load that still uses the old schema. Each of the three loads is applied only once.
    """
    (start, end), output = scope.bounds(), resolve_output_folder(spark, output)
    visits = drop_incomplete_rows(read_source(spark, source, "visits"), "entered_at")
    table = Table(spark, output, VISITS_WITHOUT_NAME)
    table.append(visit_counts(visits, Scope(None, start, scope.facilities)), position=1)
    table.add_columns(NAME_COLUMN)

    counts_with_name = named_visit_counts(
        visits, read_source(spark, source, "facilities"), scope
    )
    Table(spark, output, VISITS_WITH_NAME).append(counts_with_name, position=2)
    Table(spark, output, VISITS_WITHOUT_NAME).append(
        visit_counts(visits, Scope(end, None, scope.facilities)), position=3
    )
    return (
        Table(spark, output, VISITS_WITH_NAME)
        .read()
        .select("facility_id", "day", "facility_name", "visit_count")
    )
