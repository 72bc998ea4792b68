"""Export metrics as standard CSV (RFC 4180, with LF line endings) for downstream consumers.

Spark's CSV writer rewrites line breaks inside quoted fields, so records are formatted here and written as text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.audit.reconcile import CountMismatchError
from wardflow.plans.metric_jobs import METRICS, MONTHLY_AVG_VISITS
from wardflow.scope import FULL_SCOPE, Scope
from wardflow.sources import files
from wardflow.sources.catalog import Source
from wardflow.sources.scratch import resolve_output_folder
from wardflow.sources.spec import PERIOD_ROW_COUNT
from wardflow.sources.staging import observe_row_count

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


def _format_csv_field(name: str) -> Column:
    """Format null as an empty field. Quote only empty strings and values with commas, quotes or line breaks."""
    text = F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'\A\z|[,"\r\n]'), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )


def export_csv(df: DataFrame, folder: str, header: bool = False) -> int:
    """Overwrite ``folder`` with ``df`` as CSV files and return the row count.

    The files are staged and read back to validate the row count before they replace any previous export.
    That export is archived in the sibling ``_superseded`` folder, for a retention policy to remove.
    """
    spark, (parent, _, name) = df.sparkSession, folder.rpartition("/")
    record = F.concat_ws(",", *map(_format_csv_field, df.columns))
    if header:
        is_first_row = F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS == 0
        record = F.concat_ws("\n", F.when(is_first_row, ",".join(df.columns)), record)
    records, observation = observe_row_count(df.select(record))
    staging_path = files.unique_path(f"{parent}/_drafts", name)
    records.write.option("maxRecordsPerFile", 0).text(staging_path)

    reader = spark.read.schema("first_field string").options(
        multiLine=True, escape='"', lineSep="\n", header=header
    )
    if (actual_count := reader.csv(staging_path).count()) != (
        expected_count := observation.get["rows"]
    ):
        raise CountMismatchError(name, expected_count, actual_count)
    if name in files.list_names(spark, parent):
        files.move(spark, folder, files.unique_path(f"{parent}/_superseded", name))
    files.move(spark, staging_path, folder)
    return actual_count


def export_metric_csv(
    spark: SparkSession,
    source: Source,
    metric: str = "daily_lab_tests",
    scope: Scope = FULL_SCOPE,
    output: str | None = None,
    header: bool = False,
) -> DataFrame:
    """Export a metric as CSV files in ``<output>/<metric>.csv`` and return each distinct line with its count."""
    job = METRICS[metric]
    folder = f"{resolve_output_folder(spark, output)}/{metric}.csv"
    df = job.rows(
        spark, source, scope.whole_months() if job is MONTHLY_AVG_VISITS else scope
    )
    columns = [
        name
        for name in job.destination.schema.names
        if name in df.columns and name != PERIOD_ROW_COUNT
    ]
    export_csv(df.select(columns), folder, header)
    by_line = spark.read.text(folder, lineSep="\n").groupBy(
        F.col("value").alias("line_text")
    )
    return by_line.agg(F.count("*").alias("copies"))
