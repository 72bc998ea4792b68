"""Exactly-once loading of external CSV or text files from a landing folder into typed tables.

A run first records which files it claims. Rows, rejects and per-file audit records are then committed under
the run number, so an interrupted run resumes with the same files and writes no duplicates.
Files must appear in the folder atomically, and are identified by path.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.ingest.profiles import PROFILE_COLUMNS, PROFILE_FIELDS
from wardflow.ingest.staged_files import (
    BILLING_COLUMNS,
    HISTORY_COLUMNS,
    parse_billing,
    parse_counts,
    parse_text,
)
from wardflow.operators.skew import lookup_join
from wardflow.session import run_concurrently
from wardflow.sources.files import working_folder
from wardflow.sources.scratch import (
    checkpoint_to_storage,
    resolve_output_folder,
    get_shared_folder,
)
from wardflow.sources.spec import LOAD_TIME, TableSpec
from wardflow.sources.table import Table, read_table

_LISTING_TASKS_PER_CORE = 2
# Opening a file takes about as long as parsing this many bytes.
_OPEN_COST_BYTES = 64 * 1024


@dataclass(frozen=True)
class FileLayout:
    """An input file layout. ``parse`` takes lines and a separator, and adds the ``columns`` and ``reject_reason``."""

    name: str
    columns: str
    parse: Callable[[DataFrame, str], DataFrame]
    measure: str = "0"
    has_header: bool = False
    all_or_nothing: bool = False

    @property
    def destination(self) -> TableSpec:
        return TableSpec(
            f"landed_{self.name}",
            f"file string, {self.columns}, {LOAD_TIME} timestamp_ntz",
        )

    @property
    def quarantine(self) -> TableSpec:
        return TableSpec(
            f"landed_{self.name}_quarantine",
            "file string, line_text string, reject_reason string",
        )

    @property
    def claims(self) -> TableSpec:
        return TableSpec(f"landed_{self.name}_claims", "file string, run_no int")

    @property
    def account(self) -> TableSpec:
        stats_ddl = "line_count bigint, bad_lines bigint, loaded_rows bigint, measure_total decimal(38,2)"
        return TableSpec(
            f"landed_{self.name}_files", f"file string, {stats_ddl}, run_no int"
        )


LAYOUTS = {
    layout.name: layout
    for layout in (
        FileLayout(
            "billing",
            BILLING_COLUMNS,
            lambda lines, _: parse_billing(lines),
            "total_bill",
            has_header=True,
        ),
        FileLayout(
            "history",
            HISTORY_COLUMNS,
            lambda lines, _: parse_counts(lines),
            "visit_count",
            all_or_nothing=True,
        ),
        FileLayout(
            "profiles",
            PROFILE_COLUMNS,
            lambda lines, separator: parse_text(lines, [*PROFILE_FIELDS], separator),
        ),
    )
}


def load_folder(
    spark: SparkSession,
    folder: str,
    layout: str,
    output: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Load new billing, history or profiles files from a folder and return audit records for all files so far.

    Invalid lines are quarantined, and a single one rejects an entire history file. ``separator`` applies to
    profiles files, which are delimited text; the other two layouts are CSV.
    """
    file_layout = LAYOUTS[layout]
    output = resolve_output_folder(spark, output)
    session = _create_small_files_session(spark)
    claims = Table(session, output, file_layout.claims)
    audit_table = Table(session, output, file_layout.account)
    run_no = (audit_table.position or 0) + 1
    listing = session.read.load(folder, "binaryFile", recursiveFileLookup=True)
    listed_files = listing.selectExpr("_metadata.file_path AS file")
    claims.append(
        listed_files.join(claims.read(), "file", "left_anti").withColumn(
            "run_no", F.lit(run_no)
        ),
        run_no,
    )
    claimed_files = claims.read().where(F.col("run_no") == run_no)

    parsed = file_layout.parse(_read_claimed_files(folder, claimed_files), separator)
    parsed = parsed.withColumn(
        "line_text", F.when(F.isnotnull("reject_reason"), F.col("line_text"))
    )
    # Parquet stores each file path once, whereas a checkpoint would repeat it for every line.
    with working_folder(spark, get_shared_folder(spark), "lines") as scratch_path:
        parsed.write.parquet(scratch_path)
        file_stats = _write_parsed_lines(
            session.read.schema(parsed.schema).parquet(scratch_path),
            file_layout,
            output,
            run_no,
        )
        audit_table.append(
            claimed_files.join(file_stats, "file", "left").fillna(0), run_no
        )
    return read_table(spark, output, file_layout.account.name)


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's settings, tuned to pack small files and their folders into fewer tasks.

    By default Spark lists each subfolder in a separate task, and reads at most 32 files per task.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A reused session can list application-level settings, which Spark does not allow to be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_tasks
    )
    session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
    return session


def _write_parsed_lines(
    parsed: DataFrame, file_layout: FileLayout, output: str, run_no: int
) -> DataFrame:
    """Append the lines to the destination and quarantine tables, and return per-file read and load statistics."""
    spark = parsed.sparkSession
    if file_layout.has_header:
        headers = checkpoint_to_storage(
            parsed.groupBy("file").agg(F.min("place").alias("place")).select("place")
        )
        parsed = lookup_join(parsed, headers, ["place"], "left_anti")
    accepted, rejected = parsed.where("reject_reason IS NULL"), parsed.where(
        "reject_reason IS NOT NULL"
    )
    if file_layout.all_or_nothing:
        accepted = lookup_join(
            accepted,
            checkpoint_to_storage(rejected.select("file").distinct()),
            ["file"],
            "left_anti",
        )
    destination = Table(spark, output, file_layout.destination)
    quarantine = Table(spark, output, file_layout.quarantine)
    run_concurrently(
        spark,
        lambda: destination.append(accepted, run_no),
        lambda: quarantine.append(rejected, run_no),
    )

    read_stats = parsed.groupBy("file").agg(
        F.count("*").alias("line_count"), F.count("reject_reason").alias("bad_lines")
    )
    measure_total = F.sum(F.expr(file_layout.measure).cast("decimal(28,2)")).alias(
        "measure_total"
    )
    load_stats = (
        destination.last_append()
        .groupBy("file")
        .agg(F.count("*").alias("loaded_rows"), measure_total)
    )
    return read_stats.join(load_stats, "file", "full")


def _read_claimed_files(folder: str, claimed_files: DataFrame) -> DataFrame:
    """Read the lines of the claimed files without opening any other file.

    Lines in a file's first block get a monotonically increasing ``place`` that is unique across files.
    The list collected to the driver is no longer than the folder listing, which Spark already holds.
    """
    lines = claimed_files.sparkSession.read.text(folder, recursiveFileLookup=True)
    path_hashes = ", ".join(
        [
            "NULL",
            *(
                f"{path_hash}L"
                for (path_hash,) in claimed_files.select(F.xxhash64("file")).collect()
            ),
        ]
    )
    return lines.where(f"xxhash64(_metadata.file_path) IN ({path_hashes})").selectExpr(
        "_metadata.file_path AS file",
        "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place",
        "value AS line_text",
    )
