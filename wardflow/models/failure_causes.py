"""Group free-text task errors into recurring causes using log template mining.

Two errors have the same cause if they differ only in their variable parts. Stack frames, quoted values, paths
and words with digits are detected by regex. Other variables, such as unquoted usernames, are inferred from
frequency: across distinct messages of equal length, template words recur at the same position and variables do not.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.audit.tries import RETRIES_EXHAUSTED
from wardflow.operators.skew import salted_join
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import checkpoint_to_storage

WILDCARD = "<*>"
NO_MESSAGE = "(no message)"

_STACK_FRAME = r'(?m)^[ \t]++(?:at |File ").*+$'
_VARIABLE_TOKEN = (
    r"""\B"[^"\n]*+"|\B'[^'\n]*+'|(?<![^\s,;])(?=[^\s,;\d/\\]*+[\d/\\])[^\s,;]++"""
)

# A word is treated as a variable if its message's median word frequency is at least this many times its own.
_RARE_WORD_THRESHOLD = 3


def normalise_error_message(error_text: Column) -> Column:
    """Strip stack frames from the full error text and replace regex-matched variables with wildcards."""
    masked = F.regexp_replace(
        F.regexp_replace(error_text, _STACK_FRAME, ""), _VARIABLE_TOKEN, WILDCARD
    )
    return F.coalesce(
        F.nullif(F.trim(F.regexp_replace(masked, r"\s+", " ")), F.lit("")),
        F.lit(NO_MESSAGE),
    )


def learn_patterns(normalised_messages: DataFrame) -> DataFrame:
    """Derive a ``pattern`` for each distinct normalised message (``shape``) by replacing rare words with wildcards."""
    key_cols = ["word", "position", "length"]
    tokenized = normalised_messages.selectExpr("shape_id", "split(shape, ' ') AS words")
    words = tokenized.selectExpr(
        "shape_id", "size(words) AS length", "posexplode(words) AS (position, word)"
    )
    word_counts = words.groupBy(*key_cols).agg(F.count("*").alias("uses"))
    messages = (
        salted_join(words, word_counts, key_cols)
        .groupBy("shape_id")
        .agg(
            F.expr("array_sort(collect_list(struct(position, word, uses))) AS words"),
            F.median("uses").alias("typical"),
        )
    )
    masked = f"transform(words, entry -> if(entry.uses * {_RARE_WORD_THRESHOLD} <= typical, '{WILDCARD}', entry.word))"
    return messages.selectExpr("shape_id", f"array_join({masked}, ' ') AS pattern")


def group_failures_by_cause(task_runs: DataFrame) -> DataFrame:
    """Count tries, final failures and jobs per error ``pattern``, with its first and last execution dates.

    ``example_try_id`` identifies a try whose full error text illustrates the cause.
    """
    errors = task_runs.where("error_text IS NOT NULL")
    job_stats = errors.groupBy(
        normalise_error_message(F.col("error_text")).alias("shape"), "dag_id"
    ).agg(
        F.count("*").alias("tries"),
        F.expr(f"count_if({RETRIES_EXHAUSTED}) AS final_failures"),
        F.min("execution_date").alias("first_seen"),
        F.max("execution_date").alias("last_seen"),
        F.min("try_id").alias("try_id"),
    )
    job_stats = checkpoint_to_storage(job_stats.withColumn("shape_id", F.md5("shape")))
    patterns = learn_patterns(job_stats.select("shape_id", "shape").distinct())
    return (
        salted_join(job_stats.drop("shape"), patterns, ["shape_id"])
        .groupBy("pattern")
        .agg(
            F.sum("tries").alias("tries"),
            F.sum("final_failures").alias("final_failures"),
            F.count_distinct("dag_id").alias("jobs"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("try_id").alias("example_try_id"),
        )
    )


def failure_cause_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group task errors by recurring cause, reducing thousands of alerts to a few distinct problems."""
    return group_failures_by_cause(read_source(spark, source, "task_runs"))
