"""Lossless, splittable CSV staging files.

Spark's CSV reader parses a quoted null marker as null and normalizes line endings inside quotes, and files
with multiline fields cannot be split across tasks. The characters that cause these problems are therefore
percent-encoded, which keeps every record on exactly one line.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardflow.functions.delimited import NULL_MARKER
from wardflow.sources.files import working_folder

# Characters to escape in string columns, as SQL literals, with their percent-encodings. The percent sign must
# be encoded first and decoded last.
_ESCAPE_SEQUENCES = (
    ("%", "%25"),
    (r"\\", "%5C"),
    (r"\n", "%0A"),
    (r"\r", "%0D"),
    (r"\u0000", "%00"),
    (r"\uFEFF", "%EF%BB%BF"),
)

_CSV_OPTIONS = {
    "escape": '"',
    "nullValue": NULL_MARKER,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation whose ``rows`` metric holds the row count after a file write."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def staging_folder(
    spark: SparkSession, output: str, name: str
) -> AbstractContextManager[str]:
    """Return a context manager for a staging folder under ``output``, unique to this job, run and attempt."""
    return working_folder(spark, f"{output}/staging", name)


def write_staged(df: DataFrame, folder: str, header: bool = True) -> int:
    """Write ``df`` to a new folder of CSV files and return the row count."""
    encoded_df, observation = observe_row_count(
        _map_string_columns(df, _percent_encode)
    )
    encoded_df.write.options(**_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT).csv(
        folder, header=header
    )
    return observation.get["rows"]


def read_staged(
    spark: SparkSession, folder: str, schema: StructType, header: bool = True
) -> DataFrame:
    """Read staging files, applying ``schema`` by column position. A malformed record fails the load.

    The error reports column names but no values. Spark's FAILFAST mode would expose the record, secrets included.
    """
    read_schema = StructType([*schema, StructField("_malformed", StringType())])
    reader = spark.read.schema(read_schema).options(
        **_CSV_OPTIONS, columnNameOfCorruptRecord="_malformed"
    )
    null_columns = F.concat_ws(
        ", ",
        *(F.expr(f"if(`{name}` IS NULL, '{name}', NULL)") for name in schema.names),
    )
    message = F.format_string(
        "Malformed record in %s; columns without a value: [%s]",
        F.lit(folder),
        null_columns,
    )
    assertion = F.assert_true(F.isnull("_malformed"), message)
    encoded_df = (
        reader.csv(folder, header=header).where(F.isnull(assertion)).drop("_malformed")
    )
    return _map_string_columns(encoded_df, _percent_decode)


def _map_string_columns(df: DataFrame, transform: Callable[[str], str]) -> DataFrame:
    """Apply ``transform``, which wraps a SQL expression, to every string column."""
    exprs = (
        f"{transform(name)} AS {name}" if data_type == "string" else name
        for name, data_type in df.dtypes
    )
    return df.selectExpr(*exprs)


def _percent_encode(text: str) -> str:
    for character, escape_sequence in _ESCAPE_SEQUENCES:
        text = f"replace({text}, '{character}', '{escape_sequence}')"
    return text


def _percent_decode(text: str) -> str:
    decoded = text
    for character, escape_sequence in reversed(_ESCAPE_SEQUENCES):
        decoded = f"replace({decoded}, '{escape_sequence}', '{character}')"
    return f"if(contains({text}, '%'), {decoded}, {text})"
