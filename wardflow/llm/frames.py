"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardflow.llm.ragged import iter_bounded_slices
from wardflow.sources.scratch import checkpoint_to_storage

SLICE_BYTES = 1 << 20

_CHECKPOINT_SETTINGS = {
    # Clean up shuffle files as soon as the checkpoint completes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # AQE prefers a shuffled hash join to a sort-merge join if every partition on one side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _release_native_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the operating system, if supported.

    Planning hundreds of jobs triggers heavy JIT compilation, and the C allocator retains about 200 MB that
    the compiler has already freed. This exceeds the memory headroom of a small container.
    """
    jvm = spark._jvm
    gateway = spark.sparkContext._gateway
    with suppress(Py4JError):
        invoke_args = gateway.new_array(jvm.java.lang.Object, 4)
        invoke_args[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        invoke_args[1] = "systemTrimNativeHeap"
        # The MBeanServer implementation class is not exported, so call the method through its interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, minimizing scratch space and sorting."""
    _release_native_memory(df.sparkSession)
    with _temporary_conf(df.sparkSession, _CHECKPOINT_SETTINGS):
        # The cleanup setting is captured when a DataFrame is created, so create a new one here.
        return checkpoint_to_storage(df.select("*"))


def document_key() -> Column:
    """Return a non-null join key that distinguishes rows unless they share both ``doc_id`` and ``text``."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def group_for_cogroup(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with fresh expression IDs, required when both sides of a cogroup share the same lineage."""
    return df.toDF(*df.columns).groupBy(*keys)


def count_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield size-bounded slices of whole texts, so task memory usage is independent of Spark's batch size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[row_slice] for row_slice in iter_bounded_slices(sizes, max_bytes))


def with_text_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], dict],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to slices of ``text``.

    Existing columns with the same names are replaced. Only ``text`` is sent to Python, and no shuffle is required.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = pa.schema(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def derive(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(chunk), arrow_schema)
            for chunk in iter_text_slices(texts, max_bytes)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    output_names = {name.lower() for name in schema.names}
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in output_names
    ]
    # The generator blocks predicate pushdown, so a downstream filter cannot make Spark evaluate the UDF twice.
    return df.select(
        *passthrough_cols, F.inline(F.array(derive(F.col("text").cast("string"))))
    )
