"""Batching of unprocessed rows for incremental table loads."""

from collections.abc import Callable, Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame

from wardflow.sources.deliveries import DeliveryLog
from wardflow.sources.table import Table


def iter_new_batches(
    table: Table,
    feed: DataFrame,
    arrival_column: str,
    batch_key: Column,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the rows not yet applied to the table, batched by ``batch_key``, with each batch's commit position.

    Batches that an earlier run landed but did not commit come first. See ``DeliveryLog`` for how
    ``transform`` is applied.
    """
    delivery_log = DeliveryLog(
        table.spark, table.path.rpartition("/")[0], table.spec.name, arrival_column
    )
    reader = table.spark.read.schema(transform(feed).schema)
    new_paths = delivery_log.take(feed, transform, lambda _: batch_key.cast("string"))
    for position, path in enumerate(chain(delivery_log.paths(), new_paths)):
        if not table.has_applied(position):
            yield reader.parquet(path), position
