"""Exactly-once incremental ingestion from a growing table, regardless of arrival timestamp order.

A high-water mark misses rows that tie with it, are backdated, or follow a row with a far-future timestamp.
Instead, ingested rows are stored as numbered batches (deliveries). Later runs compare source and ingested row
counts per arrival date, which scans only one column, and diff the rows only for dates whose counts differ.
The source may append rows and purge entire old days, but existing rows must be immutable.
"""

from collections.abc import Callable, Collection, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources import files


class DeliveryLog:
    """Log of the rows ingested for table ``name``, stored under ``output`` and tracked by ``arrival_col``."""

    def __init__(self, spark: SparkSession, output: str, name: str, arrival_col: str):
        self.spark = spark
        self.folder = f"{output}/landing/{name}"
        self.arrival = arrival_col

    def paths(self) -> list[str]:
        """Return the delivery directories in order. A delivery's number is its index in this list."""
        return [
            f"{self.folder}/{name}"
            for name in files.list_names(self.spark, self.folder)
        ]

    def take(
        self,
        source_df: DataFrame,
        project: Callable[[DataFrame], DataFrame],
        batch_key: Callable[[DataFrame], Column],
    ) -> Iterator[str]:
        """Ingest new source rows, one complete delivery at a time, and yield each delivery's path.

        ``project`` selects the columns the job needs, including the arrival column, and must not drop rows.
        ``batch_key`` returns the string column used to partition new rows into deliveries and order them.
        """
        new_rows = self._unseen(source_df.where(F.isnotnull(self.arrival)), project)
        with files.working_folder(
            self.spark, self.folder.rpartition("/")[0], "waiting"
        ) as staging_dir:
            new_rows.withColumn("delivery", batch_key(new_rows)).write.partitionBy(
                "delivery"
            ).parquet(staging_dir)
            for delivery_id, name in enumerate(
                files.list_names(self.spark, staging_dir), start=len(self.paths())
            ):
                files.move(
                    self.spark,
                    f"{staging_dir}/{name}",
                    path := f"{self.folder}/{delivery_id:08}",
                )
                yield path

    def _unseen(
        self, source_df: DataFrame, project: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not (paths := self.paths()):
            return project(source_df)
        source_counts = self._rows_by_day(source_df)
        ingested_df = self.spark.read.schema(project(source_df).schema).parquet(*paths)
        ingested_counts = self._rows_by_day(ingested_df.where(self._on(source_counts)))
        is_changed_day = self._on(
            [
                day
                for day, count in source_counts.items()
                if count != ingested_counts.get(day)
            ]
        )
        return project(source_df.where(is_changed_day)).exceptAll(
            ingested_df.where(is_changed_day)
        )

    def _rows_by_day(self, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(F.unix_date(F.to_date(self.arrival))).count().collect())

    def _on(self, days: Collection[int]) -> str:
        """Build a predicate for arrivals on ``days``. The lower bound can be pushed down, unlike the IN list."""
        if not days:
            return "false"
        earliest = f"date_from_unix_date({min(days)})::timestamp_ntz"
        return f"{self.arrival} >= {earliest} AND unix_date(to_date({self.arrival})) IN ({', '.join(map(str, days))})"
