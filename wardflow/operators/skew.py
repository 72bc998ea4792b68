"""Hot key detection and skew-resistant joins.

Rows are counted per hash bucket instead of per key. This takes one narrow scan with a small, fixed-size
result and has no false negatives, because a bucket's count is at least that of any key in it. A low-volume
key that shares a bucket with a hot key is also treated as hot, which does not affect results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.session import SHUFFLE_PARTITIONS

# A key is hot when it alone exceeds the average shuffle partition and has at least this many rows.
MIN_HOT_ROWS_SETTING = "spark.wardflow.minHotRows"
_MIN_HOT_ROWS = 2_000

MAX_BROADCAST_ROWS_SETTING = "spark.wardflow.maxBroadcastRows"
_MAX_BROADCAST_ROWS = 1_000_000

_FEWEST_PARTS, _MOST_PARTS = 20, 8_192
_BUCKETS_PER_PART = 8
# Several splits can hash to the same task, so keep each well below the average partition size.
_PIECES_PER_PART = 3


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


@dataclass(frozen=True)
class Skew:
    """Skew statistics for ``keys``: the hot hash buckets and the number of splits (``pieces``) for their rows."""

    keys: tuple[str, ...]
    buckets: int
    hot_buckets: tuple[int, ...]
    pieces: int
    total_rows: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Skew":
        """Detect hot keys based on the session's shuffle partition count."""
        conf = df.sparkSession.conf
        num_partitions = min(
            max(int(conf.get(SHUFFLE_PARTITIONS)), _FEWEST_PARTS), _MOST_PARTS
        )
        return cls.above_share(
            df,
            keys,
            num_partitions,
            int(conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS))),
        )

    @classmethod
    def above_share(
        cls, df: DataFrame, keys: Sequence[str], num_partitions: int, min_rows: int = 0
    ) -> "Skew":
        """Detect keys with more than ``1 / num_partitions`` of all rows, and at least ``min_rows`` rows."""
        num_buckets = num_partitions * _BUCKETS_PER_PART
        sizes = dict(df.groupBy(_hash_bucket(keys, num_buckets)).count().collect())
        total_rows = sum(sizes.values())
        hot_sizes = {
            bucket: size
            for bucket, size in sizes.items()
            if size * num_partitions > total_rows and size >= min_rows
        }
        num_splits = 1 + _PIECES_PER_PART * num_partitions * sum(
            hot_sizes.values()
        ) // max(total_rows, 1)
        return cls(
            tuple(keys), num_buckets, tuple(sorted(hot_sizes)), num_splits, total_rows
        )

    @property
    def is_hot(self) -> Column:
        return _hash_bucket(self.keys, self.buckets).isin(list(self.hot_buckets))

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a table with few rows per key, salting hot keys to spread them across tasks.

        ``how`` is inner, left, left_semi or left_anti. Only the hot keys of ``lookup_df`` are replicated.
        """
        if not self.hot_buckets:
            return df.join(lookup_df, list(self.keys), how)
        # The input partition ID separates identical rows and, unlike a random salt, is stable across task retries.
        salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), F.lit(self.pieces))
        salted = df.withColumn("_salt", F.when(self.is_hot, salt).otherwise(0))
        salts = F.sequence(F.lit(0), F.when(self.is_hot, self.pieces - 1).otherwise(0))
        replicated = lookup_df.withColumn("_salt", F.explode(salts))
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Measure the skew of ``df`` and join it to a table with few rows per key, salting any hot keys."""
    return Skew.measure(df, keys).join(df, lookup_df, how)


def can_broadcast(df: DataFrame) -> bool:
    """Count the rows to check whether ``df`` is small enough to broadcast. Assumes a few short columns."""
    max_rows = int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, str(_MAX_BROADCAST_ROWS))
    )
    return df.count() <= max_rows


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialised lookup table, using a broadcast join if it is small and a salted join if not."""
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)
