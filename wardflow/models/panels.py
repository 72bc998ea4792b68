"""Frequent itemset mining for laboratory tests that are ordered together."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.itemsets import find_frequent_itemsets
from wardflow.operators.records import filter_valid_rows
from wardflow.sources.catalog import Source, read_source
from wardflow.sources.scratch import checkpoint_to_storage


def find_frequent_panels(
    lab_orders: DataFrame, one_in: int = 200, min_count: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more tests.

    An itemset must have support of at least ``1 / one_in`` and appear in at least ``min_count`` requisitions.
    """
    # collect_set deduplicates before the shuffle, so a requisition holds each test once regardless of its row count.
    tests = F.collect_set("test_code").alias("items")
    baskets = (
        filter_valid_rows(lab_orders, "test_code").groupBy("requisition_no").agg(tests)
    )
    requisitions = checkpoint_to_storage(baskets.select("items"))
    total = requisitions.count()
    itemsets = find_frequent_itemsets(
        requisitions, needed=max(math.ceil(total / one_in), min_count)
    )
    return itemsets.where(F.size("items") >= 2).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("test_codes"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("requisitions"),
        (F.col("baskets") / total).alias("support"),
    )


def frequent_test_panels(spark: SparkSession, source: Source) -> DataFrame:
    """Find candidate panels: sets of laboratory tests that are frequently ordered together."""
    return find_frequent_panels(read_source(spark, source, "lab_orders"))
