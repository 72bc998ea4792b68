"""Level-wise frequent itemset mining (Agrawal and Srikant, "Fast algorithms for mining association rules").

MLlib's FP-growth builds the tree for all baskets containing an item in one task, and a basket of several hundred
items crashes the executor. Here each basket is stored as a frequent ``prefix`` and a suffix, ``rest``. A join on
the prefix prunes the suffix to the prefix's frequent extensions, any two of which form a candidate of the next
size. Only candidates that occur in a basket are generated, and nothing is collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.records import union_by_name
from wardflow.operators.skew import lookup_join
from wardflow.sources.scratch import checkpoint_to_storage


def find_frequent_itemsets(baskets: DataFrame, needed: int) -> DataFrame:
    """Return itemsets with a support count of at least ``needed``, as ascending ``items`` and a ``baskets`` count.

    The input has one array of distinct bigint ``items`` per row, and is scanned twice.
    """
    empty_array = "CAST(array() AS array<bigint>)"
    projected = baskets.selectExpr(
        f"{empty_array} AS prefix", "sort_array(items) AS rest", "1L AS baskets"
    )
    frequent_by_size = []
    while True:
        support_counts = _sum_support(
            projected.selectExpr("prefix", "explode(rest) AS item", "baskets"), "item"
        )
        frequent_by_size.append(
            checkpoint_to_storage(support_counts.where(F.col("baskets") >= needed))
        )
        extensions = (
            frequent_by_size[-1]
            .groupBy("prefix")
            .agg(F.collect_list("item").alias("siblings"))
        )
        extensions = checkpoint_to_storage(extensions.where("size(siblings) > 1"))
        if extensions.isEmpty():
            return union_by_name(*frequent_by_size).selectExpr(
                "array_append(prefix, item) AS items", "baskets"
            )
        joined = lookup_join(projected, extensions, ["prefix"])
        pruned = joined.withColumn("rest", F.array_intersect("rest", "siblings"))
        aggregated = checkpoint_to_storage(
            _sum_support(pruned.where("size(rest) > 1"), "rest")
        )
        projected = aggregated.selectExpr(
            "*", "explode(sequence(1, size(rest) - 1)) AS place"
        ).selectExpr(
            "array_append(prefix, element_at(rest, place)) AS prefix",
            "slice(rest, place + 1, size(rest)) AS rest",
            "baskets",
        )


def _sum_support(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy("prefix", group_col).agg(F.sum("baskets").alias("baskets"))
