"""Find frequent values (heavy hitters) with a fixed-size sketch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values with at least ``min_share`` of the non-null rows, with a ``row_estimate``.

    A sketch with ``m`` counters has an error of at most ``3.5 / m`` of the rows, here under a
    quarter of ``min_share``. A threshold of ``0.75 * min_share`` therefore gives no false
    negatives, and no false positives below half of ``min_share``.
    """
    num_counters = math.ceil(16 / min_share)
    partial_sketches_df = (
        df.filter(F.isnotnull(column))
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant to skip the merge on empty input, where it would fail.
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return (
        merged_df.select("total", F.inline(top_items))
        .filter(F.col("count") >= 0.75 * min_share * F.col("total"))
        .select(F.col("item").alias(column), F.col("count").alias("row_estimate"))
    )
