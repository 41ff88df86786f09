"""Order-dependent operators that avoid sending a whole table or group to a single task.

Spark processes each window partition in one task. These operators instead range-partition the rows
about evenly, process each partition locally, and carry one summary row per partition across the
boundaries. A group with a third of the rows simply spans a third of the partitions.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import union_all
from rollbook.sources.outputs import cluster_by_range
from rollbook.sources.scratch import materialize


class NumberedRows(NamedTuple):
    """Numbered rows and the next value in the sequence."""

    rows: DataFrame
    next_value: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    step: int = 1,
) -> NumberedRows:
    """Add ``output_col`` with the gapless sequence ``start``, ``start + step``, ... in sort order.

    If ``order_by`` is unique, the numbering is independent of the input partitioning. One row per
    shuffle partition is collected to the driver.
    """
    partitioned_df = _range_partition(df, order_by)
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_slice"] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = total_rows - first_position
        total_rows += row_count
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_slice")]
    numbered_df = partitioned_df.withColumn(
        output_col, start + step * (F.col("_position") + offset)
    )
    return NumberedRows(
        numbered_df.drop("_slice", "_position"), start + step * total_rows
    )


def with_previous_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the previous non-null ``value_col`` in the row's group, or null.

    Equivalent to ``lag`` ignoring nulls (``lead`` if descending), but scales to groups of any size.
    """
    partitioned_df = _range_partition(df, [*group_cols, *order_by]).withColumn(
        "_group", F.struct(*group_cols)
    )
    preceding_window = (
        Window.partitionBy("_slice", *group_cols)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_lag_df = partitioned_df.withColumn(
        "_found", F.last(value_col, ignorenulls=True).over(preceding_window)
    )
    # The broadcast holds at most one row per shuffle partition.
    carryover_df = F.broadcast(_partition_carryover(partitioned_df, value_col))
    return local_lag_df.join(carryover_df, ["_slice", "_group"], "left").select(
        *df.columns, F.coalesce("_found", "_carried").alias(output_col)
    )


def as_of_join(
    df: DataFrame,
    states_df: DataFrame,
    on: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the latest state with the same key that precedes each row.

    Rows and states are unioned into one timeline sorted by ``order_by``, so the cost scales with
    the sum of their sizes rather than the product. State values must not be null.
    """
    distinct_states_df = states_df.select(
        *on, *order_by, F.col(value_col).alias("_state")
    ).distinct()
    timeline_df = union_all([df, distinct_states_df])
    filled_df = with_previous_value(
        timeline_df, on, [*order_by, "_state"], "_state", value_col
    )
    return filled_df.filter(F.col("_state").isNull()).drop("_state")


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows, adding the partition ID ``_slice`` and a ``_position`` within it.

    Positions are consecutive within a partition. Range boundaries are sampled, so the result is
    materialized to ensure that every consumer sees the same ones.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(cluster_by_range(df, *order_by).withColumns(position_cols))


def _partition_carryover(partitioned_df: DataFrame, value_col: str) -> DataFrame:
    """For each partition's first group, return its last non-null value in earlier partitions."""
    head, tail = (
        F.struct("_group", value_col, F.lit(is_head).alias("_opens"))
        for is_head in (True, False)
    )
    non_null_position = F.when(F.isnotnull(value_col), F.col("_position"))
    boundaries_df = partitioned_df.groupBy("_slice").agg(
        F.min_by(head, "_position").alias("head"),
        F.max_by(tail, non_null_position).alias("tail"),
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    last_tail_value = F.last(
        F.when(~F.col("_opens"), F.col(value_col)), ignorenulls=True
    )
    return (
        boundaries_df.select("_slice", F.inline(F.array("head", "tail")))
        .withColumn("_carried", last_tail_value.over(preceding_window))
        .filter("_opens")
        .select("_slice", "_group", "_carried")
    )
