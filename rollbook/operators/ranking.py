"""Ranking, top-N and first/last-per-key operators for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import materialized_lookup
from rollbook.sources.scratch import materialize


def with_dense_rank(
    df: DataFrame, group_cols: Sequence[str], measure_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the descending dense rank of ``measure_col`` within each group.

    A plain window would send all rows of a group to one task. A dense rank depends only on the
    distinct values, so those are ranked and joined back. Counts that sum to ``n`` have at most
    ``sqrt(2n)`` distinct values. The input is materialized first to avoid recomputing it.
    """
    df = materialize(df)
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc(measure_col))
    distinct_df = df.select(*group_cols, measure_col).distinct()
    ranks_df = distinct_df.withColumn(
        output_col, F.dense_rank().over(rank_window).cast("bigint")
    )
    return materialized_lookup(
        df, ranks_df, [*group_cols, measure_col], nulls_match=True
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], top_n: int) -> DataFrame:
    """Return the first ``top_n`` rows with a 1-based ``place``. The window runs after the limit."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(top_n).withColumn("place", row_number)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group with a 1-based ``place``.

    Spark applies the limit in every task before the shuffle, so no task gets all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= top_n)


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using partial aggregation before the shuffle."""
    return _select_one_per_key(df, key, F.max, order_by)


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return _select_one_per_key(df, key, F.min, order_by)


def _select_one_per_key(
    df: DataFrame, key: Sequence[str], agg_func, order_by: Sequence[str]
) -> DataFrame:
    other_cols = [column for column in df.columns if column not in (*key, *order_by)]
    aggregated_df = df.groupBy(*key).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return aggregated_df.select(*key, "_row.*").select(*df.columns)
