"""Normalize repeated, multi-valued, dependent and sparse attributes into separate tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.constraints import any_of
from rollbook.operators.joins import lookup, mark_present
from rollbook.operators.ordered import number_rows


class TableSplit(NamedTuple):
    """A main table and the side table holding the attributes extracted from it."""

    main: DataFrame
    side: DataFrame


def extract_entity(
    df: DataFrame, columns: Sequence[str], key: str, order_by: str
) -> TableSplit:
    """Replace ``columns`` with a surrogate ``key`` into a new table of their distinct values.

    Keys start at 1, ordered by each value's minimum ``order_by``. Nulls compare as equal, and rows
    in which all of the columns are null get a null key.
    """
    populated_df = df.filter(any_of(F.isnotnull(column) for column in columns))
    distinct_df = populated_df.groupBy(*columns).agg(F.min(order_by).alias(order_by))
    entities_df = number_rows(distinct_df, [order_by], key).rows.select(key, *columns)
    return TableSplit(
        lookup(df, entities_df, columns, nulls_match=True).drop(*columns), entities_df
    )


def flag_conflicts(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add ``flag_col``, true where a non-null ``key`` that should be unique is duplicated."""
    duplicate_keys_df = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    return mark_present(df, duplicate_keys_df, flag_col)


def check_functional_dependency(df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Check whether ``key`` functionally determines ``attribute``.

    Returns each distinct non-null pair with its ``row_count`` and a ``conflicting`` flag, which is
    true if the key has multiple values.
    """
    grouped = df.dropna(subset=[key, attribute]).groupBy(key, attribute)
    return flag_conflicts(
        grouped.agg(F.count("*").alias("row_count")), key, "conflicting"
    )


def explode_list_entries(df: DataFrame, key: str, array_col: str) -> DataFrame:
    """Explode an array of structs into rows of ``key``, ``position`` and the struct's fields."""
    exploded_df = df.select(key, F.posexplode(array_col).alias("position", "_entry"))
    return exploded_df.select(key, "position", "_entry.*")


def split_sparse(df: DataFrame, key: str, columns: Sequence[str]) -> TableSplit:
    """Move sparse ``columns`` to a side table, omitting rows in which all of them are null."""
    populated_df = df.filter(any_of(F.isnotnull(column) for column in columns))
    return TableSplit(df.drop(*columns), populated_df.select(key, *columns))
