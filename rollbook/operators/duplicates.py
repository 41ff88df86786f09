"""Deduplicate rows on a unique column and remap foreign keys to the surviving rows."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.constraints import comparison_key
from rollbook.operators.joins import lookup
from rollbook.spec import TableSpec


def find_duplicates(
    df: DataFrame, spec: TableSpec, placeholders: Collection[str]
) -> DataFrame:
    """Map each ``removed_id`` to its ``surviving_id``, the lowest ID with the same unique value.

    Nulls and ``placeholders`` (given in normalized form) are non-identifying and never match.
    """
    (unique_col,) = spec.unique
    match_key = comparison_key(spec[unique_col])
    candidates = df.filter(
        match_key.isNotNull() & ~match_key.isin(*placeholders)
    ).select(F.col(spec.id_column).alias("removed_id"), match_key.alias("value"))
    id_bounds = F.min("removed_id").alias("surviving_id"), F.max("removed_id").alias(
        "last_id"
    )
    duplicate_values = (
        candidates.groupBy("value").agg(*id_bounds).filter("surviving_id < last_id")
    )
    id_mapping = lookup(candidates, duplicate_values, "value", "inner").select(
        "removed_id", "surviving_id"
    )
    return id_mapping.filter("removed_id <> surviving_id")


def merge_duplicates(
    df: DataFrame, spec: TableSpec, duplicates: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply the ID mappings in ``duplicates``, keyed by table name, to one table.

    Drops the table's own duplicates and remaps its foreign keys to the surviving IDs. If a foreign
    key is part of the primary key, keeps the lowest-sorting row per key, treating nulls as equal.
    """
    columns = df.columns
    key_includes_fk = any(fk.column in spec.key for fk in spec.foreign_keys)
    if key_includes_fk:
        # Deduplicate first: a skewed partition of identical rows is too small in bytes to be split.
        df = df.distinct()
    if spec.name in duplicates:
        removed_ids = duplicates[spec.name].select(
            F.col("removed_id").alias(spec.id_column)
        )
        df = df.join(removed_ids, spec.id_column, "left_anti")
    for fk in spec.foreign_keys:
        joined = lookup(
            df, duplicates[fk.parent].toDF(fk.column, "_survivor"), fk.column
        )
        df = joined.withColumn(fk.column, F.coalesce("_survivor", fk.column)).drop(
            "_survivor"
        )
    if not key_includes_fk:
        return df.select(*columns)
    by_key = df.groupBy(*[comparison_key(spec[column]) for column in spec.key])
    return by_key.agg(F.min(F.struct(*columns)).alias("_row")).select("_row.*")
