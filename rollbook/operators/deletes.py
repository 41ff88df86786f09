"""Delete rows and apply the ON DELETE actions of declared foreign keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.constraints import ConstraintViolation
from rollbook.operators.joins import FrequentKeys, lookup, mark_present, salted_lookup
from rollbook.spec import OnDelete, TableSpec


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows that match ``condition``. Rows where it evaluates to null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def clear_references(df: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Set references to ``deleted_keys`` (one column) to null; ``cleared`` flags those rows."""
    (column,) = deleted_keys.columns
    flagged = mark_present(df, deleted_keys, "cleared")
    return flagged.withColumn(column, F.when(~F.col("cleared"), F.col(column)))


def find_referenced_keys(keys: DataFrame, child_df: DataFrame) -> DataFrame:
    """Count ``referencing_rows`` for each of ``keys`` (one column) referenced by ``child_df``."""
    reference_counts = child_df.groupBy(*keys.columns).agg(
        F.count("*").alias("referencing_rows")
    )
    return reference_counts.join(keys, keys.columns, "left_semi")


def delete_rows(
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    table_name: str,
    condition: Column,
    frequent_keys: Mapping[tuple[str, str], FrequentKeys] | None = None,
) -> dict[str, DataFrame]:
    """Delete from ``table_name`` and apply the ON DELETE action of each referencing foreign key.

    Deletes cascade to any depth; the foreign keys in ``specs`` must not form a cycle. A child table
    is first scanned for hot keys, unless ``frequent_keys`` has an entry for its name and column.

    Returns:
        All of ``tables`` with the delete applied.

    Raises:
        ConstraintViolation: A RESTRICT foreign key still references a deleted row.
    """
    result = {**tables, table_name: delete_where(tables[table_name], condition)}
    pending = [(table_name, tables[table_name].filter(condition))]
    while pending:
        parent, deleted = pending.pop()
        references = [
            (s.name, fk) for s in specs for fk in s.foreign_keys if fk.parent == parent
        ]
        for child, fk in references:
            child_df = result[child]
            keys = deleted.select(fk.column)
            if fk.on_delete is OnDelete.CASCADE:
                hot_keys = (frequent_keys or {}).get((child, fk.column))
                result[child] = salted_lookup(
                    child_df, keys, [fk.column], "left_anti", hot_keys
                )
                pending.append((child, lookup(child_df, keys, fk.column, "left_semi")))
            elif fk.on_delete is OnDelete.SET_NULL:
                result[child] = clear_references(child_df, keys).drop("cleared")
            elif not find_referenced_keys(keys, child_df).isEmpty():
                raise ConstraintViolation(
                    f"{child}.{fk.column} still refers to deleted {parent}"
                )
    return result
