"""Validate raw rows and load them into a table defined by a ``TableSpec``."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.constraints import (
    all_violated_rules,
    comparison_key,
    first_violated_rule,
    raise_on_violations,
    row_rules,
    check_foreign_keys,
    flag_duplicates,
)
from rollbook.operators.joins import union_all
from rollbook.sources.outputs import Outputs
from rollbook.spec import TableSpec

SURPLUS_COPY = "surplus_copy"


class InsertResult(NamedTuple):
    """The full table after an insert, plus the inserted rows alone for append writes."""

    table: DataFrame
    added: DataFrame


def with_computed_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add or refresh the table's computed columns."""
    return rows.withColumns({f.name: f.computed() for f in spec.fields if f.computed})


def conform_to_schema(
    rows: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match the table schema, followed by the columns in ``keep``.

    Missing columns are filled with their default, or null. Explicit nulls are preserved.
    """
    input_cols = [
        (F.col(f.name) if f.name in rows.columns else F.lit(f.default))
        .cast(f.type)
        .alias(f.name)
        for f in spec.fields
        if f.computed is None
    ]
    return with_computed_columns(rows.select(*input_cols, *keep), spec).select(
        *spec.columns, *keep
    )


def insert_rows(
    target_df: DataFrame,
    rows: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
) -> InsertResult:
    """Insert ``rows`` atomically. Existing violations in the table do not block the insert.

    Raises:
        ConstraintViolation: A new row violates a row, foreign key or uniqueness constraint.
    """
    target_df = conform_to_schema(target_df, spec)
    new_df = _canonicalize_values(conform_to_schema(rows, spec), spec)
    flagged_df, fk_rules = check_foreign_keys(new_df, spec.foreign_keys, parents)
    violations = [
        flagged_df.select(F.explode(all_violated_rules(row_rules(spec) | fk_rules)))
    ]
    combined_df = union_all([target_df, new_df.withColumn("_is_new", F.lit(True))])
    for name, columns in {
        "key": spec.key,
        **{column: [column] for column in spec.unique},
    }.items():
        grouped = combined_df.groupBy(
            *[comparison_key(spec[column]) for column in columns]
        )
        conflicts_df = grouped.agg(
            ((F.count("*") > 1) & F.bool_or("_is_new")).alias("clash")
        )
        violations.append(
            conflicts_df.filter("clash").select(F.lit(f"repeated_{name}"))
        )
    raise_on_violations(violations)
    return InsertResult(combined_df.drop("_is_new"), new_df)


def deduplicate_with_counts(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Canonicalize and deduplicate rows, recording each row's occurrence count in ``copies``."""
    return (
        _canonicalize_values(rows, spec)
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("copies"))
    )


def judge_rows(
    rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate raw rows against all of the table's constraints.

    Returns the distinct rows with their ``copies`` count and a rejection ``reason``: the first
    violated rule, or null. Among otherwise valid rows that share a key or unique value, the first
    in sort order is kept. Exact duplicates are removed first, so they cannot skew later steps.
    """
    distinct_df = deduplicate_with_counts(rows, spec)
    flagged_df, fk_rules = check_foreign_keys(distinct_df, spec.foreign_keys, parents)
    reason = first_violated_rule(row_rules(spec) | fk_rules)
    judged = flagged_df.select(*distinct_df.columns, reason.alias("reason"))
    if not _is_all_key(spec):
        judged = _reject_duplicates(
            judged, spec, spec.key, rows.columns, "repeated_key"
        )
    for column in spec.unique:
        judged = _reject_duplicates(
            judged, spec, [column], spec.key, f"repeated_{column}"
        )
    return judged


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the quarantine table for a table's rejected rows."""
    return f"{table_name}_quarantine"


def write_judged(outputs: Outputs, spec: TableSpec, judged: DataFrame) -> DataFrame:
    """Write one copy of each valid row (null ``reason``) to the table and quarantine the rest."""
    rows = with_computed_columns(_reject_surplus_copies(judged), spec)
    quarantine_name = quarantine_table_name(spec.name)
    destination = F.when(F.isnull("reason"), spec.name).otherwise(quarantine_name)
    return outputs.write_split(
        rows, destination, {spec.name: spec.columns, quarantine_name: judged.columns}
    )


def _canonicalize_values(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.withColumns(
        {f.name: f.stored_as(f.name) for f in spec.fields if f.stored_as}
    )


def _reject_surplus_copies(judged: DataFrame) -> DataFrame:
    """Add a rejected row for each valid row's duplicates, since only one copy is loaded."""
    original = F.struct("copies", "reason")
    duplicates = F.struct(
        (F.col("copies") - 1).alias("copies"), F.lit(SURPLUS_COPY).alias("reason")
    )
    has_duplicates = F.isnull("reason") & (F.col("copies") > 1)
    results = F.when(has_duplicates, F.array(original, duplicates)).otherwise(
        F.array(original)
    )
    data_cols = [
        column for column in judged.columns if column not in ("copies", "reason")
    ]
    return judged.select(*data_cols, F.inline(results))


def _is_all_key(spec: TableSpec) -> bool:
    """Return whether distinct canonicalized rows are guaranteed to have distinct keys."""
    return all(
        f.name in spec.key and (f.type != "string" or f.stored_as) for f in spec.fields
    )


def _reject_duplicates(
    judged: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
    order_by: Sequence[str],
    reason: str,
) -> DataFrame:
    dedup_keys = [comparison_key(spec[column]) for column in columns]
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    flagged_df = flag_duplicates(
        judged, dedup_keys, F.isnull("reason"), sort_key, "_repeats"
    )
    updated_reason = F.coalesce("reason", F.when(F.col("_repeats"), reason))
    return flagged_df.withColumn("reason", updated_reason).drop("_repeats")
