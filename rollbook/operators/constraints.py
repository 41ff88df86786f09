"""Bulk validation of declared constraints.

A *rule* maps a name to a non-null boolean column that is true for rows that violate it. As in SQL,
nulls pass check and foreign key constraints. Unlike standard SQL, two nulls count as duplicates in
a unique column. String keys are compared ignoring case and trailing spaces.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import is_integer_text, parse_integer
from rollbook.functions.text import normalize_text
from rollbook.operators.joins import lookup, mark_present, salted_lookup, union_all
from rollbook.spec import Check, Field, ForeignKey, TableSpec

Rules = dict[str, Column]


class ConstraintViolation(Exception):
    """Raised when a change would violate a constraint. Nothing has been published."""


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, F.lit(False))


def breaks(check: Check) -> Column:
    """Return true where the check constraint is violated. A null result passes."""
    return check.holds(check.column).eqNullSafe(False)


def too_long(field: Field) -> Column:
    """Return true where the value exceeds the field's maximum length."""
    return (F.length(field.name) > field.max_length).eqNullSafe(True)


def value_rules(spec: TableSpec, columns: Collection[str] | None = None) -> Rules:
    """Build the rules for non-null values: ``length``, ranges (named by column) and checks."""
    columns = spec.columns if columns is None else columns
    fields = [spec[column] for column in columns]
    rules = {"length": any_of(too_long(field) for field in fields if field.max_length)}
    for field in fields:
        if field.value_range:
            rules[field.name] = (
                F.col(field.name).between(*field.value_range).eqNullSafe(False)
            )
    for check in spec.checks:
        if check.column in columns:
            rules[check.name] = rules.get(check.name, F.lit(False)) | breaks(check)
    return rules


def row_rules(spec: TableSpec, columns: Collection[str] | None = None) -> Rules:
    """Build all row-level rules: ``required``, followed by the value rules."""
    required_cols = [
        c for c in (spec.columns if columns is None else columns) if spec[c].required
    ]
    return {"required": any_of(F.isnull(c) for c in required_cols)} | value_rules(
        spec, columns
    )


def check_foreign_keys(
    df: DataFrame, foreign_keys: Iterable[ForeignKey], parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, Rules]:
    """Look up each foreign key and return ``df`` with helper columns, plus one rule per key."""
    rules = {}
    for fk in foreign_keys:
        df = mark_present(df, parents[fk.parent].select(fk.column), f"_has_{fk.name}")
        rules[fk.name] = F.isnotnull(fk.column) & ~F.col(f"_has_{fk.name}")
    return df, rules


def first_violated_rule(rules: Rules, otherwise: str | None = None) -> Column:
    """Return the name of the first rule the row violates, defaulting to ``otherwise``."""
    rule_names = [F.when(is_violated, name) for name, is_violated in rules.items()]
    return F.coalesce(*rule_names, F.lit(otherwise).cast("string"))


def all_violated_rules(rules: Rules) -> Column:
    """Return an array with the names of all rules the row violates, in rule order."""
    return F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )


def comparison_key(field: Field) -> Column:
    """Return the expression used to compare key values, normalizing strings."""
    return normalize_text(field.name) if field.type == "string" else F.col(field.name)


def type_violation(column: str, target: Field) -> Column:
    """Return a string's cast error: ``not_integer``, ``out_of_range``, ``too_long`` or null."""
    if target.value_range is None:
        return F.when(F.length(column) > target.max_length, "too_long")
    parse_failed = (
        F.isnotnull(column) & parse_integer(column, *target.value_range).isNull()
    )
    return F.when(~is_integer_text(column), "not_integer").when(
        parse_failed, "out_of_range"
    )


def find_missing_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each row once per null required column, identified by ``column_name``."""
    null_rules = {
        field.name: F.isnull(field.name) for field in spec.fields if field.required
    }
    incomplete = df.filter(any_of(null_rules.values()))
    return incomplete.withColumn(
        "column_name", F.explode(all_violated_rules(null_rules))
    )


def find_invalid_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find invalid normalized primary keys with ``row_count``, ``problem`` (null_key, repeated)."""
    by_key = df.groupBy(
        *[comparison_key(spec[column]).alias(column) for column in spec.key]
    )
    rules = {
        "null_key": any_of(F.isnull(column) for column in spec.key),
        "repeated": F.col("row_count") > 1,
    }
    counts = by_key.agg(F.count("*").alias("row_count"))
    return counts.withColumn("problem", first_violated_rule(rules)).filter(
        F.isnotnull("problem")
    )


def with_duplicate_count(df: DataFrame, field: Field) -> DataFrame:
    """Add ``compared_value`` and, for duplicated values, their row count as ``sharing_rows``.

    Aggregates and joins back to avoid skew: a window would send every row with a common
    placeholder value to a single task.
    """
    normalized = df.withColumn("compared_value", comparison_key(field))
    counts = normalized.groupBy("compared_value").agg(
        F.count("*").alias("sharing_rows")
    )
    duplicate_counts = counts.filter(F.col("sharing_rows") > 1)
    return lookup(normalized, duplicate_counts, "compared_value", nulls_match=True)


def find_orphans(df: DataFrame, fk: ForeignKey, parent_df: DataFrame) -> DataFrame:
    """Return rows whose non-null foreign key has no matching parent row."""
    non_null_rows = df.filter(F.isnotnull(fk.column))
    return salted_lookup(
        non_null_rows, parent_df.select(fk.column), [fk.column], "left_anti"
    )


def raise_on_violations(violations: Iterable[DataFrame]) -> None:
    """Raise :class:`ConstraintViolation` if any single-column DataFrame of rule names has rows."""
    all_violations = union_all(df.toDF("rule") for df in violations)
    counts = dict(sorted(all_violations.groupBy("rule").count().collect()))
    if counts:
        raise ConstraintViolation(f"violations per rule: {counts}")


def require_integrity(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]
) -> None:
    """Raise :class:`ConstraintViolation` on any primary key or foreign key violation."""
    violations = {}
    for spec in specs:
        violations[f"key of {spec.name}"] = find_invalid_keys(tables[spec.name], spec)
        for fk in spec.foreign_keys:
            violations[f"{spec.name}.{fk.column}"] = find_orphans(
                tables[spec.name], fk, tables[fk.parent]
            )
    raise_on_violations(df.select(F.lit(rule)) for rule, df in violations.items())


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[Column],
    is_eligible: Column,
    order_by: Column,
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``, true if an eligible row with the same ``keys`` has a lower ``order_by``."""
    key_cols = [f"_value_{i}" for i in range(len(keys))]
    keyed = df.withColumns(dict(zip(key_cols, keys)))
    duplicate_keys = (
        keyed.filter(is_eligible)
        .groupBy(*key_cols)
        .agg(F.min(order_by).alias("_winner"), F.count("*").alias("_claims"))
        .filter(F.col("_claims") > 1)
        .drop("_claims")
    )
    joined = lookup(keyed, duplicate_keys, key_cols, nulls_match=True)
    return joined.select(
        *df.columns, (order_by > F.col("_winner")).eqNullSafe(True).alias(flag_col)
    )
