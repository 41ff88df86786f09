"""Bulk updates that are validated before they are committed.

DataFrames are immutable, so no undo is needed: the DataFrame before an update is its savepoint.
An update is applied lazily and validated with a single aggregation, and the caller continues with
either the updated DataFrame or the original.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.constraints import ConstraintViolation, Rules


@dataclass(frozen=True, eq=False)
class Update:
    """``UPDATE ... SET assignments WHERE where``. All assignments read the pre-update values."""

    name: str
    where: Column
    assignments: Mapping[str, Column]

    @property
    def matches(self) -> Column:
        """Whether a row matches the update condition, treating null as false."""
        return self.where.eqNullSafe(True)


class UpdateStatus(str, Enum):
    """The final status of an update."""

    COMMITTED = "committed"
    RULE_BROKEN = "rule_broken"
    TOO_MANY_ROWS = "too_many_rows"
    ROLLED_BACK = "rolled_back"


@dataclass(frozen=True)
class UpdateOutcome:
    """The result of one update. ``violations`` maps each violated rule to its failing row count."""

    update: str
    status: UpdateStatus
    matched_rows: int
    violations: dict[str, int]

    @property
    def committed(self) -> bool:
        """Whether the update was committed."""
        return self.status is UpdateStatus.COMMITTED


def apply_update(df: DataFrame, update: Update) -> DataFrame:
    """Apply an update without validation."""
    return df.withColumns(
        {
            column: F.when(update.where, value).otherwise(F.col(column))
            for column, value in update.assignments.items()
        }
    )


def try_update(
    df: DataFrame, update: Update, rules: Rules, max_rows: int | None = None
) -> tuple[DataFrame, UpdateOutcome]:
    """Apply an update unless it would violate a rule or affect more than ``max_rows`` rows.

    Only matched rows are validated, so existing violations in other rows do not block the update.
    """
    affected_df = df.filter(update.where).withColumns(dict(update.assignments))
    matched_count, *violation_counts = affected_df.agg(
        F.count("*"), *map(F.count_if, rules.values())
    ).first()
    violations = {rule: count for rule, count in zip(rules, violation_counts) if count}
    if violations:
        status = UpdateStatus.RULE_BROKEN
    elif max_rows is not None and matched_count > max_rows:
        status = UpdateStatus.TOO_MANY_ROWS
    else:
        status = UpdateStatus.COMMITTED
    outcome = UpdateOutcome(update.name, status, matched_count, violations)
    return (apply_update(df, update) if outcome.committed else df), outcome


def update_or_raise(df: DataFrame, update: Update, rules: Rules) -> DataFrame:
    """Apply an update, or raise :class:`ConstraintViolation` listing the rules it would violate."""
    updated_df, outcome = try_update(df, update, rules)
    if not outcome.committed:
        details = ", ".join(
            f"{rule!r} in {n} rows" for rule, n in outcome.violations.items()
        )
        raise ConstraintViolation(f"update {update.name!r} breaks rule {details}")
    return updated_df


def apply_staged_updates(
    df: DataFrame, updates: Sequence[Update], rules: Rules
) -> tuple[DataFrame, list[UpdateOutcome]]:
    """Apply updates sequentially, skipping any that violate a rule.

    Adds a ``dropped_matches`` column counting the skipped updates that matched each row.
    """
    df = df.withColumn("dropped_matches", F.lit(0))
    outcomes = []
    for update in updates:
        df, outcome = try_update(df, update, rules)
        outcomes.append(outcome)
        if not outcome.committed:
            dropped_matches = F.col("dropped_matches") + update.matches.cast("int")
            df = df.withColumn("dropped_matches", dropped_matches)
    return df, outcomes
