"""Validation of enrollments and processing of the enrollment change feed."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.terms import is_term, stored_term
from rollbook.operators.constraints import (
    first_violated_rule,
    row_rules,
    check_foreign_keys,
)
from rollbook.operators.merging import net_changes
from rollbook.registry.tables import ENROLLMENTS
from rollbook.session import run_steps_concurrently
from rollbook.sources.outputs import Outputs, Release, get_partition_values

KEY = ENROLLMENTS.key
CHANGE_ORDER = ("changed_at", "change_id")

# Rejection reason for each constraint on the enrollments table, in order of precedence.
_REJECTION_REASONS = {
    "required": "missing_value",
    "term": "bad_term",
    "student": "unknown_student",
    "course": "unknown_course",
}


def has_valid_key() -> Column:
    """Check for non-null key columns and a well-formed term. Foreign keys are not checked."""
    key_not_null = (
        F.isnotnull("student_id") & F.isnotnull("course_id") & F.isnotnull("term")
    )
    return key_not_null & is_term("term")


def with_normalized_term(df: DataFrame) -> DataFrame:
    """Normalize ``term`` to its storage format."""
    return df.withColumn("term", stored_term("term"))


def well_formed(df: DataFrame) -> DataFrame:
    """Return the rows with a valid key, with ``term`` normalized.

    Duplicates are kept, which is sufficient for jobs whose results they do not affect.
    """
    return with_normalized_term(df.filter(has_valid_key()))


def valid_enrollments(enrollments: DataFrame) -> DataFrame:
    """Return the enrollments with a valid key, deduplicated after normalizing ``term``."""
    return well_formed(enrollments).distinct()


def is_valid_change() -> Column:
    """Check whether a feed record is an insert or a delete with a valid key."""
    return F.col("change_kind").isin("insert", "delete") & has_valid_key()


def get_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the valid changes in the schema that :mod:`rollbook.operators.merging` expects."""
    present = (F.col("change_kind") == "insert").alias("present")
    return with_normalized_term(feed.filter(is_valid_change())).select(
        *KEY, *CHANGE_ORDER, present
    )


def get_rejected_changes(feed: DataFrame) -> DataFrame:
    """Return the distinct invalid records with a ``reason``: invalid_key or unknown_kind."""
    reason = F.when(has_valid_key(), "unknown_kind").otherwise("invalid_key")
    return feed.filter(~is_valid_change()).distinct().withColumn("reason", reason)


def effective_changes(
    release: Release, ledger: str, enrollments: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the valid ``changes`` that take effect, materialized with their ``delta``.

    Whether a change inserts or deletes a row depends on earlier changes to its key. The ``ledger``
    table stores those, partitioned by term. Reads of the ledger and of ``enrollments`` are limited
    to the terms in ``changes``.
    """
    term_filter = F.col("term").isin(get_partition_values(changes, "term"))
    applied_df = release.read(ledger) if ledger in release else changes.limit(0)
    return net_changes(
        enrollments.filter(term_filter),
        applied_df.filter(term_filter),
        changes,
        CHANGE_ORDER,
    )


def apply_net_changes(
    outputs: Outputs, ledger: str, net: DataFrame, apply: Callable[[DataFrame], None]
) -> None:
    """Call ``apply`` on the :func:`effective_changes`, if any, and append them to ``ledger``."""
    entries = net.drop("delta")
    outputs.create(ledger, entries.schema, if_absent=True)
    if not net.isEmpty():
        append_to_ledger = partial(outputs.append, ledger, entries, partition_by="term")
        run_steps_concurrently(outputs.spark, append_to_ledger, partial(apply, net))


def with_rejection_reason(
    df: DataFrame, parents: Mapping[str, DataFrame], column: str
) -> DataFrame:
    """Add ``column`` with the rejection reason, or null if valid. Duplicates are not checked."""
    checked_df, foreign_key_rules = check_foreign_keys(
        df, ENROLLMENTS.foreign_keys, parents
    )
    rules = row_rules(ENROLLMENTS) | foreign_key_rules
    reason = first_violated_rule(
        {label: rules[rule] for rule, label in _REJECTION_REASONS.items()}
    )
    return checked_df.select(*df.columns, reason.alias(column))
