"""Cascading deletes of students or courses across all referencing tables in a directory."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.deletes import delete_rows
from rollbook.operators.joins import FrequentKeys, lookup, bloom_prefilter
from rollbook.operators.loading import conform_to_schema, quarantine_table_name
from rollbook.registry.counts import HEADLINE_COUNTS, frequent_ids, has_current_count
from rollbook.registry.derived import RegistryOutputs, has_clean_enrollments
from rollbook.registry.enrollments import valid_enrollments
from rollbook.registry.tables import (
    ENROLLMENT_CHANGES,
    ENROLLMENTS,
    STUDENT_LANGUAGES,
    STUDENT_SOCIALS,
    STUDENTS,
)
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Release
from rollbook.spec import TableSpec

DELETED_ENROLLMENTS = "enrollments_deleted"


def purge_students(inputs: Inputs, outputs: RegistryOutputs, condition: Column) -> None:
    """Delete matching students along with their enrollments, languages and social handles.

    Their quarantined and archived rows are deleted as well.
    """
    social_specs = [STUDENT_SOCIALS] if STUDENT_SOCIALS.name in inputs.release else []
    delete_with_enrollments(
        inputs, outputs, STUDENTS, condition, STUDENT_LANGUAGES, *social_specs
    )
    purged_ids = inputs.read(STUDENTS).filter(condition).select("student_id")
    quarantine_specs = (STUDENTS, STUDENT_LANGUAGES, ENROLLMENTS, ENROLLMENT_CHANGES)
    tables = [
        DELETED_ENROLLMENTS,
        *[quarantine_table_name(spec.name) for spec in quarantine_specs],
    ]
    outputs.write_all(
        {
            name: lookup(outputs.read(name), purged_ids, "student_id", "left_anti")
            for name in tables
            if name in outputs
        }
    )


def delete_with_enrollments(
    inputs: Inputs,
    outputs: RegistryOutputs,
    parent: TableSpec,
    condition: Column,
    *other_children: TableSpec,
) -> DataFrame:
    """Cascade a delete to child tables, write the results, and decrement the stored counts.

    Returns the valid enrollments that were deleted, each with a ``delta`` of -1.
    """
    specs = (parent, ENROLLMENTS, *other_children)
    before = inputs.read_all(*specs)
    frequent_keys = _frequent_keys_from_counts(inputs.release, parent.id_column)
    after = delete_rows(before, specs, parent.name, condition, frequent_keys)
    outputs.write_all(
        {spec.name: conform_to_schema(after[spec.name], spec) for spec in specs}
    )
    deleted_keys = before[parent.name].filter(condition).select(parent.id_column)
    candidates = bloom_prefilter(before[ENROLLMENTS.name], deleted_keys)
    if has_clean_enrollments(inputs.release):
        outputs.note_clean_enrollments()
    else:
        candidates = valid_enrollments(candidates)
    deleted = lookup(
        candidates, deleted_keys, parent.id_column, "left_semi"
    ).withColumn("delta", F.lit(-1))
    outputs.follow_enrollments(inputs, deleted)
    return deleted


def _frequent_keys_from_counts(
    release: Release, column: str
) -> dict[tuple[str, str], FrequentKeys]:
    """Return the enrollments' frequent keys if stored counts are current and cover every row."""
    fingerprint = release.stamp(ENROLLMENTS.name)
    is_current = all(
        c.name in release and has_current_count(release, c, fingerprint)
        for c in HEADLINE_COUNTS
    )
    if is_current and has_clean_enrollments(release):
        return {(ENROLLMENTS.name, column): partial(frequent_ids, release, column)}
    return {}
