"""Tables derived from students and enrollments, kept in sync with their base tables."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from rollbook.functions.text import normalize_text
from rollbook.operators.loading import conform_to_schema, with_computed_columns
from rollbook.operators.normalization import TableSplit, split_sparse
from rollbook.registry.counts import (
    ALL_COUNTS,
    adjust_counts,
    has_current_count,
    record_count_source,
    compute_counts,
    write_counts,
)
from rollbook.registry.enrollments import valid_enrollments
from rollbook.registry.tables import COURSES, ENROLLMENTS, STUDENT_SOCIALS, STUDENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs, Release, cluster_by_range
from rollbook.sources.scratch import materialize
from rollbook.spec import TableSpec

# Key of the note that lists a folder's registry reports.
REPORTS = "reports"
# Key of the note that holds the fingerprint of enrollments known to be valid and deduplicated.
_CLEAN_ENROLLMENTS = "clean_enrollments"


@dataclass(frozen=True)
class DerivedTable:
    """A table called ``name``, produced by applying ``build`` to the ``base`` table."""

    name: str
    base: TableSpec
    build: Callable[[DataFrame], DataFrame]


def _build_students_by_name(students: DataFrame) -> DataFrame:
    keyed_df = with_computed_columns(students, STUDENTS).withColumn(
        "name_key", normalize_text("full_name")
    )
    return cluster_by_range(keyed_df, "name_key", "student_id")


def _build_enrollments_by_course(enrollments: DataFrame) -> DataFrame:
    return _cluster_by_course(valid_enrollments(enrollments))


def _cluster_by_course(valid: DataFrame) -> DataFrame:
    cluster_columns = ["course_id", "term", "student_id"]
    return cluster_by_range(valid.select(*cluster_columns), *cluster_columns)


def _split_socials(students: DataFrame) -> TableSplit:
    key, *social_columns = STUDENT_SOCIALS.columns
    return split_sparse(students.drop("full_name"), key, social_columns)


STUDENTS_BY_NAME = DerivedTable("students_by_name", STUDENTS, _build_students_by_name)
ENROLLMENTS_BY_COURSE = DerivedTable(
    "enrollments_by_course", ENROLLMENTS, _build_enrollments_by_course
)
SOCIALS = DerivedTable(
    STUDENT_SOCIALS.name, STUDENTS, lambda df: _split_socials(df).side
)
WITHOUT_SOCIALS = DerivedTable(
    "students_without_socials", STUDENTS, lambda df: _split_socials(df).main
)
DERIVED_TABLES = (STUDENTS_BY_NAME, ENROLLMENTS_BY_COURSE, SOCIALS, WITHOUT_SOCIALS)


def write_derived_tables(
    inputs: Inputs, outputs: Outputs, *tables: DerivedTable
) -> None:
    """Build and write derived tables from the input's base tables."""
    outputs.write_all(
        {table.name: table.build(inputs.read(table.base)) for table in tables}
    )


def write_report(outputs: Outputs, name: str, df: DataFrame) -> None:
    """Write a report table that is withdrawn when the registry in its folder changes."""
    outputs.write(name, df)
    outputs.notes[REPORTS] = sorted({name, *outputs.notes.get(REPORTS, ())})


def has_clean_enrollments(release: Release) -> bool:
    """Return whether the enrollments are known to equal their :func:`valid_enrollments`."""
    return release.notes.get(_CLEAN_ENROLLMENTS) == release.stamp(ENROLLMENTS.name)


class RegistryOutputs(Outputs):
    """The pending release of a job that modifies students, courses or enrollments.

    Derived tables are consistent with their base tables in every release. Publishing rebuilds the
    folder's tables derived from a changed table, recomputes the counts that the job has not updated
    incrementally, and withdraws the reports.
    """

    def insert(self, inputs: Inputs, spec: TableSpec, df: DataFrame) -> None:
        """Write the input table plus ``df``, or just append if this folder has that version."""
        if spec.name in self and self.stamp(spec.name) == inputs.fingerprint(spec):
            self.append(spec.name, conform_to_schema(df, spec))
        else:
            self.write(
                spec.name,
                conform_to_schema(inputs.read(spec), spec).union(
                    conform_to_schema(df, spec)
                ),
            )

    def follow_enrollments(self, inputs: Inputs, deltas: DataFrame) -> None:
        """Incrementally update the counts after applying ``deltas`` to the input's enrollments.

        Call this after writing the enrollments. ``deltas`` holds the valid keys that were inserted
        or deleted, with a ``delta`` of 1 or -1.
        """
        stored_counts = [count for count in ALL_COUNTS if count.name in self]
        source = inputs.fingerprint(ENROLLMENTS) if stored_counts else ""
        if current := [
            count for count in stored_counts if has_current_count(self, count, source)
        ]:
            adjust_counts(self, current, materialize(deltas))
            record_count_source(self, current, self.stamp(ENROLLMENTS.name))

    def note_clean_enrollments(self) -> None:
        """Mark the enrollments just written as valid and deduplicated, until their next write."""
        self.notes[_CLEAN_ENROLLMENTS] = self.stamp(ENROLLMENTS.name)

    def rebuild(self, *tables: DerivedTable) -> None:
        """Rebuild derived tables from this folder's own base tables."""

        def build_table(table: DerivedTable) -> DataFrame:
            skip_cleaning = table is ENROLLMENTS_BY_COURSE and has_clean_enrollments(
                self
            )
            return (_cluster_by_course if skip_cleaning else table.build)(
                self.read(table.base.name)
            )

        self.write_all({table.name: build_table(table) for table in tables})

    def publish(self, **notes: Any) -> None:
        """Refresh stale derived tables and counts, withdraw stale reports, and publish."""
        changed = set(self.unpublished)
        unchanged = set(self.table_names) - changed
        stale_tables = [
            t for t in DERIVED_TABLES if t.name in unchanged and t.base.name in changed
        ]
        self.rebuild(*stale_tables)
        if ENROLLMENTS.name in changed:
            source = self.stamp(ENROLLMENTS.name)
            stale_counts = [
                c
                for c in ALL_COUNTS
                if c.name in self and not has_current_count(self, c, source)
            ]
            write_counts(
                self, compute_counts(self.read(ENROLLMENTS.name), stale_counts), source
            )
        if changed & {STUDENTS.name, COURSES.name, ENROLLMENTS.name}:
            for report in self.notes.pop(REPORTS, ()):
                self.withdraw(report)
        super().publish(**notes)
