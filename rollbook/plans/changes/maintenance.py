"""Routine maintenance of a stored registry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.constraints import breaks, first_violated_rule, row_rules
from rollbook.operators.joins import union_all, exclude_keys
from rollbook.operators.loading import (
    conform_to_schema,
    deduplicate_with_counts,
    quarantine_table_name,
    write_judged,
)
from rollbook.operators.ranking import top_rows
from rollbook.operators.updates import apply_update
from rollbook.registry.cascades import delete_with_enrollments, purge_students
from rollbook.registry.counts import (
    BASE_COUNTS,
    PER_COURSE,
    union_headline_counts,
    write_headline_counts,
)
from rollbook.registry.derived import (
    ENROLLMENTS_BY_COURSE,
    SOCIALS,
    STUDENTS_BY_NAME,
    RegistryOutputs,
    has_clean_enrollments,
)
from rollbook.registry.enrollments import (
    KEY,
    apply_net_changes,
    get_valid_changes,
    effective_changes,
    get_rejected_changes,
)
from rollbook.registry.students import build_name_swap_update
from rollbook.registry.tables import (
    COURSES,
    CREDITS_CHECK,
    ENROLLMENT_CHANGES,
    ENROLLMENTS,
    STUDENT_LANGUAGES,
    STUDENTS,
)
from rollbook.session import run_steps_concurrently
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Release
from rollbook.sources.sizing import sized_by

MERGED_CHANGES = "merged_enrollment_changes"


@sized_by(ENROLLMENTS, STUDENTS, ENROLLMENT_CHANGES)
def maintain_registry(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the enrollment feed, fix names, and delete inactive students and invalid courses.

    The first run stores the registry with its counts, sorted copies and social handles table. Each
    of the four steps is then published atomically with those tables and the list of pending steps,
    so a restart skips completed steps. A new cycle starts only when the feed has changed. Returns
    the union of the derived tables and the ten largest courses.
    """
    inputs = Inputs(spark, input_dir)
    outputs = RegistryOutputs(spark, output_dir)
    steps = {
        "merge_feed": lambda tables: _merge_feed(
            tables, outputs, inputs.read(ENROLLMENT_CHANGES)
        ),
        "swap_names": lambda tables: _swap_names(tables, outputs),
        "purge_students": lambda tables: purge_students(
            tables, outputs, ~F.col("active")
        ),
        "delete_courses": lambda tables: _delete_courses(tables, outputs),
    }
    if "maintenance_pending" not in outputs.notes:
        _store_registry(inputs, outputs)
    feed_fingerprint = inputs.fingerprint(ENROLLMENT_CHANGES)
    unfinished_steps = outputs.notes.get("maintenance_pending")
    if (
        not unfinished_steps
        and outputs.notes.get("maintained_feed") != feed_fingerprint
    ):
        outputs.publish(
            maintained_feed=feed_fingerprint, maintenance_pending=list(steps)
        )
    while pending_steps := outputs.notes["maintenance_pending"]:
        steps[pending_steps[0]](Inputs(spark, str(outputs.folder)))
        outputs.publish(maintenance_pending=pending_steps[1:])
    return _collect_derived_rows(outputs)


def _store_registry(inputs: Inputs, outputs: RegistryOutputs) -> None:
    specs = (STUDENTS, COURSES, STUDENT_LANGUAGES)
    other_tables = {
        spec.name: conform_to_schema(inputs.read(spec), spec) for spec in specs
    }
    deduplicated = deduplicate_with_counts(inputs.read(ENROLLMENTS), ENROLLMENTS)
    validated = deduplicated.withColumn(
        "reason", first_violated_rule(row_rules(ENROLLMENTS))
    )
    run_steps_concurrently(
        outputs.spark,
        partial(write_judged, outputs, ENROLLMENTS, validated),
        partial(outputs.write_all, other_tables),
    )
    outputs.note_clean_enrollments()
    counts = {
        count: count.count(outputs.read(ENROLLMENTS.name)) for count in BASE_COUNTS
    }
    run_steps_concurrently(
        outputs.spark,
        partial(
            write_headline_counts, outputs, counts, outputs.stamp(ENROLLMENTS.name)
        ),
        partial(outputs.rebuild, ENROLLMENTS_BY_COURSE, STUDENTS_BY_NAME, SOCIALS),
    )


def _merge_feed(tables: Inputs, outputs: RegistryOutputs, feed: DataFrame) -> None:
    enrollments = tables.read(ENROLLMENTS)

    def rewrite_enrollments(changes: DataFrame) -> None:
        deleted, inserted = (
            changes.filter(F.col("delta") == delta).select(*KEY) for delta in (-1, 1)
        )
        outputs.write(
            ENROLLMENTS.name, exclude_keys(enrollments, deleted).unionByName(inserted)
        )
        if has_clean_enrollments(tables.release):
            outputs.note_clean_enrollments()
        outputs.follow_enrollments(tables, changes)

    net_changes = effective_changes(
        outputs, MERGED_CHANGES, enrollments, get_valid_changes(feed)
    )
    apply_net_changes(outputs, MERGED_CHANGES, net_changes, rewrite_enrollments)
    outputs.write(
        quarantine_table_name(ENROLLMENT_CHANGES.name), get_rejected_changes(feed)
    )


def _swap_names(tables: Inputs, outputs: RegistryOutputs) -> None:
    swapped = apply_update(tables.read(STUDENTS), build_name_swap_update())
    outputs.write(STUDENTS.name, conform_to_schema(swapped, STUDENTS))


def _delete_courses(tables: Inputs, outputs: RegistryOutputs) -> None:
    delete_with_enrollments(tables, outputs, COURSES, breaks(CREDITS_CHECK))


def _collect_derived_rows(release: Release) -> DataFrame:
    top_courses = top_rows(
        release.read(PER_COURSE.name), [F.desc("total"), "course_id"], 10
    )
    tables = {
        "top_courses": top_courses,
        ENROLLMENTS_BY_COURSE.name: release.read(ENROLLMENTS_BY_COURSE.name),
        STUDENTS_BY_NAME.name: release.read(STUDENTS_BY_NAME.name),
        SOCIALS.name: release.read(SOCIALS.name),
    }
    counts = union_headline_counts(release).withColumnRenamed(
        "count_name", "table_name"
    )
    labeled_tables = [
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    ]
    return union_all([counts, *labeled_tables]).select(
        "table_name", *KEY, "full_name", "total"
    )
