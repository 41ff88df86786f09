"""Delete jobs and their foreign key actions: cascade, set null and restrict."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.terms import stored_term
from rollbook.functions.text import contains_text
from rollbook.operators.constraints import breaks
from rollbook.operators.deletes import (
    clear_references,
    delete_where,
    find_referenced_keys,
)
from rollbook.operators.joins import salted_lookup, bloom_prefilter, union_all
from rollbook.operators.loading import conform_to_schema
from rollbook.registry.cascades import (
    DELETED_ENROLLMENTS,
    delete_with_enrollments,
    purge_students,
)
from rollbook.registry.counts import HEADLINE_COUNTS, PER_STUDENT_TERM, ensure_counts
from rollbook.registry.derived import RegistryOutputs
from rollbook.registry.enrollments import KEY, well_formed
from rollbook.registry.tables import (
    CONTACTS,
    COURSES,
    CREDITS_CHECK,
    ENROLLMENT_CHANGES,
    ENROLLMENTS,
    PROGRAMS,
    RETIRED_PROGRAM_MARK,
    STUDENT_LANGUAGES,
    STUDENTS,
)
from rollbook.sources.inputs import Inputs
from rollbook.sources.sizing import sized_by


@sized_by(ENROLLMENTS, ENROLLMENT_CHANGES)
def delete_enrollments_by_key(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete enrollments matching a delete key in the change feed, and return the rest unchanged.

    Term matching ignores case and padding. Keys that contain a null never match.
    """
    inputs = Inputs(spark, input_dir)
    outputs = RegistryOutputs(spark, output_dir)
    term_key = stored_term("term").alias("term_key")
    deletes = inputs.read(ENROLLMENT_CHANGES).filter(F.col("change_kind") == "delete")
    join_keys = deletes.select("student_id", "course_id", term_key).distinct()
    enrollments = inputs.read(ENROLLMENTS).select("*", term_key)
    remaining = salted_lookup(enrollments, join_keys, join_keys.columns, "left_anti")
    outputs.write(ENROLLMENTS.name, remaining.select(*KEY))
    delete_keys = join_keys.toDF(*KEY)
    deleted = (
        bloom_prefilter(well_formed(inputs.read(ENROLLMENTS)), delete_keys)
        .distinct()
        .join(delete_keys, list(KEY))
    )
    outputs.follow_enrollments(inputs, deleted.withColumn("delta", F.lit(-1)))
    outputs.publish()
    return outputs.read(ENROLLMENTS.name)


@sized_by(ENROLLMENTS, STUDENTS, STUDENT_LANGUAGES)
def delete_students_cascade(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete inactive students, cascading to their enrollments, languages and social handles.

    All tables are published atomically, so readers never see rows orphaned by this delete.
    Returns the remaining row count per table and student.
    """
    outputs = RegistryOutputs(spark, output_dir)
    purge_students(Inputs(spark, input_dir), outputs, ~F.col("active"))
    outputs.publish()
    remaining = union_all(
        outputs.read(spec.name).select(
            F.lit(spec.name).alias("table_name"), "student_id"
        )
        for spec in (STUDENTS, ENROLLMENTS, STUDENT_LANGUAGES)
    )
    return remaining.groupBy("table_name", "student_id").agg(
        F.count("*").alias("rows_left")
    )


@sized_by(ENROLLMENTS)
def delete_courses_cascade(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete courses with invalid credits and their enrollments, and report course load changes.

    Publishes ``courses``, the unchanged ``enrollments`` of the remaining courses, the removed
    enrollments as ``enrollments_deleted``, and the three count tables, decremented to match. Count
    tables missing from both the input and output directories are computed first.
    """
    inputs = Inputs(spark, input_dir)
    outputs = RegistryOutputs(spark, output_dir)
    has_invalid_credits = breaks(CREDITS_CHECK)
    ensure_counts(inputs, outputs, HEADLINE_COUNTS)
    deltas = delete_with_enrollments(inputs, outputs, COURSES, has_invalid_credits)
    invalid_courses = (
        inputs.read(COURSES).filter(has_invalid_credits).select("course_id")
    )
    deleted = salted_lookup(
        inputs.read(ENROLLMENTS), invalid_courses, ["course_id"], "left_semi"
    )
    outputs.write(DELETED_ENROLLMENTS, deleted)
    outputs.publish()
    course_loads = union_all([outputs.read(PER_STUDENT_TERM.name), deltas]).fillna(
        0, ["total_courses"]
    )
    return course_loads.groupBy("student_id", "term").agg(
        F.count("delta").alias("removed"), F.sum("total_courses").alias("total_courses")
    )


def delete_programs_set_null(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete retired programs and set their students' ``program_id`` to null."""
    inputs = Inputs(spark, input_dir)
    outputs = RegistryOutputs(spark, output_dir)
    programs = inputs.read(PROGRAMS)
    retired_ids = programs.filter(_is_retired()).select("program_id")
    students = clear_references(inputs.read(STUDENTS), retired_ids)
    outputs.write_all(
        {
            PROGRAMS.name: delete_where(programs, _is_retired()),
            STUDENTS.name: conform_to_schema(students, STUDENTS),
        }
    )
    outputs.publish()
    return students.select("student_id", "program_id", "cleared")


def blocked_key_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the contacts without a phone and the retired programs that students still reference.

    Deleting those contacts or changing those programs' ids is blocked until the students are
    reassigned.
    """
    inputs = Inputs(spark, input_dir)
    students = inputs.read(STUDENTS)
    conditions = {CONTACTS: F.isnull("phone"), PROGRAMS: _is_retired()}
    return union_all(
        find_referenced_keys(
            inputs.read(spec).filter(condition).select(spec.id_column), students
        ).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id_column).alias("key_id"),
            "referencing_rows",
        )
        for spec, condition in conditions.items()
    )


def _is_retired() -> Column:
    return contains_text("program_name", RETIRED_PROGRAM_MARK)
