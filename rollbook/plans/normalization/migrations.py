"""Schema migrations for the student and course tables."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.text import split_surname, upper_case
from rollbook.operators.constraints import any_of, breaks
from rollbook.operators.loading import conform_to_schema
from rollbook.operators.ordered import number_rows
from rollbook.registry.derived import SOCIALS, WITHOUT_SOCIALS, write_derived_tables
from rollbook.registry.identity import identity_note_key, last_identity
from rollbook.registry.tables import COURSES, FIRST_CODE, MIGRATED_COURSES, STUDENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs


def migrate_courses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rename ``credits`` to ``credits_ects``, revalidate it, and assign user-facing course codes.

    No course is dropped. Publishes ``migrated_courses``, the rows violating its check constraint as
    ``migrated_courses_violations``, and the counters ``last_course_id`` and ``next_course_code``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    renamed = inputs.read(COURSES).withColumnRenamed("credits", "credits_ects")
    with_codes, next_code = number_rows(
        renamed, COURSES.key, "course_code", start=FIRST_CODE
    )
    migrated = conform_to_schema(with_codes, MIGRATED_COURSES)
    violates_check = any_of(breaks(check) for check in MIGRATED_COURSES.checks)
    outputs.write_all(
        {
            MIGRATED_COURSES.name: migrated,
            "migrated_courses_violations": migrated.filter(violates_check),
        }
    )
    outputs.notes[identity_note_key(COURSES)] = last_identity(inputs, COURSES)
    outputs.publish(next_course_code=next_code)
    return outputs.read(MIGRATED_COURSES.name).withColumn(
        "breaks_check", violates_check
    )


def split_student_socials(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move the sparse social handle columns to ``student_socials`` and return that table.

    The other columns go to ``students_without_socials``; a left join restores the input.
    """
    outputs = Outputs(spark, output_dir)
    write_derived_tables(Inputs(spark, input_dir), outputs, SOCIALS, WITHOUT_SOCIALS)
    outputs.publish()
    return outputs.read(SOCIALS.name)


def split_surnames(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each student's given name, paternal surname and maternal surname in uppercase."""
    paternal, maternal = split_surname(upper_case("last_name"))
    return (
        Inputs(spark, input_dir)
        .read(STUDENTS)
        .select(
            "student_id",
            upper_case("first_name").alias("given_name"),
            paternal.alias("paternal_surname"),
            maternal.alias("maternal_surname"),
        )
    )
