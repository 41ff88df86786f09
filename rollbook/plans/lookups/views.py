"""Student views for downstream applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.terms import latest_term
from rollbook.functions.text import normalize_text, full_name
from rollbook.operators.joins import lookup
from rollbook.registry.enrollments import valid_enrollments
from rollbook.registry.tables import (
    CONTACTS,
    ENROLLMENTS,
    PROGRAMS,
    STUDENT_LANGUAGES,
    STUDENTS,
)
from rollbook.sources.inputs import Inputs
from rollbook.sources.sizing import sized_by


def active_student_summary(
    spark: SparkSession, input_dir: str, *, view_name: str = "active_student_summary"
) -> DataFrame:
    """Create and return a temp view of active students without email, contact or social handles."""
    active_students = Inputs(spark, input_dir).read(STUDENTS).filter("active")
    summary = active_students.select(
        "student_id", full_name().alias("full_name"), "age", "program_id"
    )
    summary.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def students_with_program(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every student with their program name, or null if no program matches."""
    inputs = Inputs(spark, input_dir)
    students = inputs.read(STUDENTS).select(
        "student_id", "first_name", "last_name", "program_id"
    )
    return lookup(students, inputs.read(PROGRAMS), "program_id")


@sized_by(ENROLLMENTS, STUDENTS, STUDENT_LANGUAGES, CONTACTS)
def student_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one record per student with program, phone, and language and enrollment aggregates.

    The child tables are first aggregated to one row per student to avoid join fan-out.
    """
    inputs = Inputs(spark, input_dir)
    language_counts = (
        inputs.read(STUDENT_LANGUAGES)
        .groupBy("student_id")
        .agg(F.count_distinct(normalize_text("language_name")).alias("language_count"))
    )
    enrollment_stats = (
        valid_enrollments(inputs.read(ENROLLMENTS))
        .groupBy("student_id")
        .agg(
            F.count("*").alias("enrollment_count"),
            latest_term("term").alias("last_term"),
        )
    )
    students = lookup(inputs.read(STUDENTS), inputs.read(PROGRAMS), "program_id")
    return (
        lookup(students, inputs.read(CONTACTS).drop("email"), "contact_id")
        .select("student_id", full_name().alias("full_name"), "program_name", "phone")
        .join(language_counts, "student_id", "left")
        .join(enrollment_stats, "student_id", "left")
        .fillna(0, ["language_count", "enrollment_count"])
    )
