"""Sorted table copies that act as indexes, and the lookups that use them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.terms import parse_term
from rollbook.functions.text import normalize_text
from rollbook.registry.derived import (
    ENROLLMENTS_BY_COURSE,
    STUDENTS_BY_NAME,
    write_derived_tables,
)
from rollbook.registry.tables import ENROLLMENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs, Release
from rollbook.sources.sizing import sized_by


def write_students_by_name(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``students_by_name``: all student columns, sorted by normalized full name.

    The sort key is stored as ``name_key`` because Parquet data skipping requires a stored column.
    """
    outputs = Outputs(spark, output_dir)
    write_derived_tables(Inputs(spark, input_dir), outputs, STUDENTS_BY_NAME)
    outputs.publish()
    return outputs.read(STUDENTS_BY_NAME.name).select(
        "student_id", "full_name", "name_key"
    )


@sized_by(ENROLLMENTS)
def write_course_term_copy(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``enrollments_by_course``: the valid enrollments, sorted by course and term."""
    outputs = Outputs(spark, output_dir)
    write_derived_tables(Inputs(spark, input_dir), outputs, ENROLLMENTS_BY_COURSE)
    outputs.publish()
    return outputs.read(ENROLLMENTS_BY_COURSE.name)


def lookup_students_by_name(release: Release, name: str) -> DataFrame:
    """Return the students with this full name, using Parquet page skipping on the sorted copy."""
    return release.read(STUDENTS_BY_NAME.name).filter(
        F.col("name_key") == normalize_text(F.lit(name))
    )


def get_class_roster(release: Release, course_id: int, term: str) -> DataFrame:
    """Return the enrollments for a course and term, reading only the sorted copy."""
    in_class = (F.col("course_id") == course_id) & (F.col("term") == parse_term(term))
    return release.read(ENROLLMENTS_BY_COURSE.name).filter(in_class)
