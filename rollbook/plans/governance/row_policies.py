"""Reports restricted to active students by a row-level security policy."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.joins import lookup
from rollbook.operators.policies import FLAG_IS_SET
from rollbook.plans.reporting.student_reports import load_ranking
from rollbook.registry.counts import PER_STUDENT_TERM
from rollbook.registry.enrollments import valid_enrollments
from rollbook.registry.students import student_names
from rollbook.registry.tables import COURSES, ENROLLMENTS, STUDENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.sizing import sized_by

ACTIVE_STUDENTS_ONLY = {STUDENTS.name: FLAG_IS_SET.on("active")}


@sized_by(ENROLLMENTS, STUDENTS)
def row_policy_load_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the standard course load ranking, applying the row policy before ranks are assigned."""
    inputs = Inputs(spark, input_dir, ACTIVE_STUDENTS_ONLY)
    course_loads = PER_STUDENT_TERM.count(valid_enrollments(inputs.read(ENROLLMENTS)))
    return load_ranking(course_loads, inputs.read(STUDENTS)).select(
        "student_id",
        "term",
        "full_name",
        "courses_enrolled",
        "load_rank",
        "previous_load",
    )


@sized_by(ENROLLMENTS, STUDENTS)
def row_policy_rosters(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the students visible under the row policy for each course and term."""
    inputs = Inputs(spark, input_dir, ACTIVE_STUDENTS_ONLY)
    enrollments = valid_enrollments(inputs.read(ENROLLMENTS))
    with_names = lookup(
        enrollments, student_names(inputs.read(STUDENTS)), "student_id", "inner"
    )
    rosters = lookup(with_names, inputs.read(COURSES), "course_id", "inner")
    return rosters.select("course_id", "term", "student_id", "course_name", "full_name")
