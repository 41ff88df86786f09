"""Student reports: course and credit load rankings per term, and latest enrollments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.terms import term_at, term_index
from rollbook.operators.joins import lookup
from rollbook.operators.ranking import with_dense_rank
from rollbook.registry.counts import PER_STUDENT_TERM, get_current_counts
from rollbook.registry.enrollments import valid_enrollments, well_formed
from rollbook.registry.students import student_names
from rollbook.registry.tables import COURSES, CREDIT_RANGE, ENROLLMENTS, STUDENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.sizing import sized_by


@sized_by(ENROLLMENTS, STUDENTS)
def report_load_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank students by course load in each term and include their previous load."""
    inputs = Inputs(spark, input_dir)
    course_loads = get_current_counts(inputs, [PER_STUDENT_TERM])[PER_STUDENT_TERM]
    return load_ranking(course_loads, inputs.read(STUDENTS)).drop("student_id")


def load_ranking(course_loads: DataFrame, students: DataFrame) -> DataFrame:
    """Rank ``course_loads`` for the given students only, sorted by term and rank.

    The previous load comes from the student's previous enrolled term and defaults to 0.
    ``student_id`` is the final sort key to avoid skew: a term has few distinct ranks, and rows with
    equal sort keys cannot be split across tasks.
    """
    renamed = course_loads.withColumnRenamed(PER_STUDENT_TERM.total, "courses_enrolled")
    with_previous = renamed.withColumn(
        "previous_load", _previous_term_value("courses_enrolled")
    )
    with_names = with_previous.join(student_names(students), "student_id")
    ranked = with_dense_rank(with_names, ["term"], "courses_enrolled", "load_rank")
    return ranked.orderBy("term", "load_rank", "student_id").select(
        "student_id",
        "full_name",
        "term",
        "courses_enrolled",
        "load_rank",
        "previous_load",
    )


@sized_by(ENROLLMENTS, STUDENTS)
def credit_load_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank students by credits within their program and term and include their previous credits.

    Unknown courses and courses with out-of-range credits are excluded.
    """
    inputs = Inputs(spark, input_dir)
    valid_courses = inputs.read(COURSES).filter(F.col("credits").between(*CREDIT_RANGE))
    joined = lookup(
        valid_enrollments(inputs.read(ENROLLMENTS)), valid_courses, "course_id", "inner"
    )
    totals = (
        joined.groupBy("student_id", "term")
        .agg(F.sum("credits").alias("total_credits"))
        .withColumn("previous_credits", _previous_term_value("total_credits"))
        .join(inputs.read(STUDENTS).select("student_id", "program_id"), "student_id")
    )
    return with_dense_rank(
        totals, ["program_id", "term"], "total_credits", "credit_rank"
    ).select(
        "student_id",
        "term",
        "program_id",
        "total_credits",
        "credit_rank",
        "previous_credits",
    )


@sized_by(ENROLLMENTS, STUDENTS)
def report_latest_enrollment(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every course that each student took in their most recent term."""
    inputs = Inputs(spark, input_dir)
    enrollments = well_formed(inputs.read(ENROLLMENTS))
    return latest_enrollment(enrollments, inputs.read(STUDENTS), inputs.read(COURSES))


def latest_enrollment(
    enrollments: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Return student and course names for each student's latest-term well-formed ``enrollments``.

    The latest term is determined before unknown courses are dropped. A single scan aggregates the
    latest term per student and course, which deduplicates rows and avoids skew from students with
    many enrollments. That shuffle is reused for both the student's latest term and its rows.

    If the enrollments are already deduplicated, ``loads`` (the count per student and term) can be
    passed to supply the latest terms, so the enrollments are joined without being aggregated.
    """
    if loads is None:
        grouped = enrollments.groupBy("student_id", "course_id")
        candidates = student_terms = grouped.agg(
            F.max(term_index("term")).alias("last")
        )
    else:
        candidates = enrollments.select(
            "student_id", "course_id", term_index("term").alias("last")
        )
        student_terms = loads.select("student_id", term_index("term").alias("last"))
    latest_terms = student_terms.groupBy("student_id").agg(F.max("last").alias("last"))
    with_names = latest_terms.join(student_names(students), "student_id")
    latest = lookup(candidates, with_names, ["student_id", "last"], "inner")
    return lookup(latest, courses, "course_id", "inner").select(
        "full_name", "course_name", term_at(F.col("last")).alias("term")
    )


def _previous_term_value(column: str) -> Column:
    """Return ``column`` from the student's previous enrolled term, or 0 if there is none.

    Assumes at most one row per student and term.
    """
    return F.lag(column, default=0).over(
        Window.partitionBy("student_id").orderBy("term")
    )
