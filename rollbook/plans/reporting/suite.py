"""The full reporting suite as a single resumable job."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import union_all
from rollbook.plans.reporting.course_reports import (
    REPORT_TERMS,
    class_sizes,
    course_by_term,
    term_column,
)
from rollbook.plans.reporting.student_reports import latest_enrollment, load_ranking
from rollbook.registry.counts import (
    HEADLINE_COUNTS,
    PER_CLASS,
    PER_COURSE,
    PER_STUDENT_TERM,
    PER_TERM,
    write_counts,
)
from rollbook.registry.derived import write_report
from rollbook.registry.enrollments import valid_enrollments
from rollbook.registry.tables import COURSES, ENROLLMENTS, STUDENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs, Release
from rollbook.sources.scratch import materialize
from rollbook.sources.sizing import sized_by

_VALID_ENROLLMENTS = "valid_enrollments"
_COUNTS_BY_NAME = {count.name: count for count in HEADLINE_COUNTS}


@sized_by(ENROLLMENTS, STUDENTS)
def run_reporting_suite(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three counts and three reports, and return each table's row count and total.

    Each table is published as soon as it is written, along with a checkpoint of the pending steps.
    A run that finds pending steps for the same input resumes from there. Any other run starts from
    scratch and overwrites every table.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    steps = _build_report_steps(inputs, outputs)
    enrollments_fingerprint = inputs.fingerprint(ENROLLMENTS)
    input_fingerprint = (
        f"{enrollments_fingerprint} {inputs.fingerprint(STUDENTS, COURSES)}"
    )
    is_same_input = outputs.notes.get("suite_input") == input_fingerprint
    pending = (is_same_input and outputs.notes["suite_pending"]) or list(steps)
    while pending:
        name, *pending = pending
        df = steps[name]()
        if name in _COUNTS_BY_NAME:
            write_counts(outputs, {_COUNTS_BY_NAME[name]: df}, enrollments_fingerprint)
        else:
            write_report(outputs, name, df)
        outputs.publish(suite_input=input_fingerprint, suite_pending=pending)
    return _compute_output_metrics(outputs)


def _build_report_steps(
    inputs: Inputs, release: Release
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each table, in execution order.

    The export is cleaned once, then aggregated once by course and once by student. Later steps
    reuse those aggregates; only the latest enrollment report rereads the row-level data.
    """
    students = inputs.read(STUDENTS)
    courses = inputs.read(COURSES)
    read_valid = partial(release.read, _VALID_ENROLLMENTS)
    read_loads = partial(release.read, PER_STUDENT_TERM.name)
    get_class_counts = cache(
        lambda: materialize(class_sizes(read_valid(), REPORT_TERMS))
    )
    return {
        _VALID_ENROLLMENTS: lambda: valid_enrollments(inputs.read(ENROLLMENTS)),
        PER_COURSE.name: lambda: PER_COURSE.roll_up(PER_CLASS, get_class_counts()),
        PER_STUDENT_TERM.name: lambda: PER_STUDENT_TERM.count(read_valid()),
        PER_TERM.name: lambda: PER_TERM.roll_up(PER_STUDENT_TERM, read_loads()),
        "load_ranking": lambda: load_ranking(read_loads(), students).drop("student_id"),
        "course_by_term": lambda: course_by_term(
            get_class_counts(), courses, REPORT_TERMS, counted=True
        ),
        "latest_enrollment": lambda: latest_enrollment(
            read_valid(), students, courses, read_loads()
        ),
    }


def _compute_output_metrics(release: Release) -> DataFrame:
    enrollments_per_row = {
        **{count.name: F.col(count.total) for count in HEADLINE_COUNTS},
        "load_ranking": F.col("courses_enrolled"),
        "course_by_term": sum(F.col(term_column(term)) for term in REPORT_TERMS),
        "latest_enrollment": F.lit(1),
    }
    return union_all(
        release.read(name).agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(enrollment_count), F.lit(0)).alias("total"),
        )
        for name, enrollment_count in enrollments_per_row.items()
    )
