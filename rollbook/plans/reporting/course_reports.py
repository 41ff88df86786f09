"""Course reports: top courses, retakes, and enrollment counts pivoted by term."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.terms import parse_term
from rollbook.functions.text import alphabetical_sort_key
from rollbook.operators.joins import bounded_lookup
from rollbook.operators.ranking import top_per_group, top_rows
from rollbook.registry.counts import PER_CLASS, PER_COURSE, PER_TERM, get_current_counts
from rollbook.registry.derived import write_report
from rollbook.registry.enrollments import valid_enrollments, well_formed
from rollbook.registry.tables import COURSES, ENROLLMENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs, get_partition_values
from rollbook.sources.scratch import materialize
from rollbook.sources.sizing import sized_by

REPORT_TERMS = ("24S1", "24S2", "25S1")


@sized_by(ENROLLMENTS)
def top_courses(spark: SparkSession, input_dir: str, *, count: int = 10) -> DataFrame:
    """List the courses with the most enrollments, breaking ties by lowest course id.

    Skips the enrollments scan if ``per_course`` in the input directory is up to date.
    """
    inputs = Inputs(spark, input_dir)
    totals = get_current_counts(inputs, [PER_COURSE])[PER_COURSE]
    top_ranked = top_rows(totals, [F.desc("total"), "course_id"], count)
    with_names = bounded_lookup(top_ranked, inputs.read(COURSES), "course_id")
    return with_names.select("place", "course_id", "course_name", "total")


@sized_by(ENROLLMENTS)
def top_courses_per_term(
    spark: SparkSession, input_dir: str, *, count: int = 10
) -> DataFrame:
    """List each term's largest courses with their share of the term's enrollments."""
    inputs = Inputs(spark, input_dir)
    class_counts = materialize(
        PER_CLASS.count(valid_enrollments(inputs.read(ENROLLMENTS)))
    )
    top_ranked = top_per_group(
        class_counts, ["term"], [F.desc("total"), "course_id"], count
    )
    share = (F.col("total") / F.col(PER_TERM.total)).alias("term_share")
    return (
        bounded_lookup(top_ranked, inputs.read(COURSES), "course_id")
        .join(PER_TERM.roll_up(PER_CLASS, class_counts), "term")
        .select("term", "place", "course_id", "course_name", "total", share)
    )


@sized_by(ENROLLMENTS)
def course_retakes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each course's distinct students, and how many of them took it in multiple terms.

    The stored per-course count includes a student once per term; this report shows how much of
    that count comes from retakes.
    """
    enrollments = valid_enrollments(Inputs(spark, input_dir).read(ENROLLMENTS))
    attempts = enrollments.groupBy("course_id", "student_id").agg(
        F.count("*").alias("attempts")
    )
    return attempts.groupBy("course_id").agg(
        F.count("*").alias("student_count"),
        F.count_if(F.col("attempts") > 1).alias("retaking_students"),
        F.max("attempts").alias("most_attempts"),
    )


@sized_by(ENROLLMENTS)
def report_course_by_term(
    spark: SparkSession, input_dir: str, *, terms: Sequence[str] = REPORT_TERMS
) -> DataFrame:
    """Pivot each course's enrollment counts on the given terms, sorted by course name."""
    inputs = Inputs(spark, input_dir)
    return course_by_term(
        well_formed(inputs.read(ENROLLMENTS)), inputs.read(COURSES), terms
    )


def course_by_term(
    enrollments: DataFrame,
    courses: DataFrame,
    terms: Sequence[str],
    counted: bool = False,
) -> DataFrame:
    """Return one zero-filled count column per term for each course in well-formed ``enrollments``.

    Rows from other terms are only needed to keep their course in the result. They are masked with
    nulls, so each task sends just one per course to the deduplication shuffle. Set ``counted`` to
    skip that shuffle when the input is already aggregated by :func:`class_sizes`.
    """
    terms = [parse_term(term) for term in terms]
    if counted:
        df, weight = enrollments, F.col(PER_CLASS.total)
    else:
        df, weight = _mask_other_terms(enrollments, terms).distinct(), F.lit(1)
    term_counts = [
        F.coalesce(F.sum(F.when(F.col("term") == term, weight)), F.lit(0)).alias(
            term_column(term)
        )
        for term in terms
    ]
    return (
        df.groupBy("course_id")
        .agg(*term_counts)
        .join(courses, "course_id")
        .orderBy(alphabetical_sort_key("course_name"), "course_id")
        .select("course_name", *map(term_column, terms))
    )


def class_sizes(enrollments: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Count valid ``enrollments`` by course and term, grouping terms not in ``terms`` as null."""
    return PER_CLASS.count(
        _mask_other_terms(enrollments, [parse_term(term) for term in terms])
    )


@sized_by(ENROLLMENTS)
def report_course_by_all_terms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``course_by_all_terms``, with a column for each term that has enrollments.

    Cells without enrollments are null. Since the schema varies, the result is returned unpivoted.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    class_counts = materialize(
        PER_CLASS.count(valid_enrollments(inputs.read(ENROLLMENTS)))
    )
    terms = get_partition_values(class_counts, "term")
    columns = [term_column(term) for term in terms]
    pivoted = class_counts.groupBy("course_id").pivot("term", terms).sum("total")
    write_report(outputs, "course_by_all_terms", pivoted.toDF("course_id", *columns))
    outputs.publish()

    term_counts = F.array(*columns).cast("array<bigint>")
    unpivoted = outputs.read("course_by_all_terms").select(
        "course_id", F.posexplode(term_counts)
    )
    return unpivoted.select(
        "course_id",
        F.lit(columns).cast("array<string>")[F.col("pos")].alias("column_name"),
        (F.col("pos") + 1).alias("column_position"),
        F.col("col").alias("total"),
    )


def term_column(term: str) -> str:
    """Return the pivot column name for a term."""
    return f"term_{term.lower()}"


def _mask_other_terms(enrollments: DataFrame, terms: list[str]) -> DataFrame:
    in_terms = F.col("term").isin(terms)
    return enrollments.withColumns(
        {c: F.when(in_terms, F.col(c)) for c in ("student_id", "term")}
    )
