"""Term-over-term program enrollment trends and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.registry.counts import PER_STUDENT_TERM
from rollbook.registry.enrollments import valid_enrollments, well_formed
from rollbook.registry.tables import ENROLLMENTS, PROGRAMS, STUDENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.sizing import sized_by


@sized_by(ENROLLMENTS, STUDENTS)
def program_occupancy_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count enrollments and students per program and term, with the previous term's enrollments."""
    inputs = Inputs(spark, input_dir)
    course_loads = PER_STUDENT_TERM.count(valid_enrollments(inputs.read(ENROLLMENTS)))
    term_window = Window.partitionBy("program_id").orderBy("term")
    return (
        course_loads.join(inputs.read(STUDENTS), "student_id")
        .groupBy("program_id", "term")
        .agg(
            F.sum("total_courses").alias("total_enrollments"),
            F.count("*").alias("student_count"),
        )
        .join(inputs.read(PROGRAMS), "program_id", "left")
        .select(
            "program_id", "term", "program_name", "total_enrollments", "student_count"
        )
        .withColumn(
            "previous_enrollments",
            F.lag("total_enrollments", default=0).over(term_window),
        )
    )


@sized_by(ENROLLMENTS)
def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each entry cohort, count the students enrolled in each term and those last seen in it."""
    enrollments = well_formed(Inputs(spark, input_dir).read(ENROLLMENTS))
    student_window = Window.partitionBy("student_id")
    student_terms = (
        enrollments.select("student_id", "term")
        .distinct()
        .withColumn("first_term", F.min("term").over(student_window))
        .withColumn("is_last", F.col("term") == F.max("term").over(student_window))
    )
    counts = student_terms.groupBy("first_term", "term").agg(
        F.count("*").alias("student_count"),
        F.count_if("is_last").alias("last_seen_count"),
    )
    cohort_size = F.sum("last_seen_count").over(Window.partitionBy("first_term"))
    return counts.select(
        "first_term",
        "term",
        cohort_size.alias("cohort_size"),
        "student_count",
        "last_seen_count",
    )
