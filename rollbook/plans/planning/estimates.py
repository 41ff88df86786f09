"""Approximate statistics from mergeable sketches, whose size doesn't grow with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.terms import term_year
from rollbook.operators.joins import union_all
from rollbook.operators.sketches import frequent_values
from rollbook.registry.counts import PER_CLASS
from rollbook.registry.enrollments import valid_enrollments, well_formed
from rollbook.registry.tables import ENROLLMENTS, STUDENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.sizing import sized_by

# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_students_per_program(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each program's distinct enrolled students per year and overall (null year).

    Students span several years, so yearly distinct counts are not additive. The overall count
    comes from merging the yearly HyperLogLog sketches.
    """
    inputs = Inputs(spark, input_dir)
    enrolled = well_formed(inputs.read(ENROLLMENTS))
    student_years = enrolled.select(
        "student_id", term_year("term").alias("term_year")
    ).distinct()
    yearly = (
        student_years.join(inputs.read(STUDENTS), "student_id")
        .groupBy("program_id", "term_year")
        .agg(F.hll_sketch_agg("student_id", HLL_PRECISION).alias("sketch"))
    )
    overall = yearly.groupBy("program_id").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return union_all([yearly, overall]).select(
        "program_id",
        "term_year",
        F.hll_sketch_estimate("sketch").alias("student_count"),
    )


@sized_by(ENROLLMENTS)
def approx_class_size_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentiles of each term's class sizes."""
    class_counts = PER_CLASS.count(
        valid_enrollments(Inputs(spark, input_dir).read(ENROLLMENTS))
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    size_quantiles = F.percentile_approx(
        "total", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return class_counts.groupBy("term").agg(
        F.count("*").alias("class_count"),
        *[size_quantiles[index].alias(name) for index, name in enumerate(quantiles)],
    )


def approx_frequent_courses(
    spark: SparkSession, input_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the courses with at least ``min_share`` of the raw export's rows, in a single scan."""
    enrollments = Inputs(spark, input_dir).read(ENROLLMENTS)
    return frequent_values(enrollments, "course_id", min_share)
