"""Parse free-text fields into numbers, timestamps and terms without failing on invalid values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.numbers import parse_integer
from rollbook.functions.terms import is_term, term_semester, term_year
from rollbook.functions.times import parse_timestamp
from rollbook.registry.tables import APPLICATIONS, ENROLLMENTS, STUDENTS
from rollbook.sources.inputs import Inputs


def convert_application_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each application's age and signing timestamp; invalid values become null."""
    applications = Inputs(spark, input_dir).read(APPLICATIONS)
    age_field = STUDENTS["age"]
    parsed = applications.select(
        "application_id",
        parse_integer("age_text", *age_field.value_range)
        .cast(age_field.type)
        .alias("age"),
        parse_timestamp("signed_text").alias("signed_at"),
    )
    return parsed.distinct().select(
        "application_id",
        F.col("application_id").cast("string").alias("id_text"),
        "age",
        "signed_at",
        F.year("signed_at").alias("signed_year"),
    )


def parse_terms(
    spark: SparkSession, input_dir: str, *, today: date = date(2024, 10, 15)
) -> DataFrame:
    """Count rows per distinct raw term value and parse each value into a year and semester."""
    enrollments = Inputs(spark, input_dir).read(ENROLLMENTS)
    raw_term_counts = enrollments.groupBy("term").agg(F.count("*").alias("row_count"))
    valid_term = F.when(is_term("term"), F.col("term"))
    return raw_term_counts.select(
        F.col("term").alias("raw_term"),
        "row_count",
        is_term("term").alias("well_formed"),
        term_year(valid_term).alias("term_year"),
        term_semester(valid_term).alias("semester"),
        (term_year(valid_term) == today.year).alias("in_current_year"),
    )
