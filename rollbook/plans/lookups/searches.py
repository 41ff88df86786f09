"""Find students by id, or by surname, email or full name, ignoring case and padding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_text, normalize_non_empty, full_name
from rollbook.operators.joins import lookup, bloom_prefilter
from rollbook.operators.ranking import top_per_group
from rollbook.registry.students import student_names
from rollbook.registry.tables import APPLICATIONS, ENROLLMENT_CHANGES, STUDENTS
from rollbook.sources.inputs import Inputs


def find_students_by_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the full name of every student referenced in the enrollment change feed."""
    inputs = Inputs(spark, input_dir)
    return lookup_names_by_id(inputs.read(STUDENTS), inputs.read(ENROLLMENT_CHANGES))


def lookup_names_by_id(students: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return each distinct non-null ``student_id`` requested, with a ``found`` flag and name."""
    ids = lookup_keys.select("student_id").dropna().distinct()
    names = student_names(bloom_prefilter(students, ids)).withColumn(
        "found", F.lit(True)
    )
    joined = ids.join(names, "student_id", "left").fillna(False, ["found"])
    return joined.select("student_id", "found", "full_name")


def find_students_by_surname(
    spark: SparkSession, input_dir: str, *, surname: str = "Quelmán"
) -> DataFrame:
    """Find the students whose entire last name is ``surname``. Matching is accent-sensitive."""
    students = Inputs(spark, input_dir).read(STUDENTS)
    return student_names(
        students.filter(normalize_text("last_name") == normalize_text(F.lit(surname)))
    )


def find_students_by_email(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find already registered applicants: students whose email appears on an admission form."""
    inputs = Inputs(spark, input_dir)
    applicant_emails = (
        inputs.read(APPLICATIONS)
        .select(normalize_non_empty("email").alias("email"))
        .distinct()
    )
    students = inputs.read(STUDENTS).select(
        "student_id",
        normalize_text("email").alias("email"),
        "first_name",
        "last_name",
        "program_id",
    )
    return lookup(students, applicant_emails, "email", "left_semi")


def find_students_by_full_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the forms whose full name matches a student registered under a different email.

    Common names match many students, so each form gets a match count and the lowest id, not a list.
    Students with the form's own email are excluded. Null or blank emails never compare equal.
    """
    inputs = Inputs(spark, input_dir)
    keys = normalize_text(full_name()).alias("name_key"), normalize_non_empty(
        "email"
    ).alias("email_key")
    name_email_stats = (
        inputs.read(STUDENTS)
        .groupBy(*keys)
        .agg(F.count("*").alias("own"), F.min("student_id").alias("own_first"))
    )
    name_counts = name_email_stats.groupBy("name_key").agg(
        F.sum("own").alias("bearers")
    )
    # If a name's lowest id has the form's email, fall back to the lowest id with another email.
    lowest_ids = (
        top_per_group(name_email_stats, ["name_key"], ["own_first"], 2)
        .groupBy("name_key")
        .agg(F.min("own_first").alias("first"), F.max("own_first").alias("second"))
    )
    forms = inputs.read(APPLICATIONS).select("application_id", *keys).distinct()
    matched_forms = lookup(
        forms, name_counts.join(lowest_ids, "name_key"), "name_key", "inner"
    )
    match_count = F.col("bearers") - F.coalesce("own", F.lit(0))
    first_student_id = F.when(
        F.col("first") == F.col("own_first"), F.col("second")
    ).otherwise(F.col("first"))
    return (
        lookup(matched_forms, name_email_stats, ["name_key", "email_key"])
        .filter(match_count > 0)
        .select("application_id", "name_key", match_count, first_student_id)
        .toDF("application_id", "name_key", "namesakes", "first_student_id")
    )
