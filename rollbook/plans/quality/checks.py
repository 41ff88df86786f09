"""Constraint violation reports, one per type of declared constraint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.constraints import (
    find_invalid_keys,
    breaks,
    find_missing_values,
    find_orphans,
    type_violation,
    with_duplicate_count,
)
from rollbook.operators.joins import union_all
from rollbook.registry.tables import (
    APP_EVENT_WRITES,
    APPLICATIONS,
    CONTACTS,
    ENROLLMENTS,
    PROGRAMS,
    REGISTRY,
    STUDENT_LANGUAGES,
    STUDENTS,
)
from rollbook.session import run_concurrently
from rollbook.sources.inputs import Inputs
from rollbook.sources.sizing import sized_by
from rollbook.spec import ForeignKey

# Maps each free-text form field to its target column in the registry.
FORM_FIELD_TARGETS = {
    "first_name": STUDENTS["first_name"],
    "last_name": STUDENTS["last_name"],
    "email": STUDENTS["email"],
    "phone": CONTACTS["phone"],
    "age_text": STUDENTS["age"],
    "program_name": PROGRAMS["program_name"],
}


def check_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find form fields that violate the type, range or length of their target column."""
    applications = Inputs(spark, input_dir).read(APPLICATIONS)
    field_checks = [
        F.struct(
            F.lit(column).alias("column_name"),
            type_violation(column, target).alias("problem"),
        )
        for column, target in FORM_FIELD_TARGETS.items()
    ]
    check_results = applications.select(
        "application_id", F.inline(F.array(*field_checks))
    )
    return check_results.filter(F.isnotnull("problem")).distinct()


def check_required_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find nulls in required columns, one row per input row and column. Blank strings pass."""
    inputs = Inputs(spark, input_dir)
    return union_all(
        find_missing_values(inputs.read(spec), spec).select(
            F.lit(spec.name).alias("table_name"),
            "column_name",
            F.col(spec.id_column).alias("row_id"),
        )
        for spec in REGISTRY
    )


def check_row_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find rows that violate check constraints on age, credits, term format and JSON payloads."""
    inputs = Inputs(spark, input_dir)
    return union_all(
        inputs.read(spec)
        .filter(breaks(check))
        .select(
            F.lit(check.name).alias("rule_name"),
            F.col(spec.id_column).alias("row_id"),
            F.col(check.column).cast("string").alias("bad_value"),
        )
        for spec in (*REGISTRY, APP_EVENT_WRITES)
        for check in spec.checks
    )


@sized_by(ENROLLMENTS, STUDENT_LANGUAGES)
def check_primary_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find enrollment and language primary keys that contain a null or are duplicated."""
    inputs = Inputs(spark, input_dir)
    invalid_keys = union_all(
        find_invalid_keys(inputs.read(spec), spec)
        .withColumnRenamed(spec.key[-1], "key_text")
        .withColumn("table_name", F.lit(spec.name))
        for spec in (ENROLLMENTS, STUDENT_LANGUAGES)
    )
    return invalid_keys.select(
        "table_name", "student_id", "course_id", "key_text", "row_count", "problem"
    )


def check_unique_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all rows that violate a unique constraint. Multiple nulls count as duplicates."""
    inputs = Inputs(spark, input_dir)
    return union_all(
        with_duplicate_count(inputs.read(spec), spec[column])
        .filter(F.isnotnull("sharing_rows"))
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id_column).alias("row_id"),
            "compared_value",
            "sharing_rows",
        )
        for spec in REGISTRY
        for column in spec.unique
    )


@sized_by(*REGISTRY)
def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orphaned references, one row per child row and foreign key. Null keys are allowed."""
    tables = Inputs(spark, input_dir).read_all(*REGISTRY)

    def find_violations(reference: tuple[str, ForeignKey]) -> DataFrame:
        child, fk = reference
        return find_orphans(tables[child], fk, tables[fk.parent]).select(
            F.lit(child).alias("table_name"),
            F.lit(fk.column).alias("column_name"),
            "student_id",
            F.col(fk.column).alias("missing_id"),
        )

    references = [(spec.name, fk) for spec in REGISTRY for fk in spec.foreign_keys]
    return union_all(run_concurrently(spark, find_violations, references))
