"""Bulk updates to students. Each job publishes ``students`` with ``full_name`` recomputed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.terms import latest_term, parse_term
from rollbook.operators.constraints import ConstraintViolation, any_of, row_rules
from rollbook.operators.loading import conform_to_schema
from rollbook.operators.updates import Update, apply_update, update_or_raise
from rollbook.registry.derived import RegistryOutputs
from rollbook.registry.enrollments import well_formed
from rollbook.registry.students import build_name_swap_update
from rollbook.registry.tables import ENROLLMENTS, STUDENTS
from rollbook.sources.inputs import Inputs


def atomic_age_increment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_up_to_id: int = 5
) -> DataFrame:
    """Increment ages in two atomic updates: ids up to ``first_up_to_id``, then all students.

    An update that would leave an age null or out of range raises and changes nothing. The job
    records the error in the note ``age_errors`` and continues. ``offends`` flags the students who
    would violate a constraint in the second update.
    """
    outputs = RegistryOutputs(spark, output_dir)
    students = (
        Inputs(spark, input_dir)
        .read(STUDENTS)
        .withColumn("age", F.col("age").cast("int"))
    )
    rules = row_rules(STUDENTS, ["age"])
    assignments = {"age": F.col("age") + 1}
    errors: dict[str, str] = {}

    def try_update(df: DataFrame, update: Update) -> DataFrame:
        try:
            return update_or_raise(df, update, rules)
        except ConstraintViolation as error:
            errors[update.name] = str(error)
            return df

    first_update = Update("first", F.col("student_id") <= first_up_to_id, assignments)
    second_update = Update("second", F.lit(True), assignments)
    updated = try_update(try_update(students, first_update), second_update)
    outputs.write(STUDENTS.name, conform_to_schema(updated, STUDENTS))
    outputs.publish(age_errors=errors)

    attempted = updated.withColumn("final_age", F.col("age"))
    if second_update.name in errors:
        attempted = apply_update(attempted, second_update)
    return attempted.select(
        "student_id",
        F.col("final_age").alias("age"),
        any_of(rules.values()).alias("offends"),
        F.lit(first_update.name not in errors).alias("first_committed"),
        F.lit(second_update.name not in errors).alias("second_committed"),
    )


def swap_misfiled_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Swap names entered as "Surname, Given", detected by a trailing comma in ``first_name``."""
    outputs = RegistryOutputs(spark, output_dir)
    swap = build_name_swap_update()
    flagged = (
        Inputs(spark, input_dir).read(STUDENTS).withColumn("changed", swap.matches)
    )
    updated = conform_to_schema(apply_update(flagged, swap), STUDENTS, keep=["changed"])
    outputs.write(STUDENTS.name, updated.drop("changed"))
    outputs.publish()
    return updated.select(
        "student_id", "first_name", "last_name", "full_name", "changed"
    )


def deactivate_lapsed_students(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = "24S1"
) -> DataFrame:
    """Deactivate students whose last term is before ``cutoff``, skipping those never enrolled."""
    inputs = Inputs(spark, input_dir)
    outputs = RegistryOutputs(spark, output_dir)
    update = Update(
        "lapse", F.col("last_term") < parse_term(cutoff), {"active": F.lit(False)}
    )
    enrollments_by_student = well_formed(inputs.read(ENROLLMENTS)).groupBy("student_id")
    last_terms = enrollments_by_student.agg(latest_term("term").alias("last_term"))
    students = inputs.read(STUDENTS).join(last_terms, "student_id", "left")
    flagged = students.withColumn(
        "changed", update.matches & ~F.col("active").eqNullSafe(False)
    )
    updated = conform_to_schema(
        apply_update(flagged, update), STUDENTS, keep=["last_term", "changed"]
    )
    written = outputs.write_annotated(STUDENTS.name, updated, STUDENTS.columns)
    outputs.publish()
    return written.select("student_id", "last_term", "active", "changed")
