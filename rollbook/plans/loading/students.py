"""Load students from the export and from admission forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.numbers import parse_integer
from rollbook.functions.text import normalize_text
from rollbook.operators.constraints import (
    all_violated_rules,
    any_of,
    first_violated_rule,
    row_rules,
    check_foreign_keys,
    flag_duplicates,
    with_duplicate_count,
)
from rollbook.operators.joins import mark_present, union_all
from rollbook.operators.loading import (
    conform_to_schema,
    quarantine_table_name,
    with_computed_columns,
)
from rollbook.registry.derived import RegistryOutputs
from rollbook.registry.identity import last_identity, with_identity
from rollbook.registry.tables import APPLICATIONS, CONTACTS, PROGRAMS, STUDENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.scratch import materialize


def quarantine_students(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the student export into valid and rejected rows, listing all violated rules per row.

    All students who share an email are rejected, since the export doesn't identify its owner.
    Publishes ``students`` and ``students_quarantine``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = RegistryOutputs(spark, output_dir)
    students = with_duplicate_count(
        with_computed_columns(inputs.read(STUDENTS), STUDENTS), STUDENTS["email"]
    )
    parents = inputs.read_all(PROGRAMS, CONTACTS)
    with_fk_flags, fk_rules = check_foreign_keys(
        students, STUDENTS.foreign_keys, parents
    )
    rules = row_rules(STUDENTS) | {"email": F.isnotnull("sharing_rows")} | fk_rules
    validated = with_fk_flags.select(
        *STUDENTS.columns, F.array_join(all_violated_rules(rules), ",").alias("reasons")
    )

    is_accepted = F.col("reasons") == ""
    written = outputs.write_split(
        validated,
        F.when(is_accepted, STUDENTS.name).otherwise(
            quarantine_table_name(STUDENTS.name)
        ),
        {
            STUDENTS.name: STUDENTS.columns,
            quarantine_table_name(STUDENTS.name): validated.columns,
        },
    )
    outputs.publish()
    return written.select("student_id", "reasons", is_accepted.alias("accepted"))


def admit_applications(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create students from valid admission forms and return the status of each form.

    Among valid forms with the same email, the earliest is admitted. New students get the next
    identity keys in form order. Publishes ``students``, ``applications_quarantine`` and the
    metadata key ``last_student_id``. Reruns create no duplicates: the same input produces the same
    table, and a run on its own output finds every email already registered.
    """
    inputs = Inputs(spark, input_dir)
    outputs = RegistryOutputs(spark, output_dir)
    forms = materialize(_validate_forms(inputs))
    is_admitted = F.col("status") == "admitted"
    last_id = last_identity(inputs, STUDENTS)
    with_ids = with_identity(
        forms.filter(is_admitted), STUDENTS, ["application_id"], last_id, outputs
    )
    admitted = conform_to_schema(with_ids, STUDENTS, keep=["application_id", "status"])
    rejected = forms.filter(~is_admitted).select(*APPLICATIONS.columns, "status")

    outputs.insert(inputs, STUDENTS, admitted)
    outputs.write(quarantine_table_name(APPLICATIONS.name), rejected)
    outputs.publish()
    return union_all([admitted, rejected.select("application_id", "status")]).select(
        "application_id", "status", "student_id", "full_name", "age", "active"
    )


def _validate_forms(inputs: Inputs) -> DataFrame:
    """Return the deduplicated forms with a parsed ``age`` and a validation ``status``."""
    age = parse_integer("age_text", *STUDENTS["age"].value_range)
    forms = inputs.read(APPLICATIONS).distinct().withColumn("age", age)
    with_fk_flags, fk_rules = check_foreign_keys(
        forms, APPLICATIONS.foreign_keys, inputs.read_all(PROGRAMS)
    )
    rules = {
        "bad_name": any_of(row_rules(STUDENTS, ["first_name", "last_name"]).values()),
        "bad_age": any_of(row_rules(STUDENTS, ["age"]).values()),
        "bad_email": any_of(row_rules(STUDENTS, ["email"]).values()),
        "unknown_program": fk_rules["program"],
    }
    checked = with_fk_flags.withColumns(
        {"fault": first_violated_rule(rules), "email_key": normalize_text("email")}
    )

    existing_emails = (
        inputs.read(STUDENTS)
        .select(normalize_text("email").alias("email_key"))
        .distinct()
    )
    with_duplicate_flag = flag_duplicates(
        checked,
        [F.col("email_key")],
        F.isnull("fault"),
        F.col("application_id"),
        "claimed",
    )
    validated = mark_present(
        with_duplicate_flag, existing_emails, "registered", nulls_match=True
    )
    uniqueness_rules = {"email_taken": F.col("claimed") | F.col("registered")}
    status = F.coalesce(
        "fault", first_violated_rule(uniqueness_rules, otherwise="admitted")
    )
    return validated.select(*forms.columns, status.alias("status"))


def apply_student_defaults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Conform the export and the forms to the student schema and return the defaultable columns.

    Forms have no ``active`` column, so they take its default; a null in the export stays null.
    """
    inputs = Inputs(spark, input_dir)
    forms = inputs.read(APPLICATIONS).select("application_id", "program_id").distinct()
    batches = {STUDENTS: inputs.read(STUDENTS), APPLICATIONS: forms}
    return union_all(
        conform_to_schema(
            df.withColumn("row_id", F.col(spec.id_column)), STUDENTS, keep=["row_id"]
        ).select(
            F.lit(spec.name).alias("batch_name"),
            "row_id",
            "active",
            "program_id",
            "contact_id",
        )
        for spec, df in batches.items()
    )
