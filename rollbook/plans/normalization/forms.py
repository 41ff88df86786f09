"""Normalize wide admission forms into related tables. Duplicate forms are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_text, normalize_non_empty
from rollbook.operators.constraints import first_violated_rule, require_integrity
from rollbook.operators.joins import lookup, union_all
from rollbook.operators.loading import quarantine_table_name
from rollbook.operators.normalization import (
    TableSplit,
    check_functional_dependency,
    extract_entity,
    explode_list_entries,
    flag_conflicts,
)
from rollbook.registry.tables import APPLICATIONS, CONTACTS, PROGRAMS, STUDENT_LANGUAGES
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs
from rollbook.spec import Field, ForeignKey, OnDelete, TableSpec

_MOVED_COLUMNS = ("email", "phone", "program_name", "languages")

APPLICANTS = TableSpec(
    "applicants",
    fields=(
        *[field for field in APPLICATIONS.fields if field.name not in _MOVED_COLUMNS],
        Field("contact_id", "bigint"),
    ),
    key=("application_id",),
    foreign_keys=(ForeignKey("contact", "contact_id", CONTACTS.name),),
)
APPLICANT_LANGUAGES = TableSpec(
    "applicant_languages",
    fields=(APPLICATIONS["application_id"], *STUDENT_LANGUAGES.fields[1:]),
    key=("application_id", "language_name"),
    foreign_keys=(
        ForeignKey("applicant", "application_id", APPLICANTS.name, OnDelete.CASCADE),
    ),
)
PROGRAM_LOOKUP = TableSpec("program_lookup", PROGRAMS.fields, key=("program_id",))
PROGRAM_CONFLICTS = TableSpec(
    "program_conflicts", PROGRAMS.fields, key=tuple(PROGRAMS.columns)
)


def extract_contacts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract distinct email and phone pairs into ``contacts``, leaving a foreign key on the forms.

    Also publishes ``applications_without_contacts``. Returns each form with its contact;
    ``email_conflict`` flags an email shared by multiple contacts, which the registry would reject.
    """
    outputs = Outputs(spark, output_dir)
    forms, contacts = _split_contacts(Inputs(spark, input_dir).read(APPLICATIONS))
    outputs.write_all({CONTACTS.name: contacts, "applications_without_contacts": forms})
    outputs.publish()
    form_contacts = outputs.read("applications_without_contacts").select(
        "application_id", "contact_id"
    )
    flagged_contacts = flag_conflicts(contacts, "email", "email_conflict")
    return lookup(form_contacts, flagged_contacts, "contact_id").fillna(
        False, ["email_conflict"]
    )


def explode_languages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode each form's language list into rows of ``applicant_languages``.

    A duplicated language keeps its first level, and ``level_conflict`` flags whether the levels
    differ. Entries without a name or a level go to ``applicant_languages_quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    languages, rejected = _split_languages(Inputs(spark, input_dir).read(APPLICATIONS))
    outputs.write_all(
        {
            APPLICANT_LANGUAGES.name: languages,
            quarantine_table_name(APPLICANT_LANGUAGES.name): rejected,
        }
    )
    outputs.publish()
    return outputs.read(APPLICANT_LANGUAGES.name)


def extract_program_lookup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract program names from the forms and return every distinct program id and name pair.

    Ids with one name go to ``program_lookup``. Those with several go to ``program_conflicts`` for
    manual review. Also publishes ``applications_without_program_names``.
    """
    outputs = Outputs(spark, output_dir)
    forms = Inputs(spark, input_dir).read(APPLICATIONS)
    program_names = _write_program_names(outputs, forms)
    outputs.write(
        "applications_without_program_names", forms.drop("program_name").distinct()
    )
    outputs.publish()
    return program_names


def normalize_applications(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the forms into applicants, contacts, languages and programs, and return row counts.

    Primary and foreign keys are validated on the written tables before they are published.
    """
    outputs = Outputs(spark, output_dir)
    forms = Inputs(spark, input_dir).read(APPLICATIONS)
    applicants, contacts = _split_contacts(forms.drop("program_name", "languages"))
    languages, rejected = _split_languages(forms)
    _write_program_names(outputs, forms)
    outputs.write_all(
        {
            APPLICANTS.name: applicants,
            CONTACTS.name: contacts,
            APPLICANT_LANGUAGES.name: languages.select(*APPLICANT_LANGUAGES.columns),
            quarantine_table_name(APPLICANT_LANGUAGES.name): rejected,
        }
    )
    specs = (
        APPLICANTS,
        CONTACTS,
        APPLICANT_LANGUAGES,
        PROGRAM_LOOKUP,
        PROGRAM_CONFLICTS,
    )
    written_tables = {spec.name: outputs.read(spec.name) for spec in specs}
    require_integrity(written_tables, specs)
    outputs.publish()
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in written_tables.items()
    )


def _split_contacts(forms: DataFrame) -> TableSplit:
    distinct_forms = forms.withColumn("email", normalize_text("email")).distinct()
    return extract_entity(
        distinct_forms, ["email", "phone"], "contact_id", "application_id"
    )


def _split_languages(forms: DataFrame) -> TableSplit:
    """Return one row per form and language, along with the rejected entries."""
    rules = {
        "missing_name": normalize_non_empty("language_name").isNull(),
        "missing_level": F.isnull("language_level"),
    }
    entries = explode_list_entries(forms, "application_id", "languages").distinct()
    validated = entries.withColumn("reason", first_violated_rule(rules))
    level = normalize_text("language_level")
    languages = (
        validated.filter(F.isnull("reason"))
        .groupBy(
            "application_id", normalize_text("language_name").alias("language_name")
        )
        .agg(
            F.min_by("language_level", "position").alias("language_level"),
            F.count("*").alias("entry_count"),
            (F.min(level) != F.max(level)).alias("level_conflict"),
        )
    )
    return TableSplit(languages, validated.filter(F.isnotnull("reason")))


def _write_program_names(outputs: Outputs, forms: DataFrame) -> DataFrame:
    form_programs = forms.select(
        "application_id",
        "program_id",
        normalize_text("program_name").alias("program_name"),
    )
    program_names = check_functional_dependency(
        form_programs.distinct(), "program_id", "program_name"
    )
    return outputs.write_split(
        program_names.withColumnRenamed("row_count", "form_count"),
        F.when(F.col("conflicting"), PROGRAM_CONFLICTS.name).otherwise(
            PROGRAM_LOOKUP.name
        ),
        {
            PROGRAM_LOOKUP.name: PROGRAM_LOOKUP.columns,
            PROGRAM_CONFLICTS.name: [*PROGRAM_CONFLICTS.columns, "form_count"],
        },
    )
