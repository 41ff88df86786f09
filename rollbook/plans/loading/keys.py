"""Assign surrogate keys and sequence codes, and propagate keys to referencing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_non_empty
from rollbook.operators.joins import lookup, union_all
from rollbook.operators.ordered import number_rows
from rollbook.operators.ranking import get_first_per_key
from rollbook.registry.identity import last_identity, with_identity
from rollbook.registry.tables import APPLICATIONS, COURSES, FIRST_CODE, PROGRAMS
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs, Release
from rollbook.spec import TableSpec


def link_new_programs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert programs named on forms but missing from the catalog, and set each form's program id.

    Forms are matched by name; their submitted id is ignored. A new program uses the spelling on its
    first form. Publishes ``programs``, ``applications`` and the metadata key ``last_program_id``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    programs = inputs.read(PROGRAMS)
    name_key = normalize_non_empty("program_name").alias("name_key")
    forms = inputs.read(APPLICATIONS).drop("program_id").select("*", name_key)

    existing_programs = programs.groupBy(name_key).agg(
        F.min("program_id").alias("program_id")
    )
    forms_with_program = forms.select(
        "name_key", "application_id", "program_name"
    ).dropna()
    first_forms = get_first_per_key(
        forms_with_program, ["name_key"], ["application_id"]
    )
    missing_programs = first_forms.join(existing_programs, "name_key", "left_anti")
    last_id = last_identity(inputs, PROGRAMS)
    new_programs = with_identity(
        missing_programs, PROGRAMS, ["application_id"], last_id, outputs
    )

    program_ids = existing_programs.unionByName(
        new_programs.select(*existing_programs.columns)
    )
    linked_forms = lookup(forms.distinct(), program_ids, "name_key")
    outputs.write_all(
        {
            PROGRAMS.name: programs.unionByName(new_programs.select(*PROGRAMS.columns)),
            APPLICATIONS.name: linked_forms.select(*APPLICATIONS.columns),
        }
    )
    outputs.publish()
    is_new = (F.col("program_id") > last_id).eqNullSafe(True).alias("is_new")
    return outputs.read(APPLICATIONS.name).select(
        "application_id", "program_id", is_new
    )


def assign_shared_sequence(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign codes to courses, programs and forms from a shared sequence starting at 1000.

    The catalog tables are numbered and published first. The forms are numbered in a separate run
    that resumes from persisted state only. Publishes ``<table>_codes`` for each table and the
    metadata key ``next_code``.
    """
    inputs = Inputs(spark, input_dir)
    first_run = draw_codes(inputs, Outputs(spark, output_dir), COURSES, PROGRAMS)
    second_run = draw_codes(inputs, Outputs(spark, str(first_run.folder)), APPLICATIONS)
    return union_all(
        second_run.read(f"{spec.name}_codes").select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec in (COURSES, PROGRAMS, APPLICATIONS)
    )


def draw_codes(inputs: Inputs, outputs: Outputs, *specs: TableSpec) -> Release:
    """Assign sequence values to rows without a code, and publish the codes and sequence state.

    Existing codes are preserved, and the codes of deleted rows are never reused.
    """
    next_code = outputs.notes.get("next_code", FIRST_CODE)
    for spec in specs:
        codes_table = f"{spec.name}_codes"
        pending_ids = (
            inputs.read(spec).select(F.col(spec.id_column).alias("row_id")).distinct()
        )
        if codes_table in outputs:
            pending_ids = pending_ids.join(
                outputs.read(codes_table), "row_id", "left_anti"
            )
        with_codes, next_code = number_rows(
            pending_ids, ["row_id"], "code", start=next_code
        )
        outputs.append(codes_table, with_codes)
    outputs.publish(next_code=next_code)
    return outputs
