"""Record linkage for forms submitted by the same person or household."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_text
from rollbook.operators.graphs import find_linked_groups
from rollbook.registry.tables import APPLICATIONS, PLACEHOLDER_EMAIL
from rollbook.sources.inputs import Inputs

# Placeholder values that applicants enter when they have no email or phone.
PLACEHOLDERS = ("", PLACEHOLDER_EMAIL, "000000")


def linked_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group forms into connected components by shared email or phone, labeled by the lowest id."""
    forms = Inputs(spark, input_dir).read(APPLICATIONS)
    contacts = forms.select(
        "application_id", _normalize_identifier("email"), _normalize_identifier("phone")
    )
    return find_linked_groups(contacts, "application_id", ["email", "phone"])


def _normalize_identifier(column: str) -> Column:
    return F.when(
        ~normalize_text(column).isin(*PLACEHOLDERS), normalize_text(column)
    ).alias(column)
