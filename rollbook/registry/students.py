"""Student name lookup for reports, and correction of swapped first and last names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import full_name
from rollbook.operators.updates import Update


def student_names(students: DataFrame) -> DataFrame:
    """Select ``student_id`` and ``full_name``, the only student columns most report joins need."""
    return students.select("student_id", full_name().alias("full_name"))


def build_name_swap_update() -> Update:
    """Build an update that corrects names entered as "Surname, Given".

    Affected rows are identified by a trailing comma in ``first_name``.
    """
    first_name = F.col("first_name")
    without_comma = F.left(first_name, F.length(first_name) - 1)
    assignments = {"first_name": F.col("last_name"), "last_name": without_comma}
    return Update("swap names", first_name.endswith(","), assignments)
