"""Identity columns: consecutive surrogate keys that are never reused."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ordered import number_rows
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs
from rollbook.spec import TableSpec


def identity_note_key(spec: TableSpec) -> str:
    """Return the key of the note that holds the table's identity high-water mark."""
    return f"last_{spec.id_column}"


def last_identity(inputs: Inputs, spec: TableSpec) -> int:
    """Return the greater of the table's maximum id and its recorded high-water mark, or 0.

    The high-water mark prevents id reuse when the newest rows have been deleted.
    """
    max_id = inputs.read(spec).agg(F.max(spec.id_column)).first()[0]
    candidates = [max_id, inputs.release.notes.get(identity_note_key(spec))]
    return max((value for value in candidates if value is not None), default=0)


def with_identity(
    df: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str],
    last_id: int,
    outputs: Outputs,
) -> DataFrame:
    """Assign consecutive ids after ``last_id`` and record the new high-water mark."""
    numbered = number_rows(df, order_by, spec.id_column, start=last_id + 1)
    outputs.notes[identity_note_key(spec)] = numbered.next_value - 1
    return numbered.rows
