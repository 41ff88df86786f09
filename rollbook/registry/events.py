"""Validation and parsing of writes to the application's JSON events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.json_text import is_json, json_scalar
from rollbook.operators.loading import quarantine_table_name
from rollbook.sources.outputs import Outputs

# JSON payload keys for an event's kind, its source, and the entity it refers to.
KIND = "tipo"
SOURCE = "origen"
ENTITY = "entidad"
ENTITY_ID = "id"
STUDENT_ENTITY = "estudiante"


def is_upsert() -> Column:
    """Check whether a write is an insert or an update; both are treated as upserts."""
    return F.col("change_kind").isin("insert", "update")


def rejection_reason() -> Column:
    """Return unknown_kind, missing_payload or malformed_json for an invalid write, else null."""
    return (
        F.when(F.col("change_kind") == "delete", None)
        .when(~is_upsert(), "unknown_kind")
        .when(F.isnull("payload"), "missing_payload")
        .when(~is_json("payload"), "malformed_json")
    )


def normalize_writes(feed: DataFrame) -> DataFrame:
    """Convert feed records to the schema that :mod:`rollbook.operators.history` expects."""
    is_delete = (F.col("change_kind") == "delete").alias("is_delete")
    payload = F.when(is_upsert(), F.col("payload")).alias("payload")
    return feed.select("event_id", "changed_at", "write_id", is_delete, payload)


def effective_writes(feed: DataFrame) -> DataFrame:
    """Return the valid writes, normalized. Redelivered records are not deduplicated."""
    return normalize_writes(feed.filter(rejection_reason().isNull()))


def write_documents(
    outputs: Outputs, name: str, writes: DataFrame, append: bool = False
) -> DataFrame:
    """Write valid documents with their kind and source, and quarantine the invalid ones."""
    checked_df = writes.withColumn("reason", rejection_reason()).withColumns(
        {
            key: F.when(F.isnull("reason"), json_scalar("payload", key))
            for key in (KIND, SOURCE)
        }
    )
    quarantine_table = quarantine_table_name(name)
    target_table = F.when(F.isnull("reason"), name).otherwise(quarantine_table)
    columns = {
        name: [*writes.columns, KIND, SOURCE],
        quarantine_table: [*writes.columns, "reason"],
    }
    return outputs.write_split(checked_df, target_table, columns, append)
