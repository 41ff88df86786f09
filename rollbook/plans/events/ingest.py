"""JSON event ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.registry.events import KIND, SOURCE, is_upsert, write_documents
from rollbook.registry.tables import APP_EVENT_WRITES
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs


def ingest_json_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the payload of every insert and update, and extract its kind and source.

    Publishes valid payloads unchanged to ``event_documents``, and invalid ones with their
    rejection reason to ``event_documents_quarantine``.
    """
    outputs = Outputs(spark, output_dir)
    upserts = Inputs(spark, input_dir).read(APP_EVENT_WRITES).filter(is_upsert())
    written = write_documents(outputs, "event_documents", upserts.distinct())
    outputs.publish()
    is_json = F.when(F.isnull("reason"), True).when(
        F.col("reason") != "missing_payload", False
    )
    return written.select(
        "write_id", "event_id", is_json.alias("is_json"), KIND, SOURCE
    )
