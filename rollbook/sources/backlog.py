"""Incremental ingestion of feed files that have not been processed yet."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs, Release, empty_dataframe
from rollbook.spec import TableSpec


class Backlog:
    """The feed files not yet recorded in the ``ledger`` table of ``release``. Falsy when empty.

    Files are identified by path, size and modification time. A replaced file is read again in
    full, so consumers must tolerate duplicate records.
    """

    def __init__(self, inputs: Inputs, feed: TableSpec, release: Release, ledger: str):
        self._export = inputs.export(feed)
        self._ledger = ledger
        self._schema = StructType.fromDDL(feed.supplied_schema)
        self._files = self._export.listing()
        new_files = (
            self._files.subtract(release.read(ledger))
            if ledger in release
            else self._files
        )
        self._paths = sorted(file.path for file in new_files.collect())

    def __bool__(self) -> bool:
        return bool(self._paths)

    def read(self) -> DataFrame:
        """Read the records in the unprocessed files."""
        spark = self._export.spark
        if not self:
            return empty_dataframe(spark, self._schema)
        reader = spark.read.schema(self._schema)
        if not self._export.is_file():
            reader = reader.option("basePath", str(self._export))
        return reader.parquet(*self._paths).select(*self._schema.names)

    def mark_taken(self, outputs: Outputs) -> None:
        """Mark the files as processed in the ledger, which is published with the target tables."""
        outputs.write(self._ledger, self._files)
