"""Read tables from input folders using their declared schemas."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.files import SharedPath
from rollbook.sources.outputs import Release
from rollbook.spec import TableSpec

RowPolicy = Callable[[DataFrame], DataFrame]


class Inputs:
    """A snapshot of one folder's tables, taken when this object is created.

    Each table is read from the export ``<folder>/<name>.parquet`` (a file or a folder of files),
    unless a job has published a table of that name there. One job's output folder can therefore be
    the next job's input, and using the same folder for both updates the registry in place.

    ``policies`` maps table names to row-level filters that are applied whenever the table is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policies: Mapping[str, RowPolicy] | None = None,
    ):
        self.spark = spark
        self.release = Release(spark, folder)
        self._policies = policies or {}

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's declared columns, excluding hidden and computed columns."""
        if spec.name in self.release:
            df = self.release.read(spec.name)
        else:
            df = self.spark.read.schema(spec.supplied_schema).parquet(
                str(self.export(spec))
            )
        if spec.name in self._policies:
            df = self._policies[spec.name](df)
        return df.select(
            *[f.name for f in spec.fields if not f.hidden and f.computed is None]
        )

    def read_all(self, *specs: TableSpec) -> dict[str, DataFrame]:
        """Read several tables into a dict keyed by table name."""
        return {spec.name: self.read(spec) for spec in specs}

    def stream(self, spec: TableSpec, batch_bytes: int) -> DataFrame:
        """Read a feed as a file stream, with about ``batch_bytes`` per micro-batch."""
        # Spark's file stream source requires a folder, but a glob can also match a single file.
        pattern = self.release.folder / f"{{{spec.name}.parquet}}"
        reader = self.spark.readStream.schema(spec.supplied_schema)
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(str(pattern))

    def fingerprint(self, *specs: TableSpec) -> str:
        """Return a fingerprint that changes when any of the tables does. Reads only metadata."""
        return " ".join(
            (
                self.release.stamp(s.name)
                if s.name in self.release
                else self.export(s).stamp()
            )
            for s in specs
        )

    def size(self, *specs: TableSpec) -> int:
        """Return the total size in bytes of the tables' files. Reads only metadata."""
        paths = [self.export(spec) for spec in specs if spec.name not in self.release]
        paths += [
            SharedPath(self.spark, p) for s in specs for p in self.release.paths(s.name)
        ]
        return sum(path.size() for path in paths if path.exists())

    def export(self, spec: TableSpec) -> SharedPath:
        """Return the path of the table's raw export, used when no job has published the table."""
        return self.release.folder / f"{spec.name}.parquet"
