"""Output directories with atomic multi-table commits.

A job writes each table to a new Parquet directory and then publishes a release: a small JSON
manifest that lists the active directories. Readers use the latest release, so they never see
partial output, a job can read the table it replaces, and an interrupted job leaves the previous
release intact::

    <folder>/_releases/0000000/002.json
    <folder>/write=2-9f1c.../table=students/part-....parquet

Files are never overwritten or deleted. Only one job at a time may write to an output directory.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.session import run_concurrently
from rollbook.sources.files import SharedPath
from rollbook.sources.scratch import materialize, new_scratch_path

_RELEASES = "_releases"

# Maximum directories per table or partition. Above this limit, the smaller half is compacted.
MAX_FOLDERS = 16


class Release:
    """A snapshot of a directory's latest published tables and notes, taken at construction.

    ``notes`` holds metadata that must stay consistent with the tables, such as the last
    identity value used or the last micro-batch applied.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = SharedPath(spark, str(folder))
        manifest = _latest_release(self.folder / _RELEASES)
        self.number: int = manifest.get("number", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        """The names of all tables, sorted."""
        return sorted(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for tools that read the files directly."""
        return [str(self.folder / part) for part in self._parts(name)]

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table is written."""
        return hashlib.sha256(" ".join(self._parts(name)).encode()).hexdigest()

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        return self._read_parts(name, self._parts(name))

    def unused_paths(self) -> list[str]:
        """List directories of superseded or incomplete writes, safe to delete between jobs."""
        active_dirs = {
            part.split("/")[0]
            for table in self._tables.values()
            for part in table["parts"]
        }
        write_dirs = [name for name in self.folder.names() if name.startswith("write=")]
        return [
            str(self.folder / name) for name in write_dirs if name not in active_dirs
        ]

    def _parts(self, name: str) -> list[str]:
        return self._tables[name]["parts"] if name in self else []

    def _read_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not parts:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", str(self.folder))
        return reader.parquet(*[str(self.folder / part) for part in parts]).select(
            *schema.names
        )


class Outputs(Release):
    """A staged release. Its writes are visible only to this object until :meth:`publish`.

    If ``folder`` is omitted, tables are written to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder or str(new_scratch_path(spark, "output")))
        self.unpublished: set[str] = set()

    def create(self, name: str, schema: StructType, if_absent: bool = False) -> None:
        """Create ``name`` as an empty table."""
        if not (if_absent and name in self):
            self._record(name, schema, [])

    def withdraw(self, name: str) -> None:
        """Drop a table from the next release if it exists, without deleting its files."""
        self._tables.pop(name, None)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Create or replace a table. Rows are shuffled by partition unless already ``arranged``."""
        self._record(
            name, df.schema, self._write_parts(name, df, partition_by, arranged)
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several independent tables, as concurrent Spark jobs."""
        run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        replacing: Collection[object] = (),
        arranged: bool = False,
    ) -> None:
        """Append rows to a table, replacing the partitions whose values are in ``replacing``."""
        replaced_partitions = {f"{partition_by}={value}" for value in replacing}
        parts = [
            part
            for part in self._parts(name)
            if part.split("/")[-1] not in replaced_partitions
        ]
        parts += self._write_parts(name, df, partition_by, arranged)
        self._record(name, df.schema, parts)
        if small_parts := self._parts_to_merge(parts):
            rebalanced_df = self._read_parts(name, small_parts).hint("rebalance")
            compacted_parts = self._write_parts(
                name, rebalanced_df, partition_by, arranged=False
            )
            self._record(
                name,
                df.schema,
                [part for part in parts if part not in small_parts] + compacted_parts,
            )

    def write_alike(self, df: DataFrame, names: Collection[str]) -> None:
        """Replace tables that share a schema in one pass, routing rows by the ``table`` column."""
        write_dir = self._new_write()
        df.write.parquet(str(self.folder / write_dir), partitionBy="table")
        children = (self.folder / write_dir).names()
        schema = df.drop("table").schema
        for name in names:
            table_parts = [
                f"{write_dir}/{child}" for child in children if child == f"table={name}"
            ]
            self._record(name, schema, table_parts)

    def write_split(
        self,
        df: DataFrame,
        target_table: Column,
        columns: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> DataFrame:
        """Route each row to its ``target_table``, selecting only that table's ``columns``.

        ``df`` is materialized once to a scratch table, which backs the returned DataFrame.
        """
        materialized_df = materialize(df.withColumn("_table", target_table))
        write_fn = self.append if append else self.write

        def write_table(name: str) -> None:
            write_fn(
                name,
                materialized_df.filter(F.col("_table") == name).select(*columns[name]),
            )

        run_concurrently(self.spark, write_table, columns)
        return materialized_df.drop("_table")

    def write_annotated(
        self, name: str, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Write ``columns`` as a table and return the full ``df`` without recomputing it."""
        return self.write_split(df, F.lit(name), {name: columns})

    def publish(self, **notes: Any) -> None:
        """Atomically commit all staged writes and the given notes."""
        self.notes.update(notes)
        self.number += 1
        manifest = {"number": self.number, "notes": self.notes, "tables": self._tables}
        bucket, offset = divmod(self.number, 1000)
        manifest_path = self.folder / _RELEASES / f"{bucket:07d}" / f"{offset:03d}.json"
        manifest_path.create_text(json.dumps(manifest))
        self.unpublished.clear()

    def _new_write(self) -> str:
        return f"write={self.number + 1}-{uuid.uuid4().hex}"

    def _write_parts(
        self, name: str, df: DataFrame, partition_by: str | None, arranged: bool
    ) -> list[str]:
        part = f"{self._new_write()}/table={name}"
        if partition_by is None:
            df.write.parquet(str(self.folder / part))
            return [part]
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        balanced_df = df if arranged else df.hint("rebalance", partition_by)
        balanced_df.write.parquet(str(self.folder / part), partitionBy=partition_by)
        children = (self.folder / part).names()
        return [
            f"{part}/{child}"
            for child in children
            if child.startswith(f"{partition_by}=")
        ]

    def _parts_to_merge(self, parts: Sequence[str]) -> list[str]:
        by_partition = defaultdict(list)
        for part in parts:
            by_partition[part.split("/")[-1]].append(part)
        over_limit = [
            group for group in by_partition.values() if len(group) > MAX_FOLDERS
        ]
        by_size = [
            sorted(group, key=lambda part: (self.folder / part).size())
            for group in over_limit
        ]
        return [part for group in by_size for part in group[: len(group) // 2 + 1]]

    def _record(self, name: str, schema: StructType, parts: list[str]) -> None:
        self._tables[name] = {"schema": schema.jsonValue(), "parts": parts}
        self.unpublished.add(name)


def _latest_release(releases_dir: SharedPath) -> dict[str, Any]:
    """Load the latest manifest. Buckets of 1,000 keep the search to two short listings."""
    for bucket in reversed(releases_dir.names()):
        if names := [
            name for name in (releases_dir / bucket).names() if name.endswith(".json")
        ]:
            return json.loads((releases_dir / bucket / names[-1]).read_text())
    return {}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def get_partition_values(df: DataFrame, partition_by: str) -> list:
    """Return the sorted distinct values of a partition column, such as term or month."""
    return sorted(row[0] for row in df.select(partition_by).distinct().collect())


def cluster_by_range(df: DataFrame, *sort_columns: Column | str) -> DataFrame:
    """Range-partition and sort rows so each file covers a narrow range of ``sort_columns``.

    Parquet stores min/max statistics for every file and page, so a lookup can skip nearly all of
    them, as with an index. End ``sort_columns`` with a unique column so that a skewed leading
    value can be spread across many files.
    """
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
