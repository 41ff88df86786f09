"""Deduplicate rows that would otherwise violate a unique constraint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.duplicates import find_duplicates, merge_duplicates
from rollbook.operators.joins import lookup, union_all
from rollbook.operators.loading import conform_to_schema
from rollbook.registry.derived import RegistryOutputs
from rollbook.registry.tables import PLACEHOLDER_EMAIL, REGISTRY
from rollbook.session import run_concurrently
from rollbook.sources.inputs import Inputs
from rollbook.sources.scratch import materialize
from rollbook.sources.sizing import sized_by
from rollbook.spec import TableSpec

MERGED_IDS = "merged_ids"


@sized_by(*REGISTRY)
def merge_duplicate_parents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate programs, courses, contacts and students by name or email.

    The row with the lowest id is kept unchanged, and foreign keys to its duplicates are remapped
    to it. Publishes the six tables and ``merged_ids``, which maps removed ids to surviving ids for
    this and earlier runs. Returns one row per removed id, with its child row count before the merge
    and the surviving id's child row count after it.
    """
    inputs = Inputs(spark, input_dir)
    outputs = RegistryOutputs(spark, output_dir)
    parents = [spec for spec in REGISTRY if spec.unique]

    def find_table_duplicates(spec: TableSpec) -> tuple[str, DataFrame]:
        id_map = find_duplicates(
            inputs.read(spec), spec, placeholders=["", PLACEHOLDER_EMAIL]
        )
        return spec.name, materialize(id_map)

    duplicates = dict(run_concurrently(spark, find_table_duplicates, parents))
    merged = {
        spec.name: conform_to_schema(
            merge_duplicates(inputs.read(spec), spec, duplicates), spec
        )
        for spec in REGISTRY
    }
    id_maps = {
        s: duplicates[s.name].select(F.lit(s.name).alias("table_name"), "*")
        for s in parents
    }
    previous_id_maps = (
        [inputs.release.read(MERGED_IDS)] if MERGED_IDS in inputs.release else []
    )
    outputs.write_all(
        merged | {MERGED_IDS: union_all([*previous_id_maps, *id_maps.values()])}
    )
    outputs.publish()
    published = Inputs(spark, str(outputs.folder))

    def summarize_merges(parent: TableSpec) -> DataFrame:
        summary = _with_child_count(
            id_maps[parent], parent, inputs, "removed_id", "moved_rows"
        )
        return _with_child_count(
            summary, parent, published, "surviving_id", "survivor_rows"
        )

    return union_all(map(summarize_merges, parents))


def _with_child_count(
    id_map: DataFrame, parent: TableSpec, tables: Inputs, key: str, count_column: str
) -> DataFrame:
    """Add ``count_column``: how many rows in all child tables reference the id in ``key``."""
    references = union_all(
        tables.read(child).select(F.col(fk.column).alias(key))
        for child in REGISTRY
        for fk in child.foreign_keys
        if fk.parent == parent.name
    )
    counts = references.groupBy(key).agg(F.count("*").alias(count_column))
    return lookup(id_map, counts, key).fillna(0, [count_column])
