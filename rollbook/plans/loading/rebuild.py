"""Rebuild the full registry from its exports."""

from collections.abc import Iterator, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import union_all
from rollbook.operators.loading import judge_rows, quarantine_table_name, write_judged
from rollbook.registry.derived import RegistryOutputs
from rollbook.registry.tables import REGISTRY
from rollbook.session import run_concurrently
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs
from rollbook.sources.sizing import sized_by
from rollbook.spec import TableSpec


@sized_by(*REGISTRY)
def rebuild_registry(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the six exports, enforcing all declared constraints, and return row counts per table.

    Foreign keys are checked against the loaded parent rows, so rejecting a student also quarantines
    their enrollments. Each ``<table>_quarantine`` contains the rejected rows, each with its first
    violated rule and its number of copies. All twelve tables are published together, and the
    rebuild is idempotent.
    """
    inputs = Inputs(spark, input_dir)
    outputs = RegistryOutputs(spark, output_dir)

    def load_table(spec: TableSpec) -> None:
        parents = {fk.parent: outputs.read(fk.parent) for fk in spec.foreign_keys}
        write_judged(outputs, spec, judge_rows(inputs.read(spec), spec, parents))

    for level_specs in _group_by_dependency_level(REGISTRY):
        run_concurrently(spark, load_table, level_specs)
    outputs.publish()
    return union_all(_compute_load_metrics(outputs, spec) for spec in REGISTRY)


def _group_by_dependency_level(specs: Sequence[TableSpec]) -> Iterator[list[TableSpec]]:
    """Yield groups of tables in topological order, each referencing only earlier groups."""
    sorter = TopologicalSorter(
        {s.name: [fk.parent for fk in s.foreign_keys] for s in specs}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [spec for spec in specs if spec.name in ready]
        sorter.done(*ready)


def _compute_load_metrics(outputs: Outputs, spec: TableSpec) -> DataFrame:
    loaded = outputs.read(spec.name).select(F.lit(1).alias("loaded"))
    rejected = outputs.read(quarantine_table_name(spec.name)).select("copies")
    rows_loaded = F.count("loaded")
    rows_rejected = F.coalesce(F.sum("copies"), F.lit(0))
    return union_all([loaded, rejected]).agg(
        F.lit(spec.name).alias("table_name"),
        (rows_loaded + rows_rejected).alias("rows_read"),
        rows_loaded.alias("rows_loaded"),
        rows_rejected.alias("rows_rejected"),
    )
