"""Reports on catalog objects and their dependencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_text
from rollbook.operators.graphs import (
    find_chain_ends,
    longest_path_lengths,
    find_reachable_nodes,
)
from rollbook.operators.joins import lookup, salted_lookup, union_all
from rollbook.registry.catalog import (
    CONTAINER_TYPES,
    READABLE_TYPES,
    find_objects,
    with_parents,
)
from rollbook.registry.tables import CATALOG_OBJECTS, OBJECT_DEPENDENCIES
from rollbook.sources.inputs import Inputs
from rollbook.sources.scratch import materialize


def objects_per_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count objects by schema name and type, combining same-named schemas across databases."""
    catalog = Inputs(spark, input_dir).read(CATALOG_OBJECTS)
    child_counts = catalog.groupBy("parent_id", "object_type").agg(
        F.count("*").alias("total")
    )
    return (
        with_parents(child_counts, catalog)
        .filter(F.col("parent_type") == "schema")
        .groupBy(normalize_text("parent_name").alias("schema_name"), "object_type")
        .agg(F.sum("total").alias("total"))
        .orderBy("schema_name", "object_type")
    )


def direct_dependents(
    spark: SparkSession,
    input_dir: str,
    *,
    schema: str = "registry",
    name: str = "enrollments"
) -> DataFrame:
    """List each reference to ``schema.name``, in any database, with the referencing object."""
    inputs = Inputs(spark, input_dir)
    catalog = inputs.read(CATALOG_OBJECTS)
    edges = inputs.read(OBJECT_DEPENDENCIES).toDF("object_id", "target_id")
    targets = find_objects(catalog, schema, name).toDF("target_id")
    target_edges = lookup(edges.distinct(), targets, "target_id", "left_semi")
    dependents = with_parents(
        lookup(target_edges, catalog, "object_id", "inner"), catalog
    )
    return salted_lookup(edges, dependents, edges.columns, "inner").select(
        "target_id",
        F.col("parent_name").alias("referencing_schema"),
        F.col("object_name").alias("referencing_object"),
    )


def transitive_dependents(
    spark: SparkSession,
    input_dir: str,
    *,
    schema: str = "registry",
    name: str = "enrollments"
) -> DataFrame:
    """Find all transitive dependents of ``schema.name``, with the shortest distance to each."""
    inputs = Inputs(spark, input_dir)
    targets = find_objects(inputs.read(CATALOG_OBJECTS), schema, name).toDF("origin")
    reverse_edges = inputs.read(OBJECT_DEPENDENCIES).toDF("neighbor", "node")
    return find_reachable_nodes(targets, reverse_edges).toDF(
        "target_id", "object_id", "distance"
    )


def broken_dependencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the objects whose definition references a missing or unresolved object.

    Views and synonyms that aren't bound to their tables survive a drop, and fail only when read.
    """
    inputs = Inputs(spark, input_dir)
    catalog = inputs.read(CATALOG_OBJECTS)
    edges = inputs.read(OBJECT_DEPENDENCIES).toDF("user_id", "object_id").distinct()
    dangling_edges = lookup(
        edges, catalog.select("object_id"), "object_id", "left_anti"
    )
    per_dependent = dangling_edges.groupBy(F.col("user_id").alias("object_id")).agg(
        F.count("object_id").alias("missing_objects"),
        F.bool_or(F.isnull("object_id")).alias("has_unresolved"),
    )
    return catalog.drop("parent_id").join(per_dependent, "object_id")


def resolve_synonyms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each synonym to its final target, following chains of synonyms.

    ``status`` is ``resolved`` for a table or view and ``other_type`` for any other target. A chain
    has no target if it ends at a synonym that references multiple ids (``ambiguous``) or no
    existing object (``dangling``), or if it revisits a synonym (``cycle``).
    """
    inputs = Inputs(spark, input_dir)
    catalog = inputs.read(CATALOG_OBJECTS)
    by_object = inputs.read(OBJECT_DEPENDENCIES).groupBy(
        F.col("referencing_id").alias("object_id")
    )
    min_id = F.min("referenced_id")
    max_id = F.max("referenced_id")
    references = by_object.agg(
        min_id.alias("neighbor"), (min_id < max_id).alias("ambiguous")
    )
    is_synonym = F.col("object_type") == "synonym"
    synonyms = materialize(
        catalog.filter(is_synonym).join(references, "object_id", "left")
    )

    edges = synonyms.filter("not ambiguous").select(
        F.col("object_id").alias("node"), "neighbor"
    )
    chains = synonyms.join(
        find_chain_ends(edges), F.col("object_id") == F.col("node"), "left"
    ).select(
        F.col("object_id").alias("synonym_id"),
        F.col("object_name").alias("synonym_name"),
        F.when(F.isnull("node"), F.col("object_id"))
        .otherwise(F.col("end"))
        .alias("object_id"),
        "hops",
    )
    candidate_targets = union_all(
        [synonyms, with_parents(catalog.filter(~is_synonym), catalog)]
    )
    status = (
        F.when(F.isnull("object_id"), "cycle")
        .when(F.col("object_type").isin(*READABLE_TYPES), "resolved")
        .when(~is_synonym, "other_type")
        .when(F.col("ambiguous"), "ambiguous")
        .otherwise("dangling")
    )
    target_columns = {
        "target_id": F.col("object_id"),
        "target_schema": F.col("parent_name"),
        "target_name": F.col("object_name"),
        "target_type": F.col("object_type"),
        "hops": F.col("hops").cast("int"),
    }
    return lookup(chains, candidate_targets, "object_id").select(
        "synonym_id",
        "synonym_name",
        status.alias("status"),
        *[
            F.when(~is_synonym, value).alias(name)
            for name, value in target_columns.items()
        ],
    )


def object_build_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each object a topological level (``wave``): create ascending, and drop descending.

    An object that is in a cycle, or depends on one, cannot be built and has a null ``wave``.
    """
    inputs = Inputs(spark, input_dir)
    catalog = inputs.read(CATALOG_OBJECTS)
    edges = inputs.read(OBJECT_DEPENDENCIES).toDF("node", "neighbor")
    edges = edges.filter(F.col("node") != F.col("neighbor")).distinct()
    for column in edges.columns:
        edges = lookup(
            edges, catalog.select(F.col("object_id").alias(column)), column, "left_semi"
        )
    buildable = catalog.filter(~F.col("object_type").isin(*CONTAINER_TYPES))
    levels = longest_path_lengths(
        buildable.select(F.col("object_id").alias("node")), edges
    )
    return levels.toDF("object_id", "wave")
