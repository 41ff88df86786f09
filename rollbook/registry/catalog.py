"""Lookups on the exported catalog of databases, schemas and their objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_text
from rollbook.operators.joins import lookup

READABLE_TYPES = ("table", "view")
CONTAINER_TYPES = ("database", "schema")


def with_parents(objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``parent_name``, ``parent_type`` and ``grandparent_id``; null if no parent is found."""
    parents = catalog.select(
        F.col("object_id").alias("parent_id"),
        F.col("object_name").alias("parent_name"),
        F.col("object_type").alias("parent_type"),
        F.col("parent_id").alias("grandparent_id"),
    )
    return lookup(objects, parents, "parent_id")


def objects_of_type(catalog: DataFrame, *types: str) -> DataFrame:
    """Return objects of the given types with their scopes, for :mod:`rollbook.operators.access`."""
    objects = with_parents(catalog.filter(F.col("object_type").isin(*types)), catalog)
    return objects.select("object_id", "parent_id", "grandparent_id")


def find_objects(catalog: DataFrame, schema: str, name: str) -> DataFrame:
    """Return the ``object_id`` of ``schema.name`` in every database."""
    name_matches = with_parents(
        catalog.filter(normalize_text("object_name") == normalize_text(F.lit(name))),
        catalog,
    )
    in_schema = (F.col("parent_type") == "schema") & (
        normalize_text("parent_name") == normalize_text(F.lit(schema))
    )
    return name_matches.filter(in_schema).select("object_id")
