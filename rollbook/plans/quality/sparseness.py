"""Null-rate profiling for optional columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import union_all
from rollbook.registry.tables import FEEDS, INPUT_TABLES
from rollbook.sources.inputs import Inputs
from rollbook.spec import TableSpec


def sparse_column_profile(
    spark: SparkSession, input_dir: str, *, sparse_from: float = 0.6
) -> DataFrame:
    """Count nulls in each optional column to identify candidates for a separate table.

    A column ``is_sparse`` if its null rate is at least ``sparse_from``. Duplicate records in feeds
    are counted once. Empty tables are excluded.
    """
    inputs = Inputs(spark, input_dir)
    specs = [spec for spec in INPUT_TABLES if _optional_columns(spec)]
    profile = union_all(_null_counts(inputs.read(spec), spec) for spec in specs)
    is_sparse = F.col("null_rows") / F.col("row_count") >= sparse_from
    return profile.filter(F.col("row_count") > 0).withColumn("is_sparse", is_sparse)


def _optional_columns(spec: TableSpec) -> list[str]:
    return [
        field.name for field in spec.fields if not field.required and not field.computed
    ]


def _null_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    columns = _optional_columns(spec)
    null_flags = df.select(
        *spec.key, *[F.isnull(column).alias(column) for column in columns]
    )
    records = null_flags.distinct() if spec in FEEDS else null_flags
    null_count_exprs = [F.count_if(column).alias(column) for column in columns]
    return (
        records.agg(F.count("*").alias("row_count"), *null_count_exprs)
        .unpivot("row_count", columns, "column_name", "null_rows")
        .select(
            F.lit(spec.name).alias("table_name"),
            "column_name",
            "row_count",
            "null_rows",
        )
    )
