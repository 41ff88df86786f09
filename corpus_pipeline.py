"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four preserve the document
schema; the last returns the position of each document chunk in the packed sequences.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import materialize_and_clean_up
from rollbook.llm.decontamination import drop_contaminated, find_benchmark_hits
from rollbook.llm.jaccard_join import keep_one_per_cluster, cluster_similar_documents
from rollbook.llm.jobs import build_packing_plan, read_table
from rollbook.llm.line_dedup import drop_duplicate_lines
from rollbook.llm.quality import filter_by_quality, learn_quality_rules


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the fixed rules and those learned from ``labels``. This also drops null texts."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars``, and drop documents that end up blank."""
    deduplicated = drop_duplicate_lines(docs).filter(F.col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return keep_one_per_cluster(docs, cluster_similar_documents(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from a ``benchmark`` item."""
    hits = find_benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, hits)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into as few sequences as possible."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
    return docs
