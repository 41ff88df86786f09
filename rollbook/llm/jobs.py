"""Jobs that run each corpus operator on a directory of tables with production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ...) and, for the jobs that need them,
``labels`` (``doc_id``, ``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``). See each operator for how it handles nulls and duplicate rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.credential_examples import generate_credential_examples
from rollbook.llm.decontamination import find_benchmark_hits
from rollbook.llm.html_text import extract_main_text, labelled_blocks, train_block_tree
from rollbook.llm.jaccard_join import cluster_similar_documents
from rollbook.llm.license_scan import find_licenses
from rollbook.llm.license_templates import common_templates
from rollbook.llm.line_dedup import drop_duplicate_lines
from rollbook.llm.packing import tokenize_and_split, pack_pieces
from rollbook.llm.quality import evaluate_quality, learn_quality_rules
from rollbook.llm.secret_scan import PATTERNS, find_secrets, learn_formats
from rollbook.llm.shards import write_shards
from rollbook.llm.tokens import Vocabulary
from rollbook.llm.toxicity import learn_lexicon, score_toxicity
from rollbook.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs = read_table(spark, input_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, input_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(docs, rules)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rule"
    )


def deduplicated_lines(
    spark: SparkSession, input_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Return each document's text without duplicate lines, with counts of the lines removed."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return drop_duplicate_lines(docs, max_edits, with_counts=True)


def near_duplicate_classes(
    spark: SparkSession, input_dir: str, *, recall: float = 0.99
) -> DataFrame:
    """Return each document's near-duplicate cluster (identified by its lowest id) and link count."""
    clusters = cluster_similar_documents(
        read_table(spark, input_dir, "documents"), recall=recall
    )
    return clusters.select(
        F.col("document.id").alias("doc_id"),
        F.col("first.id").alias("class_id"),
        "n_links",
        "class_size",
    )


def benchmark_overlap(
    spark: SparkSession, input_dir: str, *, window_words: int = 10
) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a hash of the matched items."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_hits(docs, benchmark, window_words).select(
        F.col("document.id").alias("doc_id"),
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def license_report(
    spark: SparkSession, input_dir: str, *, min_coverage: float = 0.9
) -> DataFrame:
    """Return each document's detected licenses (comma-separated), highest coverage and spans."""
    docs = read_table(spark, input_dir, "documents")
    matches = F.col("license_matches")
    return find_licenses(docs, common_templates(), min_coverage).select(
        "doc_id",
        F.array_join(F.sort_array(F.array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("coverage"),
        _format_spans(matches, "license").alias("spans"),
    )


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the fixed-pattern matches."""
    formats = learn_formats(generate_credential_examples(spark))
    scanned = find_secrets(read_table(spark, input_dir, "documents"), formats)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *[_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_format_spans(filter_by_kind(*PATTERNS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the ids from training for evaluation."""
    docs, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    return score_toxicity(docs, learn_lexicon(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("toxic_terms", ",").alias("terms"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    tree = train_block_tree(labelled_blocks(spark))
    texts = extract_main_text(read_table(spark, input_dir, "pages"), tree)
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, *, tokenizer_file: str = ""
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_table(spark, input_dir, "documents"), tokenizer_file)


def build_packing_plan(docs: DataFrame, tokenizer_file: str = "") -> DataFrame:
    """Tokenize and pack documents with EOS token id 0, replacing token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, Vocabulary.load(tokenizer_file), SEQUENCE_TOKENS, end_id=0
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(
        with_checksums, SEQUENCE_TOKENS, tie_breakers=["doc_id", "piece", "ids_crc32"]
    )


def training_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_file: str = "",
    key: int = 0,
) -> DataFrame:
    """Write all documents as binary shards in training order and return each sequence's location.

    Each document ends with the vocabulary's first special token.
    """
    docs = read_table(spark, input_dir, "documents")
    vocabulary = Vocabulary.load(tokenizer_file)
    shard_dir = output_dir or str(new_scratch_path(spark, "shards"))
    return write_shards(
        docs, shard_dir, vocabulary, vocabulary.special_ids[0], key, SEQUENCE_TOKENS
    )


def _array_size(elements: Column | str) -> Column:
    return F.size(elements).cast("bigint")


def _format_spans(spans: Column, name: str) -> Column:
    """Format spans as a comma-separated list of ``name:start:end``."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s[name], s["start"], s["end"])
    )
    return F.array_join(parts, ",")
