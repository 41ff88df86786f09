"""Finding benchmark text in training documents, with built-in functions only.

Texts are compared by their words: runs of ASCII letters and digits and of any other than ASCII
characters, with A to Z in lower case. Each run of ``window_words`` words of a benchmark item is a
window; a shorter item is one window, and an item without words has none.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import (
    document_key,
    store,
    sanitize_text,
    join_document_results,
    exclude_documents,
    remove_at_positions,
)
from rollbook.operators.joins import union_all

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"
# About what a row costs in a broadcast hash table, besides its values.
_ROW_BYTES = 96


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 128 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each ``document`` with its ``n_words``, its ``hit_words`` and the ``items`` that hit them.

    ``benchmark`` has the columns ``item_id`` and ``text``. A word is hit if it lies inside any
    occurrence of a window; ``hit_words`` has the positions of those words, from 0, and ``items``
    the ids as sorted strings. An item without an id hits words but is not listed. Null and empty
    texts have no words, an empty benchmark hits nothing, and repeated rows are reported once.

    The windows are broadcast as a hash set and every hit is verified on its words, so only hits
    and one row per document are shuffled. A set larger than ``broadcast_bytes`` is cut into parts
    of that size, and the documents are scanned once for each.
    """
    windows = store(_build_ngram_index(benchmark, window_words))
    row_bytes = (
        F.octet_length("phrase") + F.octet_length(F.to_json("items")) + _ROW_BYTES
    )
    size, widths = windows.agg(F.sum(row_bytes), F.collect_set("width")).first()
    parts = math.ceil((size or 1) / broadcast_bytes)
    texts = docs.select(
        document_key(id_column, text_column).alias("document"),
        _extract_words(text_column).alias("words"),
    )
    part = F.pmod("window_hash", F.lit(parts))
    scans = [
        _find_ngram_hits(texts, windows.filter(part == n), widths or [1])
        for n in range(parts)
    ]
    # Storing each scan lets its broadcast go before the next one is made.
    hits = scans[0] if parts == 1 else union_all(map(store, scans))

    def gathered(arrays: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays)))).alias(
            arrays
        )

    return hits.groupBy("document", "n_words").agg(
        gathered("hit_words"), gathered("items")
    )


def drop_contaminated(
    docs: DataFrame,
    hits: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows in which :func:`find_benchmark_hits` found no hit, with their columns unchanged."""
    return exclude_documents(
        docs, document_key(id_column, text_column), _filter_contaminated(hits)
    )


def cut_contaminated_spans(
    docs: DataFrame,
    hits: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All rows, with every hit word and the separators after it cut from the text.

    Texts without a hit, null ones among them, stay as they are.
    """

    def cut(found: Column) -> dict[str, Column]:
        words = F.regexp_extract_all(text_column, F.lit(_WORD + _GAP), 0)
        rest = F.array_join(remove_at_positions(words, found["hit_words"]), "")
        shortened = F.concat(F.regexp_extract(text_column, f"^{_GAP}", 0), rest)
        return {
            text_column: F.when(found.isNull(), F.col(text_column)).otherwise(shortened)
        }

    spans = store(_filter_contaminated(hits).select("document", "hit_words"))
    return join_document_results(docs, document_key(id_column, text_column), spans, cut)


def _filter_contaminated(hits: DataFrame) -> DataFrame:
    return hits.filter(F.size("hit_words") > 0)


def _extract_words(text_column: str) -> Column:
    lowered = F.translate(
        sanitize_text(text_column), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD), 0)


def _build_ngram_index(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The distinct windows, each with the items that hold it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _extract_words("text").alias("words")
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy(F.slice("words", F.col("start"), window_words).alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
        .select(
            F.xxhash64("window").alias("window_hash"),
            F.array_join("window", " ").alias("phrase"),
            F.size("window").alias("width"),
            "items",
        )
    )


def _find_ngram_hits(
    texts: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """The verified hits, and a row for the start of each document, so that none goes missing."""
    # The outer form keeps empty texts, and spares the second split that a filter for them takes.
    starts = texts.select("*", F.posexplode_outer("words").alias("start", "word"))
    probes = starts.withColumn("width", F.explode(F.lit(widths)))
    start, width = F.col("start"), F.col("width")
    window = F.slice("words", start + 1, width)
    hash_set = F.broadcast(windows.drop("width"))
    probed = probes.join(hash_set, F.xxhash64(window) == F.col("window_hash"), "left")
    verified = (F.col("phrase") == F.array_join(window, " ")) & (
        start + width <= F.size("words")
    )
    hit = F.isnotnull("phrase") & verified
    return probed.filter(hit | (F.coalesce(start, F.lit(0)) == 0)).select(
        "document",
        F.size("words").cast("bigint").alias("n_words"),
        F.when(hit, F.sequence(start, start + width - 1)).alias("hit_words"),
        F.when(hit, F.col("items")).alias("items"),
    )
