"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

All of it runs on built-in functions. Exact copies are merged first. The distinct lines then meet
on hashed segments, and only those that share a segment are read again to be compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import (
    document_key,
    store,
    materialize_and_clean_up,
    join_document_results,
    remove_at_positions,
)
from rollbook.llm.edit_distance import with_segments
from rollbook.llm.edit_join import FIRST_STEP, find_near_duplicates
from rollbook.operators.joins import lookup, bloom_prefilter


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_near_chars: int = 32,
    with_counts: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All rows, with each line cut from the text that repeats an earlier line of the corpus.

    Lines end at line feeds and are ordered by document id, null last, then by position. A line
    repeats any earlier one that is equal, or that is within ``max_edits`` edits if both have
    ``min_near_chars`` characters; shorter lines are that close by chance. Blank lines, null texts
    and empty texts stay as they are. Rows equal in id and text are one document, so they don't
    repeat each other. ``with_counts`` adds ``n_exact_lines`` and ``n_near_lines``, the lines cut.
    """
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("document"), F.col(text_column).alias("text"))

    def by_document() -> DataFrame:
        repeats = _repeats(texts, max_edits, min_near_chars)
        return repeats.groupBy(F.col("place.document").alias("document")).agg(
            F.collect_list("place.position").alias("positions"),
            F.count_if("exact").alias("n_exact_lines"),
            F.count_if(~F.col("exact")).alias("n_near_lines"),
        )

    def rewrite(found: Column) -> dict[str, Column]:
        kept = remove_at_positions(F.split(text_column, "\n"), found["positions"])
        text = F.when(found.isNull(), F.col(text_column)).otherwise(
            F.array_join(kept, "\n")
        )
        counts = ("n_exact_lines", "n_near_lines") if with_counts else ()
        return {text_column: text} | {
            name: F.coalesce(found[name], F.lit(0)) for name in counts
        }

    return join_document_results(
        docs, key, materialize_and_clean_up(by_document), rewrite
    )


def _repeats(texts: DataFrame, max_edits: int, min_near_chars: int) -> DataFrame:
    """The ``place`` of every line that goes, and whether it is an ``exact`` copy."""
    occurrences = store(
        with_segments(_explode_lines(texts), "text", max_edits, FIRST_STEP).select(
            "place",
            F.unhex(F.md5("text")).alias("digest"),
            F.when(F.length("text") >= min_near_chars, F.col("segments.key")).alias(
                "keys"
            ),
        )
    )
    firsts = occurrences.groupBy("digest").agg(
        F.min("place").alias("place"),
        F.count("*").alias("copies"),
        F.first("keys").alias("keys"),
    )
    distinct = store(firsts.withColumn("line", F.monotonically_increasing_id()))

    copied = distinct.filter(F.col("copies") > 1).select(
        "digest", F.col("place").alias("first")
    )
    copies = (
        bloom_prefilter(occurrences, copied.select("digest"))
        .select("digest", "place")
        .distinct()
    )
    exact = lookup(copies, copied, "digest", "inner").filter(
        F.col("place") != F.col("first")
    )
    near = find_near_duplicates(_find_candidate_lines(texts, distinct), max_edits)
    return exact.select("place", F.lit(True).alias("exact")).union(
        near.select("place", F.lit(False))
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """The ``place`` and ``text`` of each line that is not blank."""
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("position", "text")
    )
    place = F.struct("document", "position").alias("place")
    return lines.filter(F.col("text").rlike(r"\S")).select(place, "text")


def _find_candidate_lines(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """The distinct lines that share a segment with another, with their text and those keys."""
    entries = distinct.select("line", "place", F.explode("keys").alias("key"))
    shared = store(
        entries.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    sharing = lookup(bloom_prefilter(entries, shared), shared, "key", "left_semi")
    places = store(
        sharing.groupBy("line", "place").agg(F.collect_list("key").alias("shared"))
    )
    lines = bloom_prefilter(
        _explode_lines(bloom_prefilter(texts, places.select("place.document"))),
        places.select("place"),
    )
    return lines.dropDuplicates(["place"]).join(places, "place")
