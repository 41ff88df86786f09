"""Finding the texts that are within a few edits of an earlier one, with built-in functions only.

The texts come as rows of ``line``, a unique number; ``place``, which orders them; ``text``; and
``shared``, the keys of those of its segments that another text has too.

An *entry* puts a line under a hashed ``key``, either ``indexed`` or only to probe. Its ``rest`` is
the text without what all lines under that key have in common. Lines that are close and share a
segment are still close once both have lost it, so rests can be indexed like texts.

One match settles a line, so the cheapest chances are tried first, and only open lines go on. An
entry is marked as ``settled`` before it is cut into finer ones, which inherit the mark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import store
from rollbook.llm.edit_distance import (
    bigram_parity_sketch,
    common_prefix_length,
    may_be_within_distance,
    with_segments,
    within_edit_distance,
)
from rollbook.operators.joins import (
    many_to_many_join,
    lookup,
    mark_present,
    bloom_prefilter,
    union_all,
)

# Whole texts are many, and get few segment widths. Rests are short, and need all their characters.
FIRST_STEP, _LATER_STEP = 4, 1
# A key is crowded if its lines would take more than so many comparisons for each entry.
CROWDED_COMPARISONS = 128
# Beyond so many comparisons, a key is indexed again even if that pays off only a level later: the
# strangers under it must be split off before the others show what they have in common.
_COMPARISON_LIMIT = 1 << 26


def find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """The ``line`` and ``place`` of each text that is within ``max_edits`` of an earlier one.

    Each line first meets only the earliest line under each of its keys, which settles a mass of
    near copies in linear time. Crowded keys, such as those of a template with a counter or a date,
    are indexed again on their rests for as long as that saves comparisons. The lines that are still
    open then meet all lines under their keys, in tiles of bounded size.
    """
    sketch = bigram_parity_sketch(F.col("text")).alias("sketch")
    own = F.struct("place", "line", F.length("text").alias("length"), sketch)
    search = _NearDuplicateSearch(store(lines.withColumn("own", own)), max_edits)
    entries = _build_initial_entries(search.lines, max_edits)
    keyed = store(entries.drop("rest"))
    search.meet_earliest(keyed.filter("indexed"))

    leaves, marked = [], search.marked(keyed)
    while not (
        crowded := store(_estimate_comparisons(marked).filter("crowded"))
    ).isEmpty():
        keys = crowded.select("key")
        rests = store(
            _strip_common_affixes(
                lookup(bloom_prefilter(entries, keys), keys, "key", "left_semi")
            )
        )
        search.meet_earliest(
            _rekey_without_prefix_or_suffix(rests.filter("indexed"), max_edits)
        )
        rests = store(search.still_crowded(rests))
        relieved = store(_select_keys_to_index(rests, max_edits, patient=not leaves))
        if relieved.isEmpty():
            break
        leaves.append(lookup(keyed, relieved, "key", "left_anti"))
        marked = store(
            _finer_entries(lookup(rests, relieved, "key", "left_semi"), max_edits)
        )
        entries = marked.drop("settled")
        keyed = entries.drop("rest")
    return search.meet_all(union_all([*leaves, keyed]))


class _NearDuplicateSearch:
    """The stored ``lines``, and those of them that are ``settled`` as repeats so far."""

    def __init__(self, lines: DataFrame, max_edits: int):
        self.lines, self.max_edits = lines, max_edits
        self.settled = lines.select("line", "place").limit(0)
        self._close = within_edit_distance(
            F.col("text"), F.col("other_text"), max_edits
        )

    def meet_earliest(self, entries: DataFrame) -> None:
        """Settle the lines that are near the earliest one under one of their keys."""
        earliest = entries.groupBy("key").agg(F.min("own").alias("other"))
        self.settled = store(
            self._settled_by(lookup(self._open(entries), earliest, "key"))
        )

    def meet_all(self, entries: DataFrame) -> DataFrame:
        """All settled lines, once the open ones have met every indexed line under their keys."""
        index = entries.filter("indexed").select("key", F.col("own").alias("other"))
        return self._settled_by(
            many_to_many_join(store(self._open(entries)), index, "key")
        )

    def still_crowded(self, entries: DataFrame) -> DataFrame:
        """The marked entries of the keys that the lines settled so far have not relieved."""
        marked = store(self.marked(entries))
        return lookup(
            marked,
            _estimate_comparisons(marked).filter("crowded").select("key"),
            "key",
            "left_semi",
        )

    def marked(self, entries: DataFrame) -> DataFrame:
        """Add ``settled``: whether the entry's line is known to be a repeat."""
        return mark_present(entries, self.settled.select("line"), "settled")

    def _open(self, entries: DataFrame) -> DataFrame:
        return entries.join(self.settled, "line", "left_anti")

    def _settled_by(self, pairs: DataFrame) -> DataFrame:
        """The filters run inside the join that makes the pairs; texts are fetched for the rest."""
        plausible = pairs.filter(
            may_be_within_distance(
                F.col("own.sketch"), F.col("other.sketch"), self.max_edits
            )
            & (F.abs(F.col("own.length") - F.col("other.length")) <= self.max_edits)
            & (F.col("other.place") < F.col("own.place"))
        )
        candidates = plausible.select(
            "line", F.col("other.line").alias("other")
        ).distinct()
        own = lookup(
            candidates, self.lines.select("line", "place", "text"), "line", "inner"
        )
        others = self.lines.select("line", "text").toDF("other", "other_text")
        verified = lookup(own, others, "other", "inner").filter(self._close)
        return self.settled.union(verified.select("line", "place").distinct())


def _build_initial_entries(lines: DataFrame, max_edits: int) -> DataFrame:
    whole = {
        "key": F.lit(0).cast("bigint"),
        "indexed": F.lit(True),
        "rest": F.col("text"),
    }
    segmented = with_segments(lines.withColumns(whole), "rest", max_edits, FIRST_STEP)
    parts = segmented.withColumn("part", F.explode_outer("segments"))
    return _build_segment_entries(
        parts.filter(F.array_contains("shared", F.col("part.key")))
    )


def _finer_entries(rests: DataFrame, max_edits: int) -> DataFrame:
    """The entries of marked rests. A settled line looks for no other, though others may find it."""
    needed = F.filter("segments", lambda part: ~F.col("settled") | part["indexed"])
    segmented = with_segments(
        rests.filter("indexed or not settled"), "rest", max_edits, _LATER_STEP
    )
    return _build_segment_entries(
        segmented.withColumn("part", F.explode_outer(needed)), "settled"
    )


def _build_segment_entries(parts: DataFrame, *kept: str) -> DataFrame:
    """An entry for each segment of a rest, keyed under the ``parent`` key of that rest."""
    return parts.select(
        "line",
        "own",
        F.col("key").alias("parent"),
        F.xxhash64("key", "part.key").alias("key"),
        (F.col("indexed") & F.col("part.indexed")).alias("indexed"),
        F.overlay("rest", F.lit(""), "part.start", "part.width").alias("rest"),
        *kept,
    )


def _estimate_comparisons(marked: DataFrame) -> DataFrame:
    """The ``comparisons`` that each ``key`` still needs, and whether that makes it crowded."""
    comparisons = F.count_if(~F.col("settled")).cast("double") * F.count_if("indexed")
    crowded = comparisons > CROWDED_COMPARISONS * F.count("*")
    by_key = marked.groupBy("parent", "key")
    return by_key.agg(comparisons.alias("comparisons"), crowded.alias("crowded"))


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """The entries without the beginning and the ending that all rests under their key share."""
    rest = F.col("rest")
    extremes = [
        pick(text) for text in (rest, F.reverse(rest)) for pick in (F.min, F.max)
    ]
    by_key = entries.groupBy("key").agg(
        F.array(*extremes).alias("extremes"), F.min(F.length(rest)).alias("shortest")
    )
    head, tail = (
        common_prefix_length(*[F.col("extremes")[n + k] for k in (0, 1)])
        for n in (0, 2)
    )
    ends = by_key.select(
        "key", head.alias("head"), F.least(head + tail, "shortest").alias("both")
    )
    middle = rest.substr(F.col("head") + 1, F.length(rest) - F.col("both"))
    return lookup(entries, ends, "key").withColumn("rest", middle).drop("head", "both")


def _rekey_without_prefix_or_suffix(entries: DataFrame, max_edits: int) -> DataFrame:
    """Entries keyed on all but the first or the last ``max_edits`` characters of their rest."""
    kept = F.length("rest") - max_edits
    keys = F.xxhash64("key", F.left("rest", kept)), F.xxhash64(
        F.right("rest", kept), "key"
    )
    return entries.withColumn("key", F.explode(F.array(*keys)))


def _select_keys_to_index(rests: DataFrame, max_edits: int, patient: bool) -> DataFrame:
    """The keys whose marked rests would need fewer comparisons if indexed."""
    finer = _estimate_comparisons(_finer_entries(rests, max_edits))
    remaining = (
        finer.groupBy("parent").agg(F.sum("comparisons")).toDF("key", "remaining")
    )
    overwhelming = F.lit(patient) & (F.col("comparisons") > _COMPARISON_LIMIT)
    weighed = _estimate_comparisons(rests).join(remaining, "key")
    return weighed.filter(
        (F.col("remaining") < F.col("comparisons")) | overwhelming
    ).select("key")
