"""Edit distance and its filters as built-in expressions. An edit concerns one code point."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import bound

# The band of 2 * edits + 1 diagonals, and the carry out of it, must fit a signed 64-bit word.
MAX_EDITS = 30


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Whether at most ``max_edits`` insertions, deletions and replacements turn one into the other.

    Only the diagonals of the distance table that such a path can touch are kept, as bits of one
    word, so each character costs a few word operations (Hyyrö, Nordic Journal of Computing, 2003).
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")

    def past_common_start(pair: Column) -> Column:
        """Reversed, so that doing this twice leaves only the part in which the texts differ."""
        common = common_prefix_length(pair[0], pair[1])
        return bound(
            common, lambda n: F.transform(pair, lambda t: F.reverse(F.substr(t, n + 1)))
        )

    def distance(pair: Column) -> Column:
        first, second = (F.array_remove(F.split(pair[n], ""), "") for n in (0, 1))
        excess = F.length(pair[0]) - F.length(pair[1])
        texts = F.struct(
            F.when(excess < 0, second).otherwise(first).alias("longer"),
            F.when(excess < 0, first).otherwise(second).alias("shorter"),
            F.abs(excess).alias("excess"),
        )
        return bound(texts, lambda own: _banded_distance(own, max_edits))

    differing = bound(bound(F.array(left, right), past_common_start), past_common_start)
    return bound(differing, distance) <= max_edits


def common_prefix_length(left: Column, right: Column) -> Column:
    """How many characters two texts begin with alike, found by halving."""

    def extend(known: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        own, other = (text.substr(known + 1, stride) for text in (left, right))
        return F.when(
            (own == other) & (F.length(own) == stride), known + stride
        ).otherwise(known)

    powers = F.sequence(F.log2(F.length(left) + 1).cast("int"), F.lit(0))
    return F.aggregate(powers, F.lit(0), extend)


def bigram_parity_sketch(text: Column) -> Column:
    """A 64-bit sketch in which each pair of neighbouring characters flips one bit."""

    def sketch(characters: Column) -> Column:
        def bit(character: Column, position: Column) -> Column:
            bigram = F.hash(character, F.get(characters, position + 1))
            return F.call_function("shiftleft", _long(1), bigram)

        return F.aggregate(
            F.transform(characters, bit), _long(0), lambda a, b: a.bitwiseXOR(b)
        )

    return bound(F.split(text, ""), sketch)


def may_be_within_distance(
    left_sketch: Column, right_sketch: Column, max_edits: int
) -> Column:
    """False only for texts further apart: an edit removes two bigrams and adds two at most."""
    return F.bit_count(left_sketch.bitwiseXOR(right_sketch)) <= 4 * max_edits


def with_segments(
    rows: DataFrame, text_column: str, max_edits: int, step: int
) -> DataFrame:
    """Add ``segments``: the substrings that a text probes, some of which are ``indexed``.

    Each has a hashed ``key``, a ``start`` from 1 and a ``width``. A text is indexed under
    ``max_edits + 1`` disjoint segments whose width follows from its length; the last one ends with
    the text. Any text within ``max_edits`` of it holds one of them unchanged, and one such segment
    has moved no further than there are segments before it (Li and others, "Pass-Join", VLDB 2011).
    So a text probes those few places, for each width that a text close to its length can have.
    Widths are multiples of ``step``: the larger it is, the more often there is only one of them.
    """

    def width_at(change: int) -> Column:
        steps = F.greatest(F.col("_length") + change, F.lit(0)) / (
            step * (max_edits + 1)
        )
        return steps.cast("int") * step

    def segment(width: Column, number: int, shift: int) -> Column:
        start = (
            F.col("_length") - width if number == max_edits else number * width + shift
        ) + 1
        start = F.greatest(start, F.lit(1))
        key = F.xxhash64(F.lit(number), width, F.col(text_column).substr(start, width))
        indexed = F.lit(False) if shift else width == F.col("_widths")[0]
        fields = {"key": key, "indexed": indexed, "start": start, "width": width}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    places = [(n, shift) for n in range(max_edits) for shift in range(-n, n + 1)] + [
        (max_edits, 0)
    ]
    by_width = F.transform(
        "_widths", lambda width: F.array(*[segment(width, *p) for p in places])
    )
    widths = F.array_distinct(F.array(*map(width_at, (0, -max_edits, max_edits))))
    return (
        rows.withColumn("_length", F.length(text_column))
        .withColumn("_widths", widths)
        .withColumn("segments", F.flatten(by_width))
        .drop("_length", "_widths")
    )


def _banded_distance(texts: Column, max_edits: int) -> Column:
    """The distance if it is at most ``max_edits``, or else some greater number.

    ``rises`` and ``falls`` mark where the last column of the table goes up or down by one. The
    distance is followed along the diagonal that ends in the last cell, where it never falls.
    """
    band = _long((1 << 2 * max_edits + 1) - 1)

    def state(rises: Column, falls: Column, distance: Column, column: Column) -> Column:
        values = {
            "rises": rises,
            "falls": falls,
            "distance": distance,
            "column": column,
        }
        return F.struct(*[value.alias(name) for name, value in values.items()])

    def neither(first: Column, second: Column) -> Column:
        return first.bitwiseOR(second).bitwiseXOR(band)

    def step(last: Column, character: Column) -> Column:
        rises = last["rises"]
        falls = last["falls"]
        column = last["column"]
        tests = [
            F.when(
                F.get(texts["longer"], column + (bit - max_edits)) == character,
                _long(1 << bit),
            )
            for bit in range(2 * max_edits + 1)
        ]

        def level_diagonals(matches: Column) -> Column:
            carried = (matches.bitwiseAND(rises) + rises).bitwiseXOR(rises)
            return carried.bitwiseOR(matches).bitwiseOR(falls).bitwiseAND(band)

        def advance(level: Column) -> Column:
            rises_across = falls.bitwiseOR(neither(level, rises))
            level_below = F.shiftright(level, 1)
            return state(
                level.bitwiseAND(rises).bitwiseOR(neither(level_below, rises_across)),
                level_below.bitwiseAND(rises_across),
                last["distance"] + 1 - F.getbit(level, texts["excess"] + max_edits),
                column + 1,
            )

        matches = reduce(add, (test.otherwise(_long(0)) for test in tests))
        advanced = bound(bound(matches, level_diagonals), advance)
        return F.when(last["distance"] > max_edits, last).otherwise(advanced)

    lower_half = _long((1 << max_edits + 1) - 1 << max_edits)
    first = state(lower_half, _long(0), texts["excess"], F.lit(0))
    return F.aggregate(texts["shorter"], first, step)["distance"]


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")
