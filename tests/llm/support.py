"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = (
    "_working_0",
    "document",
    "words",
    "place",
    "group",
    "id",
    "label",
    "a.b",
    "rank",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CLASHING_NAMES])


def words(seed: int, count: int) -> list[str]:
    """Generate random words with negligible overlap between seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghkmnprstvz", k=rng.randint(4, 7)))
        for _ in range(count)
    ]


def prose(seed: int, count: int = 40) -> str:
    return " ".join(words(seed, count))


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance by evaluating the full DP table row by row."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def apply_random_edits(
    rng: random.Random, text: str, max_edits: int, alphabet: str = "abé😀 "
) -> str:
    """Apply up to `max_edits` random insertions, deletions and substitutions to the text."""
    for _ in range(max_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text
