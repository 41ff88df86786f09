"""Synthetic labelled credentials and benign look-alikes, for users without their own training data."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase
_HEX = _DIGITS + "abcdef"
_BASE62 = _DIGITS + _UPPER + _LOWER
_BASE64_URL = _BASE62 + "-_"

# A part is either a literal string or an (alphabet, min_length, max_length) tuple.
Part = str | tuple[str, int, int]

# Publicly documented formats of common credentials.
_SECRET_FORMATS: dict[str, tuple[Part, ...]] = {
    "aws_key": ("AKIA", (_UPPER + _DIGITS, 16, 16)),
    "aws_session_key": ("ASIA", (_UPPER + _DIGITS, 16, 16)),
    "github_token": ("gh", ("opsu", 1, 1), "_", (_BASE62, 36, 36)),
    "gitlab_token": ("glpat-", (_BASE64_URL, 20, 20)),
    "google_api_key": ("AIza", (_BASE64_URL, 35, 35)),
    "hex_key": ((_HEX, 32, 64),),
    "json_web_token": (*["eyJ", (_BASE64_URL, 17, 50), "."] * 2, (_BASE64_URL, 43, 43)),
    "npm_token": ("npm_", (_BASE62, 36, 36)),
    "slack_token": (
        "xoxb-",
        (_DIGITS, 10, 13),
        "-",
        (_DIGITS, 10, 13),
        "-",
        (_BASE62, 24, 24),
    ),
    "stripe_key": ("sk_live_", (_BASE62, 24, 48)),
    "upper_hex_key": ((_HEX.upper(), 32, 64),),
}
# Negative examples: long strings that are not secrets.
_BENIGN_FORMATS: dict[str, tuple[Part, ...]] = {
    "camel_case_name": (
        (_LOWER, 2, 8),
        *[(_UPPER, 1, 1), (_LOWER, 2, 8)] * 3,
        (_DIGITS, 0, 2),
    ),
    "capitalized_word": ((_UPPER, 1, 1), (_LOWER, 10, 30)),
    "constant_name": (*[(_UPPER, 2, 9), ("_", 0, 1)] * 3, (_UPPER, 2, 9)),
    "number": ((_DIGITS, 10, 40),),
    "slug": (*[(_LOWER, 2, 9), ("-_", 1, 1)] * 3, (_LOWER + _DIGITS, 2, 6)),
    "uuid": ((_HEX, 8, 8), *["-", (_HEX, 4, 4)] * 3, "-", (_HEX, 12, 12)),
    "word": ((_LOWER, 10, 30),),
}


def generate_credential_examples(
    spark: SparkSession, per_format: int = 200
) -> DataFrame:
    """Generate rows with a ``format``, a ``secret`` label and a pseudo-random ``value`` in that format."""
    examples = [
        F.struct(
            F.lit(name).alias("format"),
            F.lit(name in _SECRET_FORMATS).alias("secret"),
            F.concat(
                *[_generate_part(part, f"{name} {n}") for n, part in enumerate(parts)]
            ).alias("value"),
        )
        for name, parts in (_SECRET_FORMATS | _BENIGN_FORMATS).items()
    ]
    return spark.range(0, per_format, numPartitions=1).select(
        F.inline(F.array(*examples))
    )


def _generate_part(part: Part, seed: str) -> Column:
    if isinstance(part, str):
        return F.lit(part)
    alphabet, min_length, max_length = part

    def random_int(position: Column, upper_bound: int) -> Column:
        return F.pmod(F.hash("id", F.lit(seed), position), F.lit(upper_bound))

    def random_char(position: Column) -> Column:
        return F.substr(
            F.lit(alphabet), random_int(position, len(alphabet)) + 1, F.lit(1)
        )

    full_string = F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(max_length)), random_char), ""
    )
    return F.left(
        full_string, min_length + random_int(F.lit(0), max_length - min_length + 1)
    )
