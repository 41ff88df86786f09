"""String expressions for comparing, sorting, concatenating and splitting names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_case(text: Column | str) -> Column:
    """Convert to uppercase. The Unicode collation makes this independent of the JVM locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def lower_case(text: Column | str) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def normalize_text(text: Column | str) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces.

    Accents, leading spaces and other whitespace remain significant. The result is a plain string,
    so keys built from it support hash aggregation, unlike keys with a case-insensitive collation.
    """
    return lower_case(F.rtrim(text))


def normalize_non_empty(text: Column | str) -> Column:
    """Like :func:`normalize_text`, but return null for blank text, which is not an identifier."""
    return F.nullif(normalize_text(text), F.lit(""))


def contains_text(text: Column | str, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case and without wildcards."""
    return lower_case(text).contains(lower_case(F.lit(substring)))


def alphabetical_sort_key(text: Column | str) -> Column:
    """Return a case-insensitive alphabetical sort key: "Álgebra" sorts before "Botánica"."""
    return F.collate(text, "UNICODE_CI")


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return F.concat(first, F.lit(" "), last)


def split_surname(last_name: Column | str) -> tuple[Column, Column]:
    """Split paternal and maternal surnames at the first run of spaces. Missing parts are null."""
    parts = F.split(F.nullif(F.trim(last_name), F.lit("")), " +", 2)
    return F.get(parts, 0), F.get(parts, 1)
