"""Academic terms in ``YYSn`` format: year 10 to 29 and semester 1 or 2.

There are only 40 terms, and they sort chronologically as strings. Many jobs rely on this bound: a
window over one student's terms, or a collected list of terms, has at most 40 rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import upper_case

FIRST_YEAR = 2010
LAST_YEAR = 2029
TERMS = tuple(
    f"{year % 100}S{semester}"
    for year in range(FIRST_YEAR, LAST_YEAR + 1)
    for semester in (1, 2)
)


def stored_term(term: Column | str) -> Column:
    """Normalize a term to the registry's storage format: uppercase, without trailing spaces."""
    return upper_case(F.rtrim(term))


def is_term(column: str) -> Column:
    """Check that the column is a valid term, ignoring case and trailing spaces. Null stays null.

    This check runs on every enrollment, and a set lookup is cheaper than a regex match.
    """
    return F.expr(f"upper(rtrim(`{column}`)) IN {TERMS}")


def term_year(term: Column | str) -> Column:
    """Return the calendar year of a valid term."""
    return 2000 + F.substring(term, 1, 2).try_cast("int")


def term_semester(term: Column | str) -> Column:
    """Return the semester (1 or 2) of a valid term."""
    return F.substring(term, 4, 1).try_cast("int")


def term_index(term: Column | str) -> Column:
    """Return the index of a valid term in :data:`TERMS`."""
    return 2 * (term_year(term) - FIRST_YEAR) + term_semester(term) - 1


def term_at(index: Column) -> Column:
    """Return the term at ``index`` in :data:`TERMS`; the inverse of :func:`term_index`."""
    year = F.shiftright(index, 1) + FIRST_YEAR % 100
    return F.concat(year.cast("string"), F.lit("S"), (index % 2 + 1).cast("string"))


def latest_term(term: Column | str) -> Column:
    """Aggregate valid terms to the latest one.

    ``max`` of a string forces a sort aggregate; ``max`` of the index allows a hash aggregate.
    """
    return term_at(F.max(term_index(term)))


def terms_of_year(year: int) -> list[str]:
    """Return the two terms of a calendar year, or an empty list if the year is out of range."""
    return [term for term in TERMS if 2000 + int(term[:2]) == year]


def parse_term(text: str) -> str:
    """Validate a term passed as a job parameter and normalize it to the storage format."""
    term = text.rstrip(" ").upper()
    if term not in TERMS:
        raise ValueError(f"{text!r} is not a term from {TERMS[0]} to {TERMS[-1]}")
    return term
