import pytest

from rollbook.functions.terms import (
    TERMS,
    is_term,
    parse_term,
    term_at,
    term_index,
    terms_of_year,
)
from tests.support import evaluate


def test_term_format(spark):
    valid = ["10S1", "13S2", "29S2", "24S1  ", "24s1"]
    invalid = [
        "85S20",
        "09S1",
        "30S1",
        "24S3",
        "2024S1",
        "24S1\n",
        " 24S1",
        "２４S1",
        "",
    ]
    expected = [True] * len(valid) + [False] * len(invalid) + [None]
    assert evaluate(spark, is_term("text"), [*valid, *invalid, None]) == expected


def test_terms_sort_chronologically_and_match_their_indexes(spark):
    assert list(TERMS) == sorted(TERMS)
    assert evaluate(spark, term_index("text"), TERMS) == list(range(40))
    assert evaluate(spark, term_at(term_index("text")), [*TERMS, None]) == [
        *TERMS,
        None,
    ]


def test_term_parameters():
    assert parse_term("24s2 ") == "24S2"
    assert terms_of_year(2024) == ["24S1", "24S2"]
    assert terms_of_year(2124) == []
    with pytest.raises(ValueError):
        parse_term("2024S1")
