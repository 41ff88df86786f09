from pyspark.sql import functions as F

from rollbook.functions.text import (
    contains_text,
    normalize_text,
    normalize_non_empty,
    split_surname,
    upper_case,
)
from tests.support import evaluate


def test_normalization_only_lowercases_and_trims_trailing_spaces(spark):
    texts = ["ÁNA  ", " Ana", "Ana\t", "Ana\u00a0", "  ", None]
    assert evaluate(spark, normalize_text("text"), texts) == [
        "ána",
        " ana",
        "ana\t",
        "ana\u00a0",
        "",
        None,
    ]
    assert evaluate(spark, normalize_non_empty("text"), ["A ", " ", ""]) == [
        "a",
        None,
        None,
    ]


def test_case_conversion_is_locale_independent(spark):
    locale_class = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class("tr_TR"))
    try:
        assert evaluate(spark, upper_case("text"), ["iñigo"]) == ["IÑIGO"]
        assert evaluate(spark, normalize_text("text"), ["IÑIGO"]) == ["iñigo"]
    finally:
        locale_class.setDefault(original_locale)


def test_contains_text_treats_wildcards_as_literals(spark):
    actual = evaluate(
        spark, contains_text("text", "A%é"), ["xa%Éx", "abé", "a%e", None]
    )
    assert actual == [True, False, False, None]


def test_split_surname_splits_on_first_run_of_spaces(spark):
    expected = {
        " Gil   de  Sol ": ["Gil", "de  Sol"],
        "Gil-Sol\tPaz": ["Gil-Sol\tPaz", None],
        "  ": [None, None],
        None: [None, None],
    }
    assert evaluate(spark, F.array(*split_surname("text")), expected) == list(
        expected.values()
    )
