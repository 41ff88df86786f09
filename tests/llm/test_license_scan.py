from functools import cache

from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.jobs import license_report, read_table
from rollbook.llm.license_scan import find_licenses
from rollbook.llm.license_templates import Template, common_templates
from rollbook.llm.patience import align
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import collect_rows

MIT = next(
    template.text for template in common_templates() if template.license == "MIT"
)


def longest_common_subsequence(left: list, right: list) -> int:
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    return lcs_length(0, 0)


def run_license_scan(spark, texts, templates=None) -> list[list]:
    docs_df = with_clashing_columns(documents(spark, texts))
    matches_df = find_licenses(
        docs_df, common_templates() if templates is None else templates
    )
    return [row.license_matches for row in matches_df.collect()]


@given(*[st.lists(st.sampled_from("abcdefgh"), max_size=20)] * 2)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


@given(*[st.lists(st.sampled_from("abcdefghijkl"), unique=True)] * 2)
def test_alignment_of_unique_words_matches_lcs_length(text, template):
    assert len(align(text, template)) == longest_common_subsequence(text, template)


def test_aligns_repeated_words_in_gaps_around_anchors():
    assert align("x a y ONE x a y".split(), "a ONE a".split()) == [
        (1, 0),
        (3, 1),
        (5, 2),
    ]


def test_each_template_matches_only_its_own_license(spark):
    templates = common_templates()
    results = run_license_scan(
        spark, [f"{prose(1)}\n{template.text}\n{prose(2)}" for template in templates]
    )
    assert [
        [(match.license, match.coverage) for match in matches] for matches in results
    ] == [[(template.license, 1.0)] for template in templates]


def test_detects_edited_license_but_not_scattered_reordered_or_truncated_text(spark):
    edited = (
        MIT.replace("free of charge", "by Example Ltd").replace("\n", "\n# ").upper()
    )
    scattered = f" {prose(1, 2)} ".join(MIT.split())
    results = run_license_scan(
        spark, [edited, scattered, " ".join(sorted(MIT.split())), MIT[:300]]
    )
    assert [(match.license, 0.9 <= match.coverage < 1) for match in results[0]] == [
        ("MIT", True)
    ]
    assert results[1:] == [[], [], []]


def test_span_offsets_are_exact_for_repeated_matches_and_edge_cases(spark):
    long_text = prose(1, 200_000)
    texts = ["İ😀 CC0 1.0, cc0-1.0", f"{long_text} CC0 1.0", None, ""]
    assert [
        [(match.start, match.end) for match in matches]
        for matches in run_license_scan(spark, texts)
    ] == [
        [(3, 10), (12, 19)],
        [(len(long_text) + 1, len(long_text) + 8)],
        [],
        [],
    ]
    assert run_license_scan(spark, ["text"], [Template("Empty", "...")]) == [[]]


def test_report_flags_exactly_the_sample_documents_with_license_notices(
    spark, sample_dir
):
    docs_df = read_table(spark, sample_dir, "documents")
    has_notice = docs_df["text"].rlike(
        "(?i)licensed under|released under|rights reserved"
    )
    report_df = (
        license_report(spark, sample_dir)
        .join(docs_df, "doc_id")
        .select("licenses", has_notice)
    )
    assert {
        (bool(licenses), expected) for licenses, expected in collect_rows(report_df)
    } == {
        (True, True),
        (False, False),
    }
