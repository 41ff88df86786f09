import random
import re

import duckdb
import pytest

from rollbook.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_benchmark_hits,
)
from rollbook.llm.jobs import benchmark_overlap
from rollbook.sql_definitions import sql_definition
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import final_plan, create_df, collect_rows


def benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def found(hits_df) -> list[tuple]:
    return sorted(
        collect_rows(hits_df.select("document.id", "n_words", "hit_words", "items"))
    )


def reference_search(text, items, window_words):
    def tokenize(raw_text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), raw_text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(len(item_words), window_words)
        ngrams = (
            [item_words[i : i + width] for i in range(len(item_words) - width + 1)]
            if item_words
            else []
        )
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1500])
def test_hits_match_reference_regardless_of_broadcast_size(spark, broadcast_bytes):
    rng = random.Random(1)

    def generate_text(max_words: int) -> str:
        vocabulary = ["a", "B", "b", "é", "É", "7", "x_y", "😀"]
        separator = rng.choice([" ", ", ", "\n"])
        return separator.join(rng.choices(vocabulary, k=rng.randint(0, max_words)))

    items = [(i, generate_text(7)) for i in range(2, 14)] + [
        (20, None),
        (21, "?!"),
        (None, "7 7"),
    ]
    texts = [generate_text(30) for _ in range(60)] + [None, "", "..."]
    docs_df = documents(spark, texts)
    hits_df = find_benchmark_hits(
        docs_df, benchmark(spark, items * 2), 4, broadcast_bytes
    )
    assert found(hits_df) == [
        (i, *reference_search(text, items, 4)) for i, text in enumerate(texts)
    ]


def test_detects_overlap_at_end_of_long_text_but_ignores_nine_word_overlap(spark):
    docs_df = documents(
        spark, [f"{prose(1, 200_000)} {prose(2, 12).upper()}", prose(2, 9)]
    )
    hits_df = find_benchmark_hits(docs_df, benchmark(spark, [(5, prose(2, 30))]))
    assert found(hits_df) == [
        (0, 200_012, list(range(200_000, 200_012)), ["5"]),
        (1, 9, [], []),
    ]


def test_removes_only_contaminated_documents_or_spans(spark):
    leaked_text = "« Well: What is Two plus two? Four."
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, "clean"),
        (None, leaked_text),
        (None, "clean too"),
        (2, None),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    hits_df = find_benchmark_hits(
        docs_df, benchmark(spark, [(1, "what is two plus two")])
    )
    filtered_df = drop_contaminated(docs_df, hits_df)
    redacted_df = cut_contaminated_spans(docs_df, hits_df)
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert {row.text for row in filtered_df.collect()} == {"clean", "clean too", None}
    assert sorted(row.text or "" for row in redacted_df.collect()) == [
        "",
        "clean",
        "clean too",
        *["« Well: Four."] * 3,
    ]


def test_empty_benchmark_produces_no_hits(spark):
    hits_df = find_benchmark_hits(
        documents(spark, ["some words"]), benchmark(spark, [])
    )
    assert found(hits_df) == [(0, 2, [], [])]


def test_report_matches_sql_and_uses_broadcast_join_without_python_udfs(
    spark, small_dir
):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(f"{small_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(sql_definition(benchmark_overlap)).fetchall()
    report_df = benchmark_overlap(spark, small_dir)
    assert sorted(collect_rows(report_df)) == sorted(expected)
    assert any(row[-1] for row in expected)
    assert "BroadcastHashJoin" in final_plan(report_df)
    assert "Python" not in final_plan(report_df)
