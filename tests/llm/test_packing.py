import math
import random
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from rollbook.llm.bin_completion import best_fit, lower_bound, pack_lengths
from rollbook.llm.jobs import packed_pieces, read_table
from rollbook.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.llm.support import with_clashing_columns
from tests.support import collect_multiset, create_df, collect_rows


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def find_min_bins(index: int, loads: tuple[int, ...]) -> int:
        if index == len(lengths):
            return len(loads)
        candidates = [(*loads, lengths[index])]
        for i, load in enumerate(loads):
            if load + lengths[index] <= capacity:
                candidates.append((*loads[:i], load + lengths[index], *loads[i + 1 :]))
        return min(
            find_min_bins(index + 1, tuple(sorted(candidate)))
            for candidate in candidates
        )

    return find_min_bins(0, ())


def count_gapless_sequences(packed_df, capacity: int) -> int:
    placements = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    end_offsets = {}
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets.get(sequence_id, 0)
        end_offsets[sequence_id] = offset + length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 40) | st.integers(8, 20), max_size=11))
def test_bin_completion_finds_optimal_bin_count(lengths):
    bins = pack_lengths(lengths, 40, max_steps=10**6)
    assert sorted(length for contents in bins for length in contents) == sorted(lengths)
    assert all(sum(contents) <= 40 for contents in bins)
    assert lower_bound(lengths, 40) <= len(bins) == optimal_bin_count(lengths, 40)


def test_bin_completion_beats_best_fit_and_falls_back_without_search_budget():
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert (
        len(best_fit(lengths, 100))
        == len(pack_lengths(lengths, 100, max_steps=0))
        == 110
    )
    assert len(pack_lengths(lengths, 100, max_steps=20 * len(lengths))) == 90


def test_splits_only_long_documents_and_preserves_all_tokens(
    spark, vocabulary, tokenizer
):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 3),
        (4, " a" * 4),
        (None, " a" * 7),
        *[(5, " b")] * 2,
    ]
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    packed_df = pack_pieces(
        with_clashing_columns(tokenize_and_split(docs_df, vocabulary, 4, end_id=0)), 4
    )
    assert collect_multiset(packed_df.select("doc_id", "piece", "start", "length")) == {
        **dict.fromkeys(
            [(1, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 4), (4, 0, 0, 1), (4, 1, 1, 4)], 1
        ),
        **{(None, 0, 0, 4): 1, (None, 1, 4, 4): 1, (5, 0, 0, 2): 2},
    }
    assert count_gapless_sequences(packed_df, 4) == 6
    token_bytes = b"".join(row.ids for row in assemble_sequences(packed_df).collect())
    expected = [
        token_id
        for _, text in rows
        for token_id in [*tokenizer.encode(text or "").ids, 0]
    ]
    assert sorted(np.frombuffer(token_bytes, "<u4")) == sorted(expected)


def test_packing_is_partition_independent_and_wastes_at_most_one_sequence_per_group(
    spark,
):
    rng = random.Random(1)
    lengths = [rng.choice([7, rng.randint(1, 40)]) for _ in range(3000)]
    pieces_df = create_df(spark, "name int, length int", enumerate(lengths))
    first_df, second_df = (
        pack_pieces(pieces_df.repartition(n), 64, ["name"], 500) for n in (2, 5)
    )
    assert collect_multiset(first_df) == collect_multiset(second_df)
    assert count_gapless_sequences(first_df, 64) <= sum(lengths) / 64 + 6


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(SparkRuntimeException, match="length from 1 to 8"):
        pack_pieces(create_df(spark, "length int", [(length,)]), 8)


def test_sample_corpus_is_packed_losslessly_and_near_optimally(
    spark, sample_dir, tokenizer
):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in rows
    }
    packed_df = packed_pieces(spark, sample_dir)
    pieces = collect_rows(packed_df.select("doc_id", "start", "length", "ids_crc32"))
    for doc_id, start, length, checksum in pieces:
        assert checksum == zlib.crc32(
            token_ids[doc_id][start : start + length].tobytes()
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(length for _, _, length, _ in pieces) == total_tokens
    assert count_gapless_sequences(packed_df, 2048) <= math.ceil(
        1.002 * total_tokens / 2048
    )
