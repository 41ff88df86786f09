import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.shards import permuted, read_sequences, write_shards
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import create_df, collect_rows

EOS_TOKEN_ID = 50256
SMALL_SHARD_CONFIG = {"sequence_tokens": 16, "shard_sequences": 10, "waves": 2}


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(-(2**63), 2**64))
def test_every_key_produces_valid_permutation(size, key):
    assert sorted(permuted(np.arange(size), size, key)) == list(range(size))


def test_permutation_is_pseudorandom_key_dependent_and_supports_random_access():
    positions = np.arange(5000)
    first, second = (permuted(positions, 5000, key) for key in (1, 2))
    assert np.abs(np.corrcoef([positions, first, second]) - np.eye(3)).max() < 0.06
    assert permuted([17], 5000, 1) == first[17]
    assert 0 <= permuted([10**12], 10**12 + 1, 1) <= 10**12


def test_shards_round_trip_corpus_and_support_resumed_reads(
    spark, tmp_path, vocabulary, tokenizer
):
    rows = [
        (None, "first"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, prose(1, 300)),
    ]
    rows += [(doc_id, prose(doc_id, doc_id % 9)) for doc_id in range(5, 40)]
    df = with_clashing_columns(
        create_df(spark, "doc_id bigint, text string", rows[::-1])
    )
    shard_dir = tmp_path / "my shards"
    index = (
        write_shards(df, str(shard_dir), vocabulary, EOS_TOKEN_ID, **SMALL_SHARD_CONFIG)
        .orderBy("slot")
        .collect()
    )

    sequences = list(read_sequences(str(shard_dir)))
    expected = [
        token_id
        for _, text in rows
        for token_id in [*tokenizer.encode(text or "").ids, EOS_TOKEN_ID]
    ]
    index_in_corpus_order = sorted(index, key=lambda entry: entry.sequence_id)
    tokens = np.concatenate(
        [sequences[entry.slot] for entry in index_in_corpus_order]
    ).tolist()
    assert tokens == expected + [EOS_TOKEN_ID] * (-len(expected) % 16)
    assert sum(entry.n_tokens for entry in index) == len(expected)
    assert index_in_corpus_order[0].doc_ids == [None, 1, 2, 3, 3, 4]
    assert index_in_corpus_order != index

    for entry in index:
        shard_bytes = (shard_dir / f"shard-{entry.shard:08d}.bin").read_bytes()
        assert (entry.shard, entry.byte_offset) == (
            entry.slot // 10,
            entry.slot % 10 * 32,
        )
        assert zlib.crc32(shard_bytes[entry.byte_offset :][:32]) == entry.ids_crc32
    for start_slot in (13, 20, len(index), len(index) + 1):
        assert np.array_equal(
            list(read_sequences(str(shard_dir), start_slot)), sequences[start_slot:]
        )


def test_shard_contents_depend_on_key_but_not_partitioning(spark, tmp_path, vocabulary):
    def write_and_read_shards(n_partitions: int, key: int) -> list[bytes]:
        shard_dir = tmp_path / f"{n_partitions}-{key}"
        df = documents(spark, map(prose, range(10))).repartition(n_partitions)
        write_shards(
            df,
            str(shard_dir),
            vocabulary,
            EOS_TOKEN_ID,
            key,
            **SMALL_SHARD_CONFIG | {"waves": n_partitions},
        )
        return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]

    assert (
        write_and_read_shards(3, key=1)
        == write_and_read_shards(1, key=1)
        != write_and_read_shards(1, key=2)
    )


def test_empty_corpus_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, output_dir, vocabulary
):
    assert (
        collect_rows(
            write_shards(documents(spark, []), output_dir, vocabulary, EOS_TOKEN_ID)
        )
        == []
    )
    assert list(read_sequences(output_dir)) == []
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, ["more"]), output_dir, vocabulary, EOS_TOKEN_ID)
