import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.tokens import Vocabulary, encode_texts

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u0085",
    "\u2003",
    "\u3000",
    "\x00",
    "\x1c",
    "the",
]
FRAGMENTS += ["é", "à", "'s", "'", "42", "!?", "😀", "漢", "<|endoftext|>", "<|"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(vocabulary, tokenizer, texts):
    encoded = encode_texts(
        vocabulary, 7, "<u4", pa.array(["skipped", *texts])[1:]
    ).to_pylist()
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


@pytest.mark.parametrize("length", [2047, 2048, 2049, 4097, 1_100_000])
def test_encodes_whitespace_runs_of_any_length(vocabulary, tokenizer, length):
    text = "start" + "\n" * length + "end" + "\n" * 2048
    [ids] = encode_texts(vocabulary, 7, "<u4", pa.array([text])).to_pylist()
    assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text).ids, 7]


def test_rejects_non_byte_level_bpe_vocabulary():
    with pytest.raises(ValueError, match="no plain byte-level BPE"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
