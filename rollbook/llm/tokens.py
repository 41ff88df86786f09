"""Tokenize texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from rollbook.llm.corpus import sanitize_text
from rollbook.llm.tasks import apply_arrow_udf

# Byte-level BPE pre-tokenization: contractions, letters, digits, symbols and whitespace.
# Whitespace is matched in blocks; a million single matches would overflow the regex engine's stack.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{2048})*\s{1,2048}(?!\S)|\s+"
)
# The second-to-last byte of every multi-byte UTF-8 whitespace character.
_WIDE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)
# Each distinct word is encoded once per slice, so larger slices gain more from deduplication.
TEXT_SLICE_BYTES = 16 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary small enough to serialize with each task, so executors need no tokenizer file.

    ``spellings`` holds the concatenated bytes of all tokens in id order, and ``lengths`` holds
    their byte lengths as 32-bit integers.
    """

    spellings: bytes
    lengths: bytes
    special_ids: tuple[int, ...]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a ``tokenizers`` file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        source = Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        config = json.loads(source.read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{source} is no plain byte-level BPE with ids in merge order"
            )
        char_to_byte = _byte_alphabet()
        special = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        vocab_items = config["model"]["vocab"].items()
        tokens = {
            i: bytes(map(char_to_byte.get, t))
            for t, i in vocab_items
            if i not in special
        } | special
        ordered_tokens = [tokens[i] for i in range(len(tokens))]
        lengths = np.array([len(token) for token in ordered_tokens], np.int32)
        return cls(b"".join(ordered_tokens), lengths.tobytes(), tuple(special))

    @property
    def id_type(self) -> str:
        """The narrowest little-endian NumPy dtype that fits every token id."""
        return "<u2" if len(self.lengths) // 4 <= 1 << 16 else "<u4"


def token_ids(
    text_column: str, vocabulary: Vocabulary, end_id: int, id_type: str
) -> Column:
    """Return a binary column of each text's token ids plus ``end_id``, packed as ``id_type``.

    The ids match the output of ``tokenizers`` for the same file without adding special tokens.
    A null or empty text encodes to just ``end_id``.
    """
    encode = partial(encode_texts, vocabulary, end_id, id_type)
    return apply_arrow_udf(
        encode, "binary", sanitize_text(text_column), slice_bytes=TEXT_SLICE_BYTES
    )


def encode_texts(
    vocabulary: Vocabulary, end_id: int, id_type: str, texts: pa.Array
) -> pa.Array:
    """Tokenize an Arrow batch inside a task, with the same output as :func:`token_ids`.

    Texts are split into words at boundaries no token can span. Each distinct word is encoded once.
    """
    data, text_offsets = _bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data == ord(" "))
    is_boundary[space_offsets[_ends_word(data, space_offsets)]] = True
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = _binary_array(data, word_offsets).dictionary_encode()

    ids_by_word = _encode_words(vocabulary, id_type, words.dictionary).take(
        words.indices
    )
    id_offsets = ids_by_word.offsets.to_numpy()[
        np.searchsorted(word_offsets, text_offsets)
    ]
    ids = np.insert(ids_by_word.values.to_numpy(), id_offsets[1:], end_id)
    return _binary_array(ids, (id_offsets + np.arange(len(id_offsets))) * ids.itemsize)


def _encode_words(
    vocabulary: Vocabulary, id_type: str, words: pa.Array
) -> pa.ListArray:
    """Return each word's token ids, batching adjacent words when no token can span them."""
    encoding = _build_encoding(vocabulary)
    data, offsets = _bytes_and_offsets(words)
    boundaries = offsets[1:-1]
    unsafe = boundaries[(data[boundaries] != ord(" ")) | ~_ends_word(data, boundaries)]
    chunks = (
        data[a:b].tobytes().decode()
        for a, b in pairwise([0, *unsafe.tolist(), len(data)])
    )
    ids = np.concatenate(
        [encoding.encode_to_numpy(chunk, allowed_special="all") for chunk in chunks]
    )
    token_ends = np.cumsum(np.frombuffer(vocabulary.lengths, np.int32)[ids])
    id_offsets = np.searchsorted(token_ends, offsets, side="right")
    return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids.astype(id_type))


def _ends_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is definitely not whitespace."""
    last, second_last = (data.take(positions - shift, mode="clip") for shift in (1, 2))
    return (last > ord(" ")) & (
        (last < 0x80) | ~np.isin(second_last, _WIDE_SPACE_BYTES)
    )


@lru_cache(maxsize=1)
def _build_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    end_offsets = np.cumsum(np.frombuffer(vocabulary.lengths, np.int32)).tolist()
    tokens = [
        vocabulary.spellings[start:end] for start, end in pairwise([0, *end_offsets])
    ]
    return tiktoken.Encoding(
        "byte-level BPE",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks={
            t: i for i, t in enumerate(tokens) if i not in vocabulary.special_ids
        },
        special_tokens={tokens[i].decode(): i for i in vocabulary.special_ids},
    )


def _bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the ``len(values) + 1`` boundary offsets."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    is_plain_split = (
        pre_tokenizer.get("use_regex", True) and not pre_tokenizer["add_prefix_space"]
    )
    return is_plain_split and merged_ids == sorted(merged_ids)


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used in byte-level BPE files.

    Printable non-space bytes use their Latin-1 character; the rest use code points from U+0100 up.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }
