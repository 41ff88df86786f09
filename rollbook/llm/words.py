"""The words of a batch of texts as flat arrays, for use inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words(NamedTuple):
    """For each word in reading order, its place in ``vocabulary`` and the number of its text."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """The runs of anything but ASCII white space."""
    return _drop_blanks(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Words:
    """The lines that hold a word, each treated as one word."""
    return _drop_blanks(pc.split_pattern(texts, "\n"))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct windows of ``width`` lower-cased words, as sorted 64-bit hashes.

    A text of fewer words is one window, and a text without words has none.
    """
    words = split_words(pc.utf8_lower(texts))
    spellings = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, spellings), np.uint64, len(spellings))
    # Zeros after each text keep its windows from reaching into the next.
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = hashes[words.codes]
    windows = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        windows = windows * _GOLDEN + padded[shift : shift + len(windows)]
    windows = mix_hash64(windows)

    lengths = np.bincount(words.owners, minlength=len(texts))
    starts = np.cumsum(lengths + width) - lengths - width
    ends = starts + np.maximum(lengths - width + 1, lengths > 0)
    return [_sorted_unique(windows[start:end]) for start, end in zip(starts, ends)]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A well-mixed one-to-one hash of unsigned 64-bit integers."""
    values = values + _GOLDEN
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def _drop_blanks(pieces: pa.ListArray) -> Words:
    encoded = pieces.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    trimmed = pc.ascii_trim_whitespace(encoded.dictionary)
    filled = (pc.binary_length(trimmed).to_numpy() > 0)[codes]
    owners = np.repeat(np.arange(len(pieces)), pieces.value_lengths().to_numpy())
    return Words(encoded.dictionary, codes[filled], owners[filled])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
