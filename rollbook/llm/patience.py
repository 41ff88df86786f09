"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return index pairs of matching words, increasing in both sequences.

    Words that are unique in both sequences are candidate anchors, and their longest increasing
    subsequence is kept. Matching words adjacent to an anchor are also paired. The gaps between
    anchors are then aligned in the same way, since a word may be unique within its gap.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        left, right = gaps.pop()
        # Extend matches only from an existing pair, never from the start or end of the text.
        while left and right and left.start and text[left[0]] == template[right[0]]:
            pairs.append((left[0], right[0]))
            left, right = left[1:], right[1:]
        while (
            left
            and right
            and left.stop < len(text)
            and text[left[-1]] == template[right[-1]]
        ):
            pairs.append((left[-1], right[-1]))
            left, right = left[:-1], right[:-1]
        text_index, template_index = _unique_words(text, left), _unique_words(
            template, right
        )
        candidates = [
            (pos, template_index[word])
            for word, pos in text_index.items()
            if word in template_index
        ]
        if anchors := _longest_increasing_subsequence(candidates):
            pairs += anchors
            bounds = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
    return sorted(pairs)


def _unique_words(words: Sequence[str], positions: range) -> dict[str, int]:
    """Map each word that occurs exactly once within ``positions`` to its position, in order."""
    seen: dict[str, int | None] = {}
    for position in positions:
        seen[words[position]] = None if words[position] in seen else position
    return {word: position for word, position in seen.items() if position is not None}


def _longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second indices, using patience sorting."""
    pile_tops: list[Pair] = []
    predecessors: dict[Pair, Pair | None] = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
