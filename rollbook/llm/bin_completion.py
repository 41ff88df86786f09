"""Bin packing by bin completion (Korf, AAAI 2002), for the items within a single task.

Items of equal length are interchangeable, so a bin is represented as a tuple of lengths. Sets of
lengths are stored as integer bitmasks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]

# Number of candidate completions ranked per batch; the fullest is tried first.
_COMPLETION_BATCH_SIZE = 64


def pack_lengths(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return the best packing found in ``max_steps`` steps, never worse than best-fit decreasing.

    The search completes one bin at a time, starting from the longest remaining item and trying only
    undominated completions. A branch is pruned when it wastes too much space to improve on the best
    packing so far. If the search finishes with steps to spare, the packing is optimal.
    """
    best = best_fit(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    total_length = sum(lengths)
    if len(best) == min_bins:
        return best
    remaining = _RemainingPieces(lengths, capacity, max_steps)
    closed_bins: list[Bin] = []
    waste = last_fallback_depth = 0

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total_length - waste

    branches = [remaining.bins_around_longest(get_waste_budget())]
    while branches and remaining.steps_left > 0 and len(best) > min_bins:
        completion = next(branches[-1], None)
        if completion is None:
            # At a dead end much deeper than the last one tried, best fit may improve the packing.
            if 2 * len(closed_bins) > last_fallback_depth + len(best):
                last_fallback_depth = len(closed_bins)
                best = min(
                    best, closed_bins + best_fit(remaining.lengths(), capacity), key=len
                )
            branches.pop()
            if closed_bins:
                waste -= capacity - sum(closed_bins[-1])
                remaining.put_back(closed_bins.pop())
        elif capacity - sum(completion) <= get_waste_budget():
            waste += capacity - sum(completion)
            closed_bins.append(completion)
            remaining.take(completion)
            if not remaining.present:
                best = list(closed_bins)
            branches.append(remaining.bins_around_longest(get_waste_budget()))
    return min(best, closed_bins + best_fit(remaining.lengths(), capacity), key=len)


def best_fit(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack by best-fit decreasing: put each item, longest first, in the fullest bin it fits."""
    bins_by_space: dict[int, list[Bin]] = defaultdict(list)
    space_mask = 1 << capacity
    for length in sorted(lengths, reverse=True):
        fit_mask = space_mask >> length
        space = length + (fit_mask & -fit_mask).bit_length() - 1
        items = bins_by_space[space].pop() if space < capacity else ()
        if space < capacity and not bins_by_space[space]:
            space_mask ^= 1 << space
        bins_by_space[space - length].append((*items, length))
        space_mask |= 1 << space - length
    return [items for bins in bins_by_space.values() for items in bins]


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total length plus unavoidable waste.

    Waste is unavoidable when there are too few short items to fill the space next to long ones.
    """
    counts = Counter(lengths)
    waste = surplus = 0
    for space in range(1, (capacity + 1) // 2):
        surplus += space * (counts[space] - counts[capacity - space])
        waste = waste + max(-surplus, 0)
        surplus = max(surplus, 0)
    return -(-(sum(lengths) + waste) // capacity)


class _RemainingPieces:
    """The items not yet assigned to a closed bin."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = Counter(lengths)
        self.present = sum(1 << length for length in self.counts)

    def lengths(self) -> list[int]:
        return list(self.counts.elements())

    def take(self, items: Bin) -> None:
        for length in items:
            self.counts[length] -= 1
            if not self.counts[length]:
                self.present ^= 1 << length

    def put_back(self, items: Bin) -> None:
        for length in items:
            self.counts[length] += 1
            self.present |= 1 << length

    def bins_around_longest(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the longest item.

        Full bins are yielded immediately; others are batched and yielded fullest first. The
        remaining items must be the same each time the iterator is advanced.
        """
        batch: list[Bin] = []
        for items, unused_mask in self._maximal_bins():
            if self.capacity - sum(items) > max_waste or self._is_dominated(
                items, unused_mask
            ):
                continue
            if sum(items) == self.capacity:
                yield items
                continue
            batch.append(items)
            if len(batch) == _COMPLETION_BATCH_SIZE:
                yield from sorted(batch, key=sum, reverse=True)
                batch = []
        yield from sorted(batch, key=sum, reverse=True)

    def _maximal_bins(self) -> Iterator[tuple[Bin, int]]:
        """Yield each maximal bin containing the longest item, with a bitmask of unused lengths."""
        longest_mask = 1 << self.present.bit_length() >> 1
        stack = (
            [((), self.capacity, self.present, longest_mask)] if self.present else []
        )
        while stack and self.steps_left > 0:
            self.steps_left -= 1
            items, space, unused_mask, candidate_mask = stack.pop()
            length = candidate_mask.bit_length() - 1
            if shorter_mask := candidate_mask ^ 1 << length:
                stack.append((items, space, unused_mask, shorter_mask))
            items, space = (*items, length), space - length
            if items.count(length) == self.counts[length]:
                unused_mask ^= 1 << length
            fit_mask = unused_mask & (2 << space) - 1
            if not fit_mask:
                yield items, unused_mask
            elif candidate_mask := fit_mask & (2 << length) - 1:
                stack.append((items, space, unused_mask, candidate_mask))

    def _is_dominated(self, items: Bin, unused_mask: int) -> bool:
        """Check whether one unused item could replace a shorter item or several items."""
        subset_sums = multi_item_sums = 0
        for length in items[1:]:
            multi_item_sums |= subset_sums << length
            subset_sums |= (subset_sums | 1) << length
        # Use doubling to expand each sum to the lengths that exceed it by at most the free space.
        space, span = self.capacity - sum(items), 1
        longer_mask = subset_sums << 1 if space else 0
        while span < space:
            longer_mask |= longer_mask << min(span, space - span)
            span *= 2
        return bool((multi_item_sums | longer_mask) & unused_mask)
