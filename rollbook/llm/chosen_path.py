"""Task-local steps of the Chosen Path similarity join, run on batches of sets, buckets or tiles."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from rollbook.llm.words import mix_hash64, shingle_sets

# Number of 16-bit MinHash tokens per sketch.
SKETCH_SIZE = 128
# Number of recursion levels processed between shuffles.
LEVELS_PER_ROUND = 4
# Sketch pairs up to this many standard deviations below the threshold remain candidates.
_SKETCH_SLACK = 3.5
# Number of shingles per batch when building matrices.
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def survival(self, rounds: int) -> float:
        """Return the probability that a pair at the threshold shares a path after ``rounds``."""
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        survival_prob = 1.0
        for _ in range(rounds * LEVELS_PER_ROUND):
            per_branch = self.threshold * survival_prob
            survival_prob = 1 - (1 - per_branch) ** min_branches * (
                1 - extra_branch_prob * per_branch
            )
        return survival_prob

    def sketch(self, texts: pa.Array) -> list[tuple[bytes, int, bytes] | None]:
        """Return each text's shingle set fingerprint, size and MinHash sketch; None if no words."""
        multipliers = (
            mix_hash64(np.arange(SKETCH_SIZE, dtype=np.uint64)).astype(np.uint32) | 1
        )

        def compute_minhash(shingles: np.ndarray) -> bytes:
            hashes = shingles.astype(np.uint32)[:, None]
            starts = range(0, len(hashes), _SHINGLE_BATCH_SIZE)
            minima = (
                (hashes[n : n + _SHINGLE_BATCH_SIZE] * multipliers).min(axis=0)
                for n in starts
            )
            return reduce(np.minimum, minima).astype("<u2").tobytes()

        sets = shingle_sets(texts, self.shingle_words)
        return [
            (
                (xxh3_128_digest(s.tobytes()), len(s), compute_minhash(s))
                if len(s)
                else None
            )
            for s in sets
        ]

    def extend_paths(self, sketches: pa.Array, paths: pa.ListArray) -> pa.ListArray:
        """Extend each set's paths by one round.

        A path samples ``1 / threshold`` sketch positions on average, and each set extends it with
        its token at each position. A pair at the threshold thus shares one path per level in
        expectation.
        """
        tokens = _to_sketch_matrix(sketches)
        set_ids = np.repeat(np.arange(len(paths)), paths.value_lengths().to_numpy())
        path_hashes = paths.flatten().to_numpy().astype(np.uint64)
        branches = np.arange(math.ceil(1 / self.threshold), dtype=np.uint64)
        for _ in range(LEVELS_PER_ROUND):
            draws = mix_hash64(mix_hash64(path_hashes)[:, None] + branches)
            parents, branch = np.nonzero(
                branches + draws / 2.0**64 < 1 / self.threshold
            )
            set_ids = set_ids[parents]
            draws = draws[parents, branch]
            path_hashes = draws ^ tokens[set_ids, draws % np.uint64(SKETCH_SIZE)]
        offsets = np.searchsorted(set_ids, np.arange(len(paths) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, path_hashes.astype(np.int64))

    def likely_ties(self, buckets: pa.ListArray) -> list[list[tuple[int, int]]]:
        """Compare sketches in each small bucket and link candidates to their component's root."""
        members = buckets.flatten()
        nodes = members.field("node").to_numpy()
        tokens = _to_sketch_matrix(members.field("tokens"))
        stddev = math.sqrt(self.threshold * (1 - self.threshold) * SKETCH_SIZE)
        min_matches = self.threshold * SKETCH_SIZE - _SKETCH_SLACK * stddev

        def find_edges(
            node_ids: np.ndarray, sketches: np.ndarray
        ) -> list[tuple[int, int]]:
            roots = _find_component_roots(
                len(sketches),
                lambda row, rest: _count_sketch_matches(sketches[row], sketches[rest])
                >= min_matches,
            )
            return [
                edge for edge in zip(node_ids, node_ids[roots]) if edge[0] != edge[1]
            ]

        return [
            find_edges(nodes[bucket], tokens[bucket])
            for bucket in _list_slices(buckets)
        ]

    def are_dense(self, samples: pa.ListArray) -> list[bool]:
        """Flag samples with mean similarity near or above the threshold; splitting won't help."""
        tokens = _to_sketch_matrix(samples.flatten())
        dense_flags = []
        for sample in _list_slices(samples):
            match_counts = _count_sketch_matches(
                tokens[sample][:, None], tokens[sample]
            )
            mean_matches = match_counts[np.triu_indices(len(match_counts), 1)].mean()
            dense_flags.append(
                bool(mean_matches >= 0.95 * self.threshold * SKETCH_SIZE)
            )
        return dense_flags

    def core_nodes(
        self, blocks: pa.ListArray, samples: pa.ListArray
    ) -> list[list[int]]:
        """Return the nodes within half the maximum distance of the sample's majority shingle set.

        Jaccard distance satisfies the triangle inequality, so any two of these nodes are similar.
        """
        min_similarity = (1 + self._exact_threshold) / 2
        cores = []
        for block, sample in zip(blocks, samples):
            sample_shingles = np.concatenate(
                shingle_sets(sample.values, self.shingle_words)
            )
            shingles, counts = np.unique(sample_shingles, return_counts=True)
            center = shingles[2 * counts > len(sample)]
            sets = shingle_sets(block.values.field("text"), self.shingle_words)
            overlaps = np.array(
                [len(np.intersect1d(s, center, assume_unique=True)) for s in sets]
            )
            is_core = _meets_threshold(
                overlaps, np.array([len(s) for s in sets]) + len(center), min_similarity
            )
            cores.append(block.values.field("node").to_numpy()[is_core].tolist())
        return cores

    def exact_links(self, tiles: pa.ListArray) -> list[list[tuple[int, int, int]]]:
        """Return (node, component root, matched document count) for each tile's matched members.

        Members with the same ``side`` are not compared, unless that side is 0.
        """
        members = tiles.flatten()
        nodes, sides, copies = (
            members.field(n).to_numpy() for n in ("node", "side", "copies")
        )
        sets = shingle_sets(members.field("text"), self.shingle_words)
        results = []
        for tile in _list_slices(tiles):
            sizes = np.array([len(shingles) for shingles in sets[tile]])
            adjacency = _meets_threshold(
                _intersection_sizes(sets[tile]),
                sizes[:, None] + sizes,
                self._exact_threshold,
            )
            adjacency &= sides[tile][:, None] == -sides[tile]
            np.fill_diagonal(adjacency, False)
            roots = _find_component_roots(
                len(adjacency), lambda row, rest: adjacency[row, rest]
            )
            records = zip(nodes[tile], nodes[tile][roots], adjacency @ copies[tile])
            results.append([record for record in records if record[2]])
        return results

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def _meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[codes] > 1
    set_ids = set_ids[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    batch_ids, columns = np.divmod(columns, _SHINGLE_BATCH_SIZE)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sets), columns[in_batch].max() + 1), np.float32)
        incidence[set_ids[in_batch], columns[in_batch]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(
    size: int, has_edge: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Map each row to the first row of its connected component.

    ``has_edge`` is only evaluated against unvisited rows, so a clique takes a single pass.
    """
    roots = np.arange(size)
    unvisited = np.arange(size)
    stack = []
    while len(unvisited):
        if not stack:
            stack, unvisited = [unvisited[0]], unvisited[1:]
        row = stack.pop()
        is_neighbor = has_edge(row, unvisited)
        roots[unvisited[is_neighbor]] = roots[row]
        stack.extend(unvisited[is_neighbor])
        unvisited = unvisited[~is_neighbor]
    return roots


def _count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).sum(axis=-1, dtype=np.uint8)


def _to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    packed = b"".join(sketches.to_numpy(zero_copy_only=False))
    return np.frombuffer(packed, "<u2").reshape(-1, SKETCH_SIZE)


def _list_slices(lists: pa.ListArray) -> Iterator[slice]:
    """Return each list's slice into the flattened values."""
    offsets = lists.offsets.to_numpy()
    return (slice(start, end) for start, end in pairwise(offsets - offsets[0]))
