"""Task-local Jaccard similarity join: index sorted sets in a prefix tree and traverse it with batches of probe sets."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from seedcast.llm.arrays import lengths_to_offsets, lengths_to_row_indices

MEMBERSHIP_CELLS = 1 << 25


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


class _Probes:
    """A batch of probe sets, stored as a membership matrix over `shared_items`."""

    def __init__(self, sets: Sequence[np.ndarray], shared_items: np.ndarray):
        self.sizes = np.array([len(items) for items in sets])
        self._shared = shared_items
        items = np.concatenate(sets)
        probe_ids = lengths_to_row_indices(self.sizes)
        ranks = np.searchsorted(shared_items, items)
        is_shared = shared_items[ranks] == items
        ranks = ranks[is_shared]
        probe_ids = probe_ids[is_shared]
        self._holds = np.zeros((len(shared_items), len(sets)), bool)
        self._holds[ranks, probe_ids] = True
        self._places = probe_ids * len(shared_items) + ranks
        self._ends = lengths_to_offsets(np.bincount(probe_ids, minlength=len(sets)))[1:]

    def holding(
        self, active: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared items among `items` and, for each, a mask of the active probes that contain it."""
        ranks = np.searchsorted(self._shared, items)
        ranks = ranks[self._shared[ranks] == items]
        return self._shared[ranks], self._holds[ranks].take(active, axis=1)

    def remaining(self, active: np.ndarray, item: int) -> np.ndarray:
        """Count the shared items greater than `item` in each active probe."""
        start_keys = active * len(self._shared) + np.searchsorted(
            self._shared, item, "right"
        )
        return self._ends[active] - np.searchsorted(self._places, start_keys)


class PrefixTree:
    """A path-compressed trie of non-empty sorted sets of integers below 2^63.

    Sets are stored in lexicographic order, so each node is represented by an index range and a depth.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self._numbers = np.array(
            sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        )
        self._sets = [sets[i] for i in self._numbers]
        self._sizes = np.array([len(items) for items in self._sets])
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._sets)], np.int64
        )

    def join(
        self,
        probes: Sequence[np.ndarray] | None,
        threshold: Fraction,
        anchors: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) for matches whose Jaccard similarity is at least `threshold`.

        Without `probes`, run a self-join that emits each pair once. A pair is emitted only if its smallest common
        item is in the sorted `anchors`, which prevents duplicates when several tasks hold the same pair.
        """
        items, counts = np.unique(
            np.concatenate([*self._sets, *(probes or [])]), return_counts=True
        )
        sentinel = np.iinfo(np.int64).max
        shared_items = np.append(items[counts > 1], sentinel)
        anchors = np.append(anchors, sentinel)
        probe_ids = np.arange(len(probes or self._sets))
        batch_size = max(MEMBERSHIP_CELLS // len(shared_items), 1)
        for batch_slice in (
            slice(start, start + batch_size)
            for start in range(0, len(probe_ids), batch_size)
        ):
            batch = _Probes((probes or self._sets)[batch_slice], shared_items)
            start_after = (
                np.full(len(batch.sizes), -1) if probes else probe_ids[batch_slice]
            )
            for set_idx, matches in self._walk(batch, start_after, threshold, anchors):
                yield int(self._numbers[set_idx]), (
                    probe_ids if probes else self._numbers
                )[batch_slice][matches]

    def _walk(
        self,
        probes: _Probes,
        start_after: np.ndarray,
        threshold: Fraction,
        anchors: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the tree depth-first, comparing each probe only with the sets after its `start_after` index.

        A probe's overlap with the path to a node is computed once for the whole subtree. The probe is pruned if it
        cannot reach the threshold even when all of its remaining items, or those of the subtree's longest set, match.
        """
        size_factor = threshold.numerator
        overlap_factor = threshold.numerator + threshold.denominator
        stack = [
            (
                0,
                len(self._sets),
                0,
                np.arange(len(start_after)),
                np.zeros(len(start_after), np.int64),
            )
        ]
        while stack:
            low, high, parent_depth, active, overlap = stack.pop()
            prefix_lengths = self._forks[low : high - 1]
            sizes = self._sizes[low:high]
            path = self._sets[low]
            depth, may_match = (
                prefix_lengths.min(initial=len(path)),
                start_after[active] < high - 1,
            )
            if parent_depth:
                max_gain = np.minimum(
                    probes.remaining(active, path[parent_depth - 1]),
                    sizes.max() - parent_depth,
                )
                min_size = np.maximum(sizes.min(), parent_depth + max_gain)
                may_match &= overlap_factor * (overlap + max_gain) >= size_factor * (
                    probes.sizes[active] + min_size
                )
            active, overlap = active[may_match], overlap[may_match]
            if not len(active):
                continue

            items, membership = probes.holding(active, path[parent_depth:depth])
            edge_overlap = membership.sum(axis=0, dtype=np.int32)
            if len(first_hits := np.flatnonzero((overlap == 0) & (edge_overlap > 0))):
                is_anchored = np.ones(len(active), bool)
                is_anchored[first_hits] = (
                    anchors[np.searchsorted(anchors, items)] == items
                )[membership[:, first_hits].argmax(axis=0)]
                active, overlap, edge_overlap = (
                    active[is_anchored],
                    overlap[is_anchored],
                    edge_overlap[is_anchored],
                )
            overlap = overlap + edge_overlap

            if len(prefix_lengths):
                bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(prefix_lengths == depth)).tolist(),
                    high,
                ]
                stack += [
                    (start, end, depth, active, overlap)
                    for start, end in pairwise(bounds)
                ]
            elif len(
                matches := active[
                    overlap_factor * overlap
                    >= size_factor * (probes.sizes[active] + depth)
                ]
            ):
                yield low, matches
