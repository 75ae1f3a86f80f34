"""Adjacency rules for the pieces of a byte-pair encoding (BPE) model.

BPE repeatedly merges the adjacent pair that yields the highest-scoring piece, choosing the leftmost on ties. A piece
sequence is a valid BPE output if and only if every adjacent pair, encoded in isolation, yields the same two pieces.
This reduces encoding to a path search in which each edge is validated against the previous one.
"""

from itertools import pairwise

import numpy as np

from seedcast.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets
from seedcast.llm.lattice import Pieces

CACHE_BITS = 20


def _merge_history(text: str, scores: dict[str, float]) -> list[tuple[float, str, str]]:
    """Return (next merge score, first part, last part) for each state in the BPE encoding of `text`."""
    parts, history = list(text), []
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        best_score = max(pair_scores, default=-np.inf)
        history.append((best_score, parts[0], parts[-1]))
        if best_score == -np.inf:
            return history
        idx = pair_scores.index(best_score)
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]


class MergeRules:
    """The merge history of every piece and the score of every mergeable pair."""

    def __init__(self, pieces: Pieces):
        self.n_pieces = len(pieces)
        ids = {text: piece_id for piece_id, text in enumerate(pieces.texts) if text}
        scores = dict(zip(pieces.texts, pieces.scores.tolist()))
        histories = [
            (
                [
                    (score, ids[first], ids[last])
                    for score, first, last in _merge_history(text, scores)
                ]
                if text
                else [(-np.inf, piece_id, piece_id)]
            )
            for piece_id, text in enumerate(pieces.texts)
        ]
        states = [state for history in histories for state in history]
        self._next_score, self._first_part, self._last_part = (
            np.array(column) for column in zip(*states)
        )
        self._history_at = lengths_to_offsets([len(history) for history in histories])
        self._reachable = self._first_part[self._history_at[1:] - 1] == np.arange(
            self.n_pieces
        )

        merges = sorted(
            (ids[text[:split]] * self.n_pieces + ids[text[split:]], scores[text])
            for text in ids
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        self._pairs, self._pair_scores = (
            np.array(column) for column in zip(*merges, (self.n_pieces**2, -np.inf))
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in score order and return True where no merge crosses their boundary."""
        is_valid = self._reachable[right]
        rows = np.arange(len(left))
        left_state = self._history_at[left]
        right_state = self._history_at[right]
        while len(rows):
            pair_keys = (
                self._last_part[left_state] * self.n_pieces
                + self._first_part[right_state]
            )
            idx = np.searchsorted(self._pairs, pair_keys)
            boundary_score = np.where(
                self._pairs[idx] == pair_keys, self._pair_scores[idx], -np.inf
            )
            left_score = self._next_score[left_state]
            right_score = self._next_score[right_state]
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_valid[rows[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            advance_left = left_score >= right_score
            rows = rows[active]
            left_state = (left_state + advance_left)[active]
            right_state = (right_state + ~advance_left)[active]
        return is_valid


class PairCache:
    """A direct-mapped cache for `MergeRules.stay_apart`, since the same pairs recur frequently in text."""

    def __init__(self, rules: MergeRules):
        self._rules = rules
        self._entries = np.full(1 << CACHE_BITS, -1, np.int64)

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self._rules.n_pieces + right
        slots = (pair_keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - CACHE_BITS)).view(
            np.int64
        )
        entries = self._entries[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            uncached, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                uncached << 1
                | self._rules.stay_apart(*np.divmod(uncached, self._rules.n_pieces))
            )[inverse]
            self._entries[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)
