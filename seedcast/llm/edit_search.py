"""Approximate substring search over symbol sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string: each step emits the current
symbol, then advances or stays based on a random bit determined by the step and symbol. Two walks diverge after an edit
but tend to resynchronize, so a small edit distance maps to a small Hamming distance. Sampling a few positions of the
embedding gives a locality-sensitive hash (LSH) for that distance.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from seedcast.errors import InputError
from seedcast.llm.arrays import GOLDEN_GAMMA, HashIndex, mix64

SAMPLED_POSITIONS = 4
HASHES_PER_WALK = 8
MAX_WALKS = 1024
N_TRIALS = 500
EMBED_BATCH_SIZE = 1 << 21
# Passage symbols are non-negative. These sentinels mark out-of-vocabulary symbols and pad passages and windows.
FOREIGN, _AFTER_PASSAGE = -1, -2


class Walks:
    """Random walks over windows of `width` symbols, and the positions sampled from each."""

    def __init__(self, width: int, n_walks: int):
        # A walk advances every other step on average, so 2 * width steps roughly cover the window.
        self.width = width
        self.n_walks = n_walks
        self.n_steps = 2 * width
        draws = np.random.default_rng(width).integers(
            1 << 32, size=(n_walks, 1 + HASHES_PER_WALK, self.n_steps)
        )
        self._coins = draws[:, 0].T.astype(np.uint32) | 1
        self._sampled = np.argsort(draws[:, 1:], axis=2)[:, :, :SAMPLED_POSITIONS]

    def embed(self, windows: np.ndarray, pad_symbol: int) -> np.ndarray:
        """Return the CGK embeddings as an array indexed by (step, walk, window)."""
        symbols = mix64(
            np.column_stack([windows, np.full(windows.shape, pad_symbol)])
        ).astype(np.uint32)
        positions = np.tile(
            np.arange(len(windows)) * symbols.shape[1], (self.n_walks, 1)
        )
        embeddings = np.empty((self.n_steps, *positions.shape), np.uint32)
        for step, multipliers in enumerate(self._coins):
            embeddings[step] = symbols.take(positions)
            positions += (embeddings[step] | 1) * multipliers[:, None] >> 31
        return embeddings

    def signatures(
        self, windows: np.ndarray, pad_symbol: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start index, LSH signatures) for each batch of windows, with one row of hashes per window."""
        walk_ids = np.arange(self.n_walks)[:, None]
        batch_size = max(EMBED_BATCH_SIZE // (self.n_steps * self.n_walks), 1)
        for start in range(0, len(windows), batch_size):
            embeddings = self.embed(windows[start : start + batch_size], pad_symbol)
            hashes = np.arange(self.n_walks * HASHES_PER_WALK, dtype=np.uint64).reshape(
                self.n_walks, -1, 1
            )
            for positions in self._sampled.transpose(2, 0, 1):
                hashes = hashes * GOLDEN_GAMMA + embeddings[positions, walk_ids]
            yield start, hashes.reshape(-1, embeddings.shape[2]).T

    @classmethod
    def for_recall(cls, width: int, n_edits: int, recall: float) -> "Walks":
        """Calibrate the number of walks to reach `recall` on simulated windows with `n_edits` random edits."""
        rng = np.random.default_rng(n_edits)
        passages = np.arange(N_TRIALS * width).reshape(N_TRIALS, width)
        edited = passages.tolist()
        for window in edited:
            for pos, op in zip(
                np.sort(rng.choice(width, n_edits, replace=False))[::-1],
                rng.integers(3, size=width),
            ):
                window[pos : pos + 1] = ([], [FOREIGN], [FOREIGN, window[pos]])[op]
        windows = np.array(
            [(window + [FOREIGN] * n_edits)[:width] for window in edited]
        )

        n_walks = 32
        while n_walks <= MAX_WALKS:
            walks = cls(width, n_walks)
            batches = zip(
                walks.signatures(passages, _AFTER_PASSAGE),
                walks.signatures(windows, FOREIGN),
            )
            collisions = np.concatenate(
                [
                    passage_sigs == window_sigs
                    for (_, passage_sigs), (_, window_sigs) in batches
                ]
            )
            recall_curve = np.logical_or.accumulate(collisions, axis=1).mean(axis=0)
            if recall_curve[-1] >= recall:
                return cls(
                    width,
                    max(
                        int(np.argmax(recall_curve >= recall)) // HASHES_PER_WALK + 1,
                        16,
                    ),
                )
            n_walks *= 2
        raise InputError(
            f"{MAX_WALKS} walks do not reach a recall of {recall} at {n_edits} edits in {width} words"
        )


def pair_hashes(symbols: np.ndarray) -> np.ndarray:
    """Hash each bigram along the last axis."""
    return mix64(
        symbols[..., :-1].astype(np.int64) << 32 | symbols[..., 1:].astype(np.uint32)
    )


class WindowIndex:
    """LSH index of similar-length passages truncated to `width`, tolerating up to `n_edits` edits."""

    def __init__(self, passages: np.ndarray, n_edits: int, recall: float):
        self.width = passages.shape[1]
        self._walks = Walks.for_recall(self.width, n_edits, recall)
        hashes = np.concatenate(
            [batch for _, batch in self._walks.signatures(passages, _AFTER_PASSAGE)]
        )
        self._index = HashIndex(hashes.ravel())
        self._n_hashes = hashes.shape[1]
        self._least_pairs = self.width - 1 - 2 * n_edits

    def candidates(
        self, symbols: np.ndarray, offsets: np.ndarray, bigram_cumsum: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (window start, passage index) rows for windows and passages that share an LSH hash.

        `offsets` holds the text boundaries and `bigram_cumsum` the running count of bigrams found in any passage. An
        edit changes at most two bigrams, so windows with too few known bigrams cannot match and are not embedded.
        """
        bigram_counts = (
            bigram_cumsum[self.width - 1 :][: len(symbols)]
            - bigram_cumsum[: len(symbols)]
        )
        starts = np.flatnonzero(bigram_counts >= self._least_pairs)
        ends = np.minimum(
            starts + self.width, offsets[np.searchsorted(offsets, starts, "right")]
        )
        is_candidate = (
            bigram_cumsum[ends - 1] - bigram_cumsum[starts] >= self._least_pairs
        )
        starts, ends, batch_size = (
            starts[is_candidate],
            ends[is_candidate],
            EMBED_BATCH_SIZE // self.width + 1,
        )
        for batch in (
            slice(offset, offset + batch_size)
            for offset in range(0, len(starts), batch_size)
        ):
            positions = starts[batch, None] + np.arange(self.width)
            windows = np.where(
                positions < ends[batch, None],
                symbols.take(positions, mode="clip"),
                FOREIGN,
            )
            content_hashes = mix64(
                mix64(windows) + np.arange(self.width, dtype=np.uint64)
            ).sum(axis=1)
            unique_hashes, unique_idx = np.unique(content_hashes, return_index=True)
            content_index = HashIndex(content_hashes)
            for offset, hashes in self._walks.signatures(windows[unique_idx], FOREIGN):
                window_idx, passage_idx = (
                    hits // self._n_hashes for hits in self._index.find(hashes.ravel())
                )
                window_idx, passage_idx = np.divmod(
                    np.unique(window_idx << 32 | passage_idx), 1 << 32
                )
                pair_idx, occurrence_idx = content_index.find(
                    unique_hashes[offset + window_idx]
                )
                yield np.column_stack(
                    [starts[batch][occurrence_idx], passage_idx[pair_idx]]
                )


def _find_best_match_end(
    passage: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return (edit distance, end) of the earliest best match of `passage` in `text`, by Myers's bit-parallel search."""
    symbol_masks = {}
    for pos, symbol in enumerate(passage):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(passage)) - 1
    last_row = len(passage) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(passage)
    best = (len(passage), 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        hor_pos = vert_neg | ~(diag_zero | vert_pos)
        hor_neg = vert_pos & diag_zero
        distance += (hor_pos >> last_row & 1) - (hor_neg >> last_row & 1)
        vert_pos = (hor_neg << 1 | ~(diag_zero | hor_pos << 1)) & full_mask
        vert_neg = hor_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def find_closest_substring(
    passage: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return (exact edit distance, start, end) for the substring of `text` closest to `passage`."""
    n_edits, end = _find_best_match_end(passage, text)
    _, length = _find_best_match_end(
        passage[::-1], text[max(end - len(passage) - n_edits, 0) : end][::-1]
    )
    return n_edits, end - length, end
