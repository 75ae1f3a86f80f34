"""A maximum-entropy language model with feature hashing and a hierarchical softmax, evaluated on NumPy batches.

The model first predicts an *outcome*: either a frequent (shortlist) word, or a *bucket* of all the rare words that sort
between two adjacent shortlist words. Outcomes are the leaves of a class hierarchy, and each bucket has its own subtree
with one leaf per training word. A word's probability is the product of one small softmax per level. Each softmax uses
the unigram log probabilities as its bias, and each context feature adds one row of a hashed weight table to the logits.
With all weights zero, the model reduces to the unigram model.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seedcast.functions.arrow import get_byte_buffers
from seedcast.llm.arrays import (
    keep_leading_bytes,
    sliding_uint64,
    lengths_to_offsets,
    ranges,
)
from seedcast.llm.shingles import word_hashes
from seedcast.llm.words import split_words

FAN_OUT, LEVELS = 16, 3
N_OUTCOMES = FAN_OUT**LEVELS
SHORTLIST_WORDS = N_OUTCOMES // 2 - 1
BATCH_TOKENS = 1024
# In a bucket's subtree, half of each node's branches are words and the other half lead to nodes for rarer words.
WORDS_PER_NODE = FAN_OUT // 2
# End-of-text token. It cannot collide with a word, since words are never empty.
END = ""
# A token's left context: the hashes of the previous two words and the last byte of the previous word.
HISTORY_DTYPE = np.dtype([("one_back", "<u4"), ("two_back", "<u4"), ("ending", "u1")])
_HASH_FACTOR = np.uint32(0x9E3779B1)
_LEVEL = np.arange(LEVELS)[:, None]
# The softmax node and branch along each outcome's path, indexed by (level, outcome).
_NODES = (FAN_OUT**_LEVEL - 1) // (FAN_OUT - 1) + np.arange(
    N_OUTCOMES
) // FAN_OUT ** (LEVELS - _LEVEL)
_BRANCHES = np.arange(N_OUTCOMES) // FAN_OUT ** (LEVELS - 1 - _LEVEL) % FAN_OUT


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a block of texts. `which` indexes into `distinct`; `counts` is tokens per text."""

    distinct: pa.Array
    which: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words, counts = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        indices = np.insert(
            encoded.indices.to_numpy(), counts.cumsum(), len(encoded.dictionary)
        )
        return cls(
            pa.concat_arrays([encoded.dictionary.cast(pa.string()), pa.array([END])]),
            indices,
            counts + 1,
        )

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one token within each text, using zero for the first token."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.counts)[:-1]] = 0
        return shifted


def _sort_keys(words: pa.Array) -> np.ndarray:
    data, offsets = get_byte_buffers(words)
    return keep_leading_bytes(sliding_uint64(data)[offsets[:-1]], np.diff(offsets))


def words_to_outcomes(words: pa.Array, shortlist: pa.Array) -> np.ndarray:
    """Map word i of the sorted shortlist to outcome 2i + 1, and bucket all other words by their first eight bytes."""
    shortlist_indices = pc.index_in(words, value_set=shortlist).fill_null(-1).to_numpy()
    buckets = np.searchsorted(_sort_keys(shortlist), _sort_keys(words), "right")
    return np.where(
        shortlist_indices >= 0, 2 * shortlist_indices + 1, 2 * buckets
    ).astype(np.uint32)


def build_histories(tokens: Tokens) -> np.ndarray:
    """Build a `HISTORY_DTYPE` record for each token, zero-padded at the start of each text."""
    data, offsets = get_byte_buffers(tokens.distinct)
    hashes = word_hashes(data, offsets[:-1], np.diff(offsets)).astype(np.uint32)
    last_bytes = np.append(np.uint8(0), data)[offsets[1:]]
    histories = np.empty(len(tokens.which), HISTORY_DTYPE)
    histories["one_back"] = tokens.previous(hashes[tokens.which])
    histories["two_back"] = tokens.previous(histories["one_back"])
    histories["ending"] = tokens.previous(last_bytes[tokens.which])
    return histories


def hash_contexts(histories: np.ndarray, *extra_features: np.ndarray) -> np.ndarray:
    """Return one row of hashes per context feature: bigram, trigram, skip bigram, last byte and `extra_features`."""
    one_back = histories["one_back"]
    two_back = histories["two_back"]
    features = np.stack(
        [
            one_back,
            one_back * _HASH_FACTOR + two_back,
            two_back,
            histories["ending"],
            *extra_features,
        ]
    )
    features *= len(features)
    features += np.arange(len(features), dtype=np.uint32)[:, None]
    return np.multiply(features, _HASH_FACTOR, out=features)


def hash_outcome_contexts(tokens: Tokens, outcomes: np.ndarray) -> np.ndarray:
    """Hash the context features plus the previous outcome, which is informative even after an unseen word."""
    return hash_contexts(build_histories(tokens), tokens.previous(outcomes + 1))


class Predictor:
    """A hierarchical softmax over outcomes, given their unigram `masses` and a `weights` table with 2^k rows."""

    def __init__(self, masses: np.ndarray, weights: np.ndarray):
        level_masses = [
            masses.reshape(FAN_OUT**level, FAN_OUT, -1).sum(axis=2) + 1e-12
            for level in range(LEVELS)
        ]
        branch_masses = np.concatenate(level_masses)
        self._biases = np.log(
            branch_masses / branch_masses.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        self.weights = weights

    def _paths(self, outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax node and branch at each level of each outcome's path."""
        return _NODES.take(outcomes, axis=1), _BRANCHES.take(outcomes, axis=1)

    def _forward(
        self, contexts: np.ndarray, outcomes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's weight row indices, each node's branch probabilities and the targets' flat indices."""
        (nodes, branches), n_rows = self._paths(outcomes.astype(np.intp)), len(
            self.weights
        )
        base_rows = (contexts >> (33 - n_rows.bit_length())).astype(np.intp)
        rows = ((base_rows[:, None] + nodes) & (n_rows - 1)).reshape(len(contexts), -1)
        logits = self._biases.take(nodes.ravel(), axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        probs = np.exp(np.clip(logits, -60, 60, out=logits), out=logits)
        probs *= np.reciprocal(np.einsum("ij->i", probs))[:, None]
        return rows, probs, np.arange(0, probs.size, FAN_OUT) + branches.ravel()

    def log10_probabilities(
        self, contexts: np.ndarray, outcomes: np.ndarray
    ) -> np.ndarray:
        log_probs = np.empty(len(outcomes), np.float32)
        for batch in (
            slice(start, start + BATCH_TOKENS)
            for start in range(0, len(outcomes), BATCH_TOKENS)
        ):
            _, probs, target_indices = self._forward(
                contexts[:, batch], outcomes[batch]
            )
            log_probs[batch] = (
                np.log10(probs.take(target_indices))
                .reshape(-1, len(log_probs[batch]))
                .sum(axis=0)
            )
        return log_probs

    def learn(
        self,
        contexts: np.ndarray,
        outcomes: np.ndarray,
        uses: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Run mini-batch SGD, scaling each weight row's learning rate by 1 / sqrt(`uses`).

        `uses` holds per-row update counts and is incremented in place. Batches are strided across the block because
        tokens from the same text have correlated gradients.
        """
        # View the weights as complex numbers to update two columns at a time.
        column_pairs = list(self.weights.view(np.complex64).T)
        n_batches = -(-len(outcomes) // BATCH_TOKENS)
        for batch in (slice(start, None, n_batches) for start in range(n_batches)):
            rows, gradient, target_indices = self._forward(
                contexts[:, batch], outcomes[batch]
            )
            gradient.ravel()[target_indices] -= 1
            np.add.at(uses, rows.ravel(), uses.dtype.type(1))
            rates = (-learning_rate / np.sqrt(uses.take(rows))).astype(
                np.float32, copy=False
            )
            for feature_rows, feature_rates in zip(rows, rates):
                updates = gradient * feature_rates[:, None]
                for weights, pair_updates in zip(
                    column_pairs, updates.view(np.complex64).T
                ):
                    np.add.at(weights, feature_rows, pair_updates)


class _StepPredictor(Predictor):
    """Predicts individual steps along a tree path. Step s is branch s % `FAN_OUT` of softmax node s // `FAN_OUT`."""

    def __init__(self, masses: np.ndarray, weights: np.ndarray):
        branch_masses = masses.reshape(-1, FAN_OUT) + 1e-12
        self._biases = np.log(
            branch_masses / branch_masses.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        self.weights = weights

    def _paths(self, outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(outcomes[None], FAN_OUT)


class WordPredictor:
    """Predicts the word within a bucket. `vocabulary` holds every `word` and its `count` for a subset of buckets.

    Each bucket's tree is filled breadth-first in descending word frequency, so it is only as deep as needed. One
    extra leaf after the last word represents out-of-vocabulary (OOV) words.
    """

    def __init__(
        self,
        vocabulary: pa.Table,
        shortlist: pa.Array,
        smoothing: float,
        weights: np.ndarray,
    ):
        buckets = words_to_outcomes(vocabulary["word"].combine_chunks(), shortlist) // 2
        order = [("gap", "ascending"), ("count", "descending"), ("word", "ascending")]
        ranked = vocabulary.append_column("gap", pa.array(buckets)).sort_by(order)
        self._words = ranked["word"].combine_chunks()
        self._shortlist = shortlist

        bucket_sizes = np.bincount(buckets, minlength=len(shortlist) + 1)
        n_nodes = bucket_sizes // WORDS_PER_NODE + 1
        roots = lengths_to_offsets(n_nodes)[:-1]
        nodes, branches = np.divmod(
            np.append(ranges(0, bucket_sizes), bucket_sizes), WORDS_PER_NODE
        )
        self._last_steps = (
            np.append(np.repeat(roots, bucket_sizes), roots) + nodes
        ) * FAN_OUT + branches
        parents, branches = np.divmod(ranges(-1, n_nodes), WORDS_PER_NODE)
        self._steps_into = (
            (np.repeat(roots, n_nodes) + parents) * FAN_OUT + WORDS_PER_NODE + branches
        )
        self._steps_into[roots] = -1

        self.counts = np.append(ranked["count"].to_numpy(), np.zeros_like(bucket_sizes))
        leaves, steps = self._steps(np.arange(len(self.counts)))
        masses = np.bincount(
            steps, self.counts[leaves] + smoothing, n_nodes.sum() * FAN_OUT
        )
        self._predictor = _StepPredictor(masses, weights)
        self.weights = weights

    def leaves_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's leaf index, which is also its index in `counts`."""
        leaves = (
            pc.index_in(words, value_set=self._words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.intp)
        )
        oov_indices = np.flatnonzero(leaves < 0)
        leaves[oov_indices] = (
            len(self._words)
            + words_to_outcomes(words.take(oov_indices), self._shortlist) // 2
        )
        return leaves

    def _steps(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand each leaf into the steps on its path, returning parallel arrays of indices into `leaves` and steps."""
        indices = [np.arange(len(leaves))]
        steps = [self._last_steps[leaves]]
        while len(steps[-1]):
            parent_steps = self._steps_into[steps[-1] // FAN_OUT]
            non_root = np.flatnonzero(parent_steps >= 0)
            indices.append(indices[-1][non_root])
            steps.append(parent_steps[non_root])
        return np.concatenate(indices), np.concatenate(steps)

    def log10_probabilities(
        self, contexts: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        indices, steps = self._steps(leaves)
        return np.bincount(
            indices,
            self._predictor.log10_probabilities(contexts.take(indices, axis=1), steps),
        )

    def learn(
        self,
        contexts: np.ndarray,
        leaves: np.ndarray,
        uses: np.ndarray,
        learning_rate: float,
    ) -> None:
        indices, steps = self._steps(leaves)
        self._predictor.learn(
            contexts.take(indices, axis=1), steps, uses, learning_rate
        )
