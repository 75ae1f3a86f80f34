"""Split batches of texts into words and cache expensive per-word computations."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seedcast.functions.arrow import get_byte_buffers
from seedcast.llm.arrays import binary_array, lengths_to_offsets
from seedcast.llm.corpus import blocks

MEMO_BYTES = 40 << 20
# Matches a character from a script written without spaces, or a non-ASCII character that is not a word character.
_WIDE_BREAK = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pM\pN]"


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the letters, digits and non-ASCII bytes in lowercase text."""
    return (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 0x7F)
    )


def word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each run of word bytes within a text, and the number of runs per text."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    inclusive_ends = np.flatnonzero(word_mask & ~is_continuation[1:])
    return (
        starts,
        inclusive_ends + 1 - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )


def _split(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    data, offsets = get_byte_buffers(texts)
    word_mask = is_word_byte(data)
    _, lengths, word_counts = word_spans(word_mask, offsets)
    return (
        binary_array(data[word_mask], lengths_to_offsets(lengths)).view(
            pa.large_string()
        ),
        word_counts,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    return _split(texts, is_visible)


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like `split_words`, but extract lowercased alphanumeric words. Each Chinese or Japanese character is a word."""
    return _split(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_BREAK, r" \1 "),
        _is_alphanumeric,
    )


def lookup_word_indices(vocabulary: pa.Array, distinct_words: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1 if absent. The hash table is built only on `distinct_words`."""
    match_indices = (
        pc.index_in(vocabulary, value_set=distinct_words).fill_null(-1).to_numpy()
    )
    positions = np.full(len(distinct_words), -1, np.int32)
    matched_vocab_indices = np.flatnonzero(match_indices >= 0)
    positions[match_indices[matched_vocab_indices]] = matched_vocab_indices
    return positions


class WordCache:
    """Caches the result of `compute` for each word. The cache is cleared once it exceeds `MEMO_BYTES`."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], batch_bytes: int = 1 << 18
    ):
        self._compute = compute
        self._batch_bytes = batch_bytes
        self._words = self._results = None

    def lookup(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Compute any cache misses, then return all cached results and each word's index into them."""
        if (
            self._words is None
            or self._words.nbytes + self._results.nbytes > MEMO_BYTES
        ):
            self._words, self._results = words[:0], self._compute(words[:0])
        encoded = words.dictionary_encode()
        cache_indices = lookup_word_indices(self._words, encoded.dictionary)
        uncached_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        new_results = [
            self._compute(uncached_words[batch])
            for batch in blocks(uncached_words, self._batch_bytes)
        ]
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._results = pa.concat_arrays([self._results, *new_results])
        return self._results, cache_indices[encoded.indices.to_numpy()]
