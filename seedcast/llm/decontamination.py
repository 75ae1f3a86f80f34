"""Detect benchmark contamination in documents, tolerating a few word substitutions, insertions or deletions.

Every item-sized window of a document is a candidate match. Windows and items are embedded with random walks and hashed
by sampling positions, using enough hashes to reach the target recall; see `edit_search`. Collisions are verified by
exact edit distance, so there are no false positives. The index is sent to the executors to avoid shuffling documents.
Items with few words but many characters, such as a Thai sentence, use exact substring matching instead.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedcast.functions.arrow import get_byte_buffers, to_list_array
from seedcast.llm.arrays import (
    HashIndex,
    keep_leading_bytes,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
)
from seedcast.llm.corpus import (
    apply_text_udf,
    row_digest,
    sanitize_text,
    exclude_digests,
)
from seedcast.llm.edit_search import (
    FOREIGN,
    WindowIndex,
    find_closest_substring,
    pair_hashes,
)
from seedcast.llm.words import split_normalized_words
from seedcast.storage.workspace import stage

INDEXED_BYTES = 2 << 20
PROBED_BYTES = 1 << 14
_MATCH = {
    "item_id": "bigint",
    "passage_no": "int",
    "n_words": "int",
    "n_edits": "int",
    "first_word": "bigint",
    "end_word": "bigint",
}


@dataclass(frozen=True)
class Settings:
    """Thresholds for matching benchmark items.

    A passage matches if the fraction of edited words is at most `max_edit_share`. `recall` is the probability of
    detecting a match at that limit; recall is higher with fewer edits. Items longer than `max_words` are split into
    evenly sized passages. Items shorter than `min_words` must match exactly. If they also have fewer than `min_chars`
    characters, they would match any corpus by chance, so they are skipped and their ids are logged as a warning.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    max_words: int = 80
    min_chars: int = 16

    def max_edits(self, n_words: int) -> int:
        return int(n_words * self.max_edit_share + 1e-9)

    def window_width(self, n_words: int) -> int:
        """Return the window width for a passage. Lengths are bucketed in steps of about 25% to share windows."""
        width = self.min_words
        while (next_width := width + max(width // 4, 1)) <= n_words:
            width = next_width
        return width


def _join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join the words of each text with single spaces."""
    return pc.binary_join(to_list_array(words.cast(pa.string()), counts), " ")


class PhraseIndex:
    """Exact substring index that filters candidates by prefix and suffix hash before comparing them in full."""

    def __init__(self, phrases: list[bytes]):
        data, offsets = get_byte_buffers(pa.array(phrases, pa.binary()))
        self._phrases = phrases
        self._lengths = np.diff(offsets)
        self._width = self._lengths.min(initial=8)
        windows = sliding_uint64(data)
        self._heads = HashIndex(self._hashes(windows[offsets[:-1]]))
        self._tails = self._hashes(windows[offsets[1:] - self._width])

    def _hashes(self, values: np.ndarray) -> np.ndarray:
        return mix64(keep_leading_bytes(values, self._width))

    def find(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Map each matching (text, phrase) to the word offset of its first match. Matches never split an ASCII word."""
        data, offsets = get_byte_buffers(texts)
        windows = sliding_uint64(data)
        raw = data.tobytes()
        spaces = np.flatnonzero(data == ord(" "))
        matches = {}

        def splits_word(pos: int, row: int) -> bool:
            return (
                offsets[row] < pos < offsets[row + 1]
                and raw[pos - 1 : pos + 1].isalnum()
            )

        for batch_start in range(0, len(data), PROBED_BYTES):
            starts, phrase_ids = self._heads.find(
                self._hashes(windows[:-1][batch_start : batch_start + PROBED_BYTES])
            )
            starts += batch_start
            rows = np.searchsorted(offsets, starts, "right") - 1
            ends = starts + self._lengths[phrase_ids]
            mask = ends <= offsets[rows + 1]
            mask[mask] = (
                self._hashes(windows[ends[mask] - self._width])
                == self._tails[phrase_ids[mask]]
            )
            for row, phrase_id, start, end in np.stack(
                [rows, phrase_ids, starts, ends], axis=1
            )[mask].tolist():
                if (
                    (row, phrase_id) in matches
                    or splits_word(start, row)
                    or splits_word(end, row)
                ):
                    continue
                if raw[start:end] == self._phrases[phrase_id]:
                    matches[row, phrase_id] = int(
                        spaces.searchsorted(start) - spaces.searchsorted(offsets[row])
                    )
        return matches


class BenchmarkIndex:
    """Benchmark passages encoded as word ids and indexed by window width. `skipped` lists items too short to index."""

    def __init__(self, items: pa.Table, settings: Settings):
        words, counts = split_normalized_words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        self._settings = settings
        self._vocabulary = encoded.dictionary
        self._passages, self._names = [], []
        for item_id, item in zip(
            items["item_id"].to_pylist(),
            np.split(encoded.indices.to_numpy(), counts.cumsum()),
        ):
            if len(item) >= settings.min_words:
                passages = np.array_split(item, -(-len(item) // settings.max_words))
                self._passages += passages
                self._names += [
                    (item_id, passage_no) for passage_no in range(len(passages))
                ]

        phrases = []
        self._phrase_names = []
        self.skipped = []
        short_rows = np.flatnonzero(counts < settings.min_words)
        for row, phrase in zip(
            short_rows.tolist(), _join_words(words, counts).take(short_rows).to_pylist()
        ):
            if phrase and len(phrase) >= settings.min_chars:
                phrases.append(phrase.encode())
                self._phrase_names.append(
                    (items["item_id"][row].as_py(), int(counts[row]))
                )
            else:
                self.skipped.append(items["item_id"][row].as_py())
        self._phrases = PhraseIndex(phrases) if phrases else None

        ids_by_width = defaultdict(list)
        for passage_id, passage in enumerate(self._passages):
            ids_by_width[settings.window_width(len(passage))].append(passage_id)
        self._indexes = []
        for width, passage_ids in ids_by_width.items():
            n_edits = settings.max_edits(
                max(len(self._passages[passage_id]) for passage_id in passage_ids)
            )
            prefixes = np.array(
                [self._passages[passage_id][:width] for passage_id in passage_ids]
            )
            self._indexes.append(
                (WindowIndex(prefixes, n_edits, settings.recall), np.array(passage_ids))
            )
        self._pairs = HashIndex(np.unique(pair_hashes(encoded.indices.to_numpy())))

    def _regions(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
        """Yield [text row, passage id, start, end] for each merged region around a passage's candidate windows."""
        is_known_bigram = np.zeros(len(symbols) + self._settings.max_words, bool)
        is_known_bigram[self._pairs.find(pair_hashes(symbols))[0] + 1] = True
        bigram_cumsum = is_known_bigram.cumsum(dtype=np.int32)
        for index, passage_ids in self._indexes:
            hits = np.concatenate(
                [
                    np.empty((0, 2), np.int64),
                    *index.candidates(symbols, offsets, bigram_cumsum),
                ]
            )
            starts, local_ids = hits[np.lexsort(hits.T)].T
            rows = np.searchsorted(offsets, starts, "right") - 1
            regions = []
            for row, passage_id, start in zip(
                rows.tolist(), passage_ids[local_ids].tolist(), starts.tolist()
            ):
                margin = len(self._passages[passage_id]) + self._settings.max_edits(
                    len(self._passages[passage_id])
                )
                if (
                    not regions
                    or regions[-1][:2] != [row, passage_id]
                    or regions[-1][3] < start - margin
                ):
                    regions.append(
                        [row, passage_id, max(start - margin, offsets[row]), None]
                    )
                regions[-1][3] = min(start + index.width + margin, offsets[row + 1])
            yield from regions

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the best match for every passage found in each text."""
        words, counts = split_normalized_words(texts)
        symbols = (
            pc.index_in(words, value_set=self._vocabulary).fill_null(FOREIGN).to_numpy()
        )
        offsets = lengths_to_offsets(counts)
        best_matches = [{} for _ in counts]
        for row, passage_id, start, end in self._regions(symbols, offsets):
            passage = self._passages[passage_id].tolist()
            region_offset = start - offsets[row]
            n_edits, first, last = find_closest_substring(
                passage, symbols[start:end].tolist()
            )
            if n_edits <= self._settings.max_edits(len(passage)):
                match = (
                    *self._names[passage_id],
                    len(passage),
                    n_edits,
                    region_offset + first,
                    region_offset + last,
                )
                best_matches[row][passage_id] = min(
                    best_matches[row].get(passage_id, match), match
                )
        if self._phrases:
            for (row, passage_id), first in self._phrases.find(
                _join_words(words, counts)
            ).items():
                item_id, n_words = self._phrase_names[passage_id]
                best_matches[row][len(self._passages) + passage_id] = (
                    item_id,
                    0,
                    n_words,
                    0,
                    first,
                    first + n_words,
                )
        fields = [
            (name, pa.int64() if dtype == "bigint" else pa.int32())
            for name, dtype in _MATCH.items()
        ]
        return pa.array(
            [list(matches.values()) for matches in best_matches],
            pa.list_(pa.struct(fields)),
        )


def _iter_search_passes(
    benchmark: DataFrame, settings: Settings
) -> Iterator[tuple[Column, bool]]:
    """Split the benchmark into index-sized shards and yield (column of matches in `text`, is_last) for each."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text()
    ).distinct()
    n_shards = (
        items.select(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // INDEXED_BYTES + 1
    for shard in range(n_shards):
        table = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        ).toArrow()
        index = BenchmarkIndex(
            table.sort_by([("item_id", "ascending"), ("text", "ascending")]), settings
        )
        if index.skipped:
            logging.getLogger(__name__).warning(
                "Benchmark items too short to search for: %s", index.skipped
            )
        yield _match_column(index), shard == n_shards - 1


def _match_column(index: BenchmarkIndex) -> Column:
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _MATCH.items())
    return apply_text_udf(
        lambda: index.search, f"array<struct<{fields}>>", sanitize_text()
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per document and matching benchmark passage. `benchmark` must have `item_id` and `text`.

    The output has `doc_id`, `item_id`, `passage_no`, the passage's `n_words`, and the best match's `n_edits`,
    `first_word` and exclusive `end_word`. Ties go to the earliest match. Words are case-insensitive alphanumeric runs.
    Null and empty texts on either side never match. Null and duplicate ids are preserved, but identical benchmark items
    are deduplicated. A benchmark larger than `INDEXED_BYTES` requires multiple passes over the documents.
    """
    results = []
    for matches, is_last in _iter_search_passes(benchmark, settings):
        shard_matches = docs.select("doc_id", F.inline(matches))
        results.append(shard_matches if is_last else stage(shard_matches))
    return reduce(DataFrame.union, results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Drop the rows matched by `find_contamination`. Only their digests are staged between passes."""
    digests = []
    for matches, is_last in _iter_search_passes(benchmark, settings):
        if not is_last:
            digests.append(
                stage(
                    docs.filter(F.size(matches) > 0).select(
                        row_digest().alias("digest")
                    )
                )
            )
    clean_docs = docs.filter(F.size(matches) == 0)
    return (
        exclude_digests(clean_docs, reduce(DataFrame.union, digests))
        if digests
        else clean_docs
    )
