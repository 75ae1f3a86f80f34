"""Training and scoring for the language model levels that predict a word within its shortlist gap; see `maxent`.

The vocabulary may be too large for one task, so the gaps are partitioned into shards, each with its own weight table.
Word counts and tokens are shuffled to their shard in packets. A task holds one shard's vocabulary in memory and
streams its tokens. Scores are then regrouped by source block, so each text's keys are shuffled once rather than
replicated to every shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedcast.functions.arrow import get_byte_buffers, find_run_starts, to_list_array
from seedcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
)
from seedcast.llm.corpus import blocks, map_blocks
from seedcast.llm.maxent import (
    FAN_OUT,
    HISTORY_DTYPE,
    Tokens,
    WordPredictor,
    hash_contexts,
    build_histories,
    words_to_outcomes,
)

TOKENS_PER_SHARD = 1 << 21
CHUNK_BYTES = 1 << 20
# Packet kinds, in the order a shard must process them.
_COUNTS, _WEIGHTS, _TOKENS = range(3)
# `text` holds space-separated words, `payload` a count or history per word, `runs` the run-length encoded source rows.
# `block` is a digest of the source rows' `keys`, which are stored in only one packet per block.
_PACKET_SCHEMA = "shard int, kind int, text string, payload binary, runs binary, block binary, keys binary"
_RUN_DTYPE = np.dtype([("row", "<i4"), ("length", "<i4")])
_SUMS_DTYPE = np.dtype(
    [
        ("row", "<i4"),
        ("n_sent", "<i4"),
        ("n_found", "<i4"),
        ("word_counts", "<f8"),
        ("word_score", "<f8"),
    ]
)

_ShardProcessor = Callable[
    [int, WordPredictor, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def text_keys() -> dict[str, Column]:
    """Return deterministic key columns that distinguish rows even when their ids are null or duplicated."""
    return {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("text")}


def _pack_records(records: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return binary_array(
        records.view(np.uint8), lengths_to_offsets(lengths) * records.itemsize
    ).cast(pa.binary())


def _unpack_records(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    return get_byte_buffers(column)[0].view(dtype)


def _extract_words(packets: pa.RecordBatch) -> pa.Array:
    return pc.split_pattern(packets["text"], " ").flatten().cast(pa.string())


def _build_packets(
    kind: int,
    shard_ids: np.ndarray,
    words: pa.Array,
    records: np.ndarray,
    **origin_columns: pa.Array,
) -> pa.RecordBatch:
    """Group words and their records into one packet per shard. `shard_ids` must be sorted."""
    starts = find_run_starts(shard_ids)
    lengths = np.diff(starts, append=len(shard_ids))
    columns = {
        "shard": shard_ids[starts].astype(np.int32),
        "kind": np.full(len(starts), kind, np.int32),
        "text": pc.binary_join(to_list_array(words.cast(pa.string()), lengths), " "),
        "payload": _pack_records(records, lengths),
        **{
            name: origin_columns.get(name, pa.nulls(len(starts), pa.binary()))
            for name in ("runs", "block", "keys")
        },
    }
    return pa.record_batch(columns)


def _build_origin_columns(
    block: pa.RecordBatch, shard_ids: np.ndarray, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    """Build the columns that map each packet's tokens back to their source rows in `block`."""
    starts = find_run_starts(shard_ids, row_indices)
    runs = np.empty(len(starts), _RUN_DTYPE)
    runs["row"], runs["length"] = row_indices[starts], np.diff(
        starts, append=len(row_indices)
    )
    runs_per_packet = np.diff(find_run_starts(shard_ids[starts]), append=len(runs))
    keys = np.stack(
        [block["id_hash"].to_numpy(), block["text_hash"].to_numpy()]
    ).tobytes()
    digest = blake2b(keys, digest_size=16).digest()
    key_packet_index = int.from_bytes(digest, "little") % max(len(runs_per_packet), 1)
    return {
        "runs": _pack_records(runs, runs_per_packet),
        "block": pa.array([digest] * len(runs_per_packet), pa.binary()),
        "keys": pa.array(
            [
                keys if i == key_packet_index else None
                for i in range(len(runs_per_packet))
            ],
            pa.binary(),
        ),
    }


def _sum_by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the shards' partial sums per source row. Input must be sorted by block, with non-null `keys` first."""
    partials = (partial for batch in batches for partial in batch.to_pylist())
    for _, block_partials in groupby(partials, lambda partial: partial["block"]):
        first = next(block_partials)
        if first["keys"] is None:
            raise RuntimeError(
                "a repeated task read its documents in another order; store them before scoring"
            )
        keys = np.frombuffer(first["keys"], np.int64).reshape(2, -1)
        totals = {
            name: np.zeros(keys.shape[1], np.promote_types(_SUMS_DTYPE[name], np.int64))
            for name in _SUMS_DTYPE.names[1:]
        }
        for sums in (
            np.frombuffer(partial["sums"], _SUMS_DTYPE)
            for partial in chain([first], block_partials)
        ):
            for name, total in totals.items():
                total[sums["row"]] += sums[name]
        yield pa.record_batch(
            {"id_hash": keys[0], "text_hash": keys[1], **totals}
        ).filter(totals["n_sent"] > 0)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted packets into small chunks, each with a single shard and packet kind."""
    for batch in batches:
        starts = find_run_starts(batch["shard"].to_numpy(), batch["kind"].to_numpy())
        for group in (
            batch[start:end] for start, end in pairwise([*starts, len(batch)])
        ):
            yield from (group[chunk] for chunk in blocks(group["text"], CHUNK_BYTES))


@dataclass(frozen=True)
class WordLevelModel:
    """Models words in the gaps of `shortlist`, partitioned across `n_shards` weight tables of 2^`table_bits` rows."""

    shortlist: pa.Array
    n_shards: int
    table_bits: int
    smoothing: float

    def _shards_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's shard id, or -1 for shortlisted words, which have their own outcome."""
        gap_ids, is_shortlisted = np.divmod(
            words_to_outcomes(words, self.shortlist).astype(np.int16), 2
        )
        return np.where(is_shortlisted, -1, gap_ids % self.n_shards)

    def _count_packets(self, counts: DataFrame) -> DataFrame:
        def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard_ids = self._shards_of(batch["word"])
                routed_indices = np.argsort(shard_ids, kind="stable")[
                    np.count_nonzero(shard_ids < 0) :
                ]
                yield _build_packets(
                    _COUNTS,
                    shard_ids[routed_indices],
                    batch["word"].take(routed_indices),
                    batch["count"].to_numpy()[routed_indices],
                )

        return counts.mapInArrow(pack_counts, _PACKET_SCHEMA)

    def _token_packets(self, texts: DataFrame) -> DataFrame:
        """Build packets for all tokens outside the shortlist. `runs` is set if `texts` has the `text_keys` columns."""

        def pack_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in batches:
                tokens = Tokens.of(block["text"])
                origin_columns = {}
                shard_ids = self._shards_of(tokens.distinct)[tokens.which]
                routed_indices = np.argsort(shard_ids, kind="stable")[
                    np.count_nonzero(shard_ids < 0) :
                ]
                shard_ids = shard_ids[routed_indices]
                words = tokens.distinct.take(tokens.which[routed_indices])
                if "id_hash" in block.schema.names:
                    origin_columns = _build_origin_columns(
                        block,
                        shard_ids,
                        lengths_to_row_indices(tokens.counts)[routed_indices],
                    )
                yield _build_packets(
                    _TOKENS,
                    shard_ids,
                    words,
                    build_histories(tokens).take(routed_indices),
                    **origin_columns,
                )

        return map_blocks(texts, pack_tokens, _PACKET_SCHEMA)

    def _per_shard(
        self, packets_df: DataFrame, process_shard: _ShardProcessor, schema: str
    ) -> DataFrame:
        """Call `process_shard` with the shard id, predictor and token chunks of every shard that has tokens."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, chunks in groupby(
                _iter_chunks(batches), lambda chunk: chunk["shard"][0].as_py()
            ):
                words = [pa.array([], pa.string())]
                counts = [np.empty(0, np.int64)]
                weights = np.zeros((1 << self.table_bits, FAN_OUT), np.float32)
                for chunk in chunks:
                    if (kind := chunk["kind"][0].as_py()) == _COUNTS:
                        words.append(_extract_words(chunk))
                        counts.append(_unpack_records(chunk["payload"], np.int64))
                    elif kind == _WEIGHTS:
                        weights.ravel()[:] = _unpack_records(
                            chunk["payload"], np.float16
                        )
                    else:
                        vocabulary = pa.table(
                            {
                                "word": pa.concat_arrays(words),
                                "count": np.concatenate(counts),
                            }
                        )
                        predictor = WordPredictor(
                            vocabulary, self.shortlist, self.smoothing, weights
                        )
                        yield from process_shard(
                            shard_id, predictor, chain([chunk], chunks)
                        )

        partitioned_df = packets_df.repartitionById(self.n_shards, "shard")
        return map_blocks(
            partitioned_df.sortWithinPartitions("shard", "kind", F.crc32("payload")),
            process_partition,
            schema,
        )

    def train(
        self,
        texts: DataFrame,
        counts: DataFrame,
        prior_update_count: np.float32,
        learning_rate: float,
    ) -> DataFrame:
        """Train each shard for one epoch over all its tokens and return the weights."""

        def train_shard(
            shard_id: int, predictor: WordPredictor, chunks: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            update_counts = np.full(len(predictor.weights), prior_update_count)
            for chunk in chunks:
                contexts = hash_contexts(
                    _unpack_records(chunk["payload"], HISTORY_DTYPE)
                )
                predictor.learn(
                    contexts,
                    predictor.leaves_of(_extract_words(chunk)),
                    update_counts,
                    learning_rate,
                )
            flat_weights = predictor.weights.astype(np.float16).ravel()
            yield _build_packets(
                _WEIGHTS,
                np.array([shard_id]),
                pa.array([""]),
                flat_weights.view(f"V{flat_weights.nbytes}"),
            )

        packets_df = self._count_packets(counts).union(
            self._token_packets(texts.select("text"))
        )
        return self._per_shard(packets_df, train_shard, _PACKET_SCHEMA)

    def score(
        self, texts: DataFrame, counts: DataFrame, weights: DataFrame
    ) -> DataFrame:
        """Score the tokens outside the shortlist and sum the results, grouped by the `text_keys` columns.

        `n_sent` is the number of these tokens and `n_found` the number seen in training. `word_counts` is the sum of
        their log10 smoothed counts, and `word_score` is the sum of their log10 probabilities within the gap.
        """

        def score_shard(
            _: int, predictor: WordPredictor, chunks: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks:
                contexts = hash_contexts(
                    _unpack_records(chunk["payload"], HISTORY_DTYPE)
                )
                runs = _unpack_records(chunk["runs"], _RUN_DTYPE)
                leaves = predictor.leaves_of(_extract_words(chunk))
                lengths = runs["length"].astype(np.int64)
                train_counts = predictor.counts[leaves]
                sums = np.empty(len(runs), _SUMS_DTYPE)
                sums["row"], sums["n_sent"] = runs["row"], lengths
                sums["n_found"] = row_sums(train_counts > 0, lengths, np.int64)
                sums["word_counts"] = row_sums(
                    np.log10(train_counts + self.smoothing), lengths
                )
                sums["word_score"] = row_sums(
                    predictor.log10_probabilities(contexts, leaves), lengths
                )
                runs_per_packet = (
                    pc.binary_length(chunk["runs"]).to_numpy() // _RUN_DTYPE.itemsize
                )
                yield chunk.select(["block", "keys"]).append_column(
                    "sums", _pack_records(sums, runs_per_packet)
                )

        token_packets_df = self._token_packets(
            texts.withColumns(text_keys()).drop("doc_id")
        )
        packets_df = self._count_packets(counts).union(weights).union(token_packets_df)
        partial_sums_df = self._per_shard(
            packets_df, score_shard, "block binary, keys binary, sums binary"
        )
        sorted_df = partial_sums_df.repartition("block").sortWithinPartitions(
            "block", F.isnull("keys")
        )
        sums_schema = (
            "n_sent bigint, n_found bigint, word_counts double, word_score double"
        )
        row_totals_df = sorted_df.mapInArrow(
            _sum_by_row, f"id_hash bigint, text_hash bigint, {sums_schema}"
        )
        return row_totals_df.groupBy(*text_keys()).agg(
            *(F.sum(name).alias(name) for name in row_totals_df.columns[2:])
        )
