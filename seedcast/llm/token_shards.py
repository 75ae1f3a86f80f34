"""Store token ids as raw binary shards with constant-time lookup by document id.

The output folder contains `manifest`, a Parquet table with one row per shard, and `shards`, which has three
little-endian files per shard:

* `.ids`: the token ids of the shard's documents in ascending `doc_id` order, stored as a headerless array of unsigned
  integers of `id_bytes` bytes each, so that a trainer can memory-map the file.
* `.index`: 64-bit words holding a magic number, the level and bitmap word counts, the three arrays of a minimal
  perfect hash of the document ids, and a document id fingerprint, offset and length for each hash slot.
* `.keys`: the sorted document ids as 64-bit integers. Only read during a full scan.

Each task attempt writes uniquely named files, and only those listed in the manifest are committed. Orphaned files
from a lost executor are never read.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seedcast.errors import InputError, LimitError
from seedcast.functions.arrow import find_run_starts
from seedcast.llm.arrays import (
    binary_array,
    mix64,
    lengths_to_offsets,
    iter_bounded_slices,
)
from seedcast.llm.corpus import (
    map_blocks,
    deduplicate_by_id,
    get_input_size_bytes,
    sanitize_text,
)
from seedcast.llm.perfect_hash import PerfectHash
from seedcast.llm.token_ids import TextEncoder
from seedcast.llm.vocabularies import WORD_TOKENIZER, read_vocabulary
from seedcast.session import get_shuffle_partitions
from seedcast.storage import files
from seedcast.storage.workspace import output_folder, stage, write_table

SHARD_TOKENS = 1 << 27
SHARD_DOCS = 1 << 20
INPUT_BYTES_PER_TASK = 48 << 20
READ_TOGETHER = 1 << 20
MAX_ROUTED_SHARDS = 1 << 20
_MAGIC = int.from_bytes(b"TOKIDX01", "little")
_SHARD_SCHEMA = "name string, first_id bigint, last_id bigint, n_docs bigint, n_tokens bigint, id_bytes bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _write_shard(
    folder: str, encoded: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> dict:
    """Write (keys, lengths, token ids) batches until the shard is full or the input ends; return its manifest row."""
    name = uuid4().hex
    fs, path = FileSystem.from_uri(f"{folder}/shards/{name}")
    fs.create_dir(path.rpartition("/")[0])
    entries, n_docs, n_tokens = [], 0, 0
    with fs.open_output_stream(f"{path}.ids") as payload:
        for keys, lengths, token_ids in encoded:
            payload.write(token_ids)
            entries.append([keys, lengths])
            n_docs, n_tokens = n_docs + len(keys), n_tokens + len(token_ids)
            if n_tokens >= SHARD_TOKENS or n_docs >= SHARD_DOCS:
                break

    keys, lengths = np.concatenate(entries, axis=1)
    perfect_hash = PerfectHash.build(keys)
    slots = np.empty((n_docs, 3), np.uint64)
    slots[perfect_hash.slots(keys)] = np.column_stack(
        [mix64(keys).view(np.int64), lengths_to_offsets(lengths)[:-1], lengths]
    )
    header = np.array(
        [_MAGIC, len(perfect_hash.level_words), len(perfect_hash.bits)], np.uint64
    )
    index = np.concatenate(
        [
            header,
            perfect_hash.level_words,
            perfect_hash.bits,
            perfect_hash.ranks,
            slots.ravel(),
        ]
    )
    for suffix, words in (("index", index), ("keys", keys)):
        with fs.open_output_stream(f"{path}.{suffix}") as file:
            file.write(words.astype("<u8"))
    return dict(
        name=name,
        first_id=keys[0],
        last_id=keys[-1],
        n_docs=n_docs,
        n_tokens=n_tokens,
        id_bytes=token_ids.itemsize,
    )


class Shard:
    """Reads one shard, given its manifest row. Does not require Spark, so a training data loader can use it."""

    def __init__(self, folder: str, manifest_row: dict):
        self._system, self._path = FileSystem.from_uri(
            f"{folder}/shards/{manifest_row['name']}"
        )
        self._start = manifest_row["start"]
        self._id_type = np.dtype(f"<u{manifest_row['id_bytes']}")
        index = self._words("index")
        if len(index) < 3 or index[0] != _MAGIC:
            raise InputError(f"{self._path}.index is no token index")
        *hash_arrays, slots = np.split(index[3:], np.cumsum(index[[1, 2, 2]]).tolist())
        self._function = PerfectHash(*hash_arrays)
        self._slots = slots.reshape(manifest_row["n_docs"], 3)

    def _words(self, suffix: str) -> np.ndarray:
        with self._system.open_input_file(f"{self._path}.{suffix}") as file:
            return np.frombuffer(file.read(), "<u8")

    def keys(self) -> np.ndarray:
        return self._words("keys").astype(np.int64)

    def documents(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield this shard's documents for `keys`. Fingerprints are collision-free, so there are no false positives."""
        fingerprints, offsets, lengths = self._slots[self._function.slots(keys)].T
        is_match = fingerprints == mix64(keys)
        keys = keys[is_match]
        offsets = offsets[is_match].astype(np.int64)
        lengths = lengths[is_match].astype(np.int64)
        with self._system.open_input_file(f"{self._path}.ids") as payload:
            for chunk in iter_bounded_slices(lengths, READ_TOGETHER):
                token_ids = self._read(payload, offsets[chunk], lengths[chunk]).astype(
                    "<u4"
                )
                packed_ids = binary_array(
                    token_ids.view(np.uint8), 4 * lengths_to_offsets(lengths[chunk])
                ).cast(pa.binary())
                columns = [
                    keys[chunk],
                    self._start + offsets[chunk],
                    lengths[chunk],
                    packed_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def _read(
        self, payload: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read token ids, coalescing each run of contiguous documents into a single range read."""
        run_starts = find_run_starts(offsets - lengths_to_offsets(lengths)[:-1])
        id_bytes = self._id_type.itemsize
        spans = zip(
            np.add.reduceat(lengths, run_starts).tolist(), offsets[run_starts].tolist()
        )
        data = b"".join(
            payload.read_at(id_bytes * length, id_bytes * offset)
            for length, offset in spans
        )
        if len(data) != id_bytes * lengths.sum():
            raise InputError(f"{self._path}.ids is shorter than its index says")
        return np.frombuffer(data, self._id_type)


@dataclass(frozen=True)
class TokenShards:
    """A stored dataset of token shards and its manifest.

    Documents are returned with the columns `doc_id`, `start` (the total token count of all preceding documents),
    `n_tokens` and `ids` (token ids packed as little-endian unsigned 32-bit integers).
    """

    folder: str
    manifest: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenShards":
        return cls(
            files.full_uri(spark, folder), spark.read.parquet(f"{folder}/manifest")
        )

    def scan(self) -> DataFrame:
        """Return all documents, looking up each one in its shard's index."""
        folder = self.folder

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                Shard(folder, row) for batch in batches for row in batch.to_pylist()
            ):
                yield from shard.documents(shard.keys())

        n_partitions = max(
            min(self.manifest.count(), get_shuffle_partitions(self.manifest)), 1
        )
        return self.manifest.repartitionByRange(n_partitions, "first_id").mapInArrow(
            read_shards, _DOCUMENT_SCHEMA
        )

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """Return the document for each `doc_id` in `wanted`, skipping missing ones. Reads only their token ids."""
        folder = self.folder
        shards = (
            self.manifest.limit(MAX_ROUTED_SHARDS + 1).toArrow().sort_by("first_id")
        )
        if len(shards) > MAX_ROUTED_SHARDS:
            raise LimitError(f"more than {MAX_ROUTED_SHARDS:,} shards")

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_cache = {}
            for keys in (batch["doc_id"].to_numpy() for batch in batches):
                shard_indices = np.searchsorted(shards["last_id"].to_numpy(), keys)
                for start, end in pairwise(
                    [*find_run_starts(shard_indices), len(keys)]
                ):
                    if (shard_index := int(shard_indices[start])) < len(shards):
                        shard_cache = {
                            shard_index: shard_cache.get(shard_index)
                            or Shard(
                                folder, shards.slice(shard_index, 1).to_pylist()[0]
                            )
                        }
                        yield from shard_cache[shard_index].documents(keys[start:end])

        keys_df = wanted.selectExpr("bigint(doc_id) AS doc_id").dropna()
        return (
            keys_df.repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(read_documents, _DOCUMENT_SCHEMA)
        )


def _task_count(texts: DataFrame) -> int:
    """Choose a task count that uses all cores without over-partitioning, since each task warms its own word cache."""
    max_tasks = get_shuffle_partitions(texts)
    if (
        input_bytes := get_input_size_bytes(texts, max_files=min(max_tasks, 1000))
    ) is None:
        return max_tasks
    return min(
        max(
            input_bytes // INPUT_BYTES_PER_TASK + 1,
            texts.sparkSession.sparkContext.defaultParallelism,
        ),
        max_tasks,
    )


def write(
    docs: DataFrame,
    end_id: int,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> TokenShards:
    """Tokenize each text without truncation, append `end_id`, and write the token ids in ascending `doc_id` order.

    A null or empty text is encoded as just `end_id`. Rows with a null `doc_id` are dropped, and the rest are
    deduplicated by `doc_id`, keeping the maximum text. Empty input produces an empty manifest. `out_dir` must not
    already contain shards.
    """
    spark = docs.sparkSession
    tokenizer_bytes = read_vocabulary(tokenizer_path, WORD_TOKENIZER)
    out_dir = output_folder(spark, out_dir)
    if files.exists(spark, f"{out_dir}/manifest"):
        raise FileExistsError(f"{out_dir}/manifest")
    folder = files.full_uri(spark, out_dir)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_bytes)
            token_lists = encoder.encode(batch["text"])
            token_ids = (
                token_lists.flatten()
                .to_numpy()
                .astype("<u2" if max(encoder.n_ids - 1, end_id) < 1 << 16 else "<u4")
            )
            lengths = token_lists.value_lengths().to_numpy()
            yield batch["doc_id"].to_numpy(), lengths + 1, np.insert(
                token_ids, lengths.cumsum(), end_id
            )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode_batches(batches)
        for first_batch in encoded:
            yield pa.RecordBatch.from_pylist(
                [_write_shard(folder, chain([first_batch], encoded))]
            )

    texts = deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    ).select("doc_id", sanitize_text())
    sorted_df = texts.repartitionByRange(
        _task_count(texts), "doc_id"
    ).sortWithinPartitions("doc_id")
    manifest_df = stage(map_blocks(sorted_df, write_shards, _SHARD_SCHEMA))
    start_offset = F.sum("n_tokens").over(Window.orderBy("first_id")) - F.col(
        "n_tokens"
    )
    return TokenShards(
        folder,
        write_table(
            manifest_df.withColumn("start", start_offset), f"{out_dir}/manifest"
        ),
    )
