"""Shared corpus utilities: size-bounded text blocks, deduplication by id, fold assignment and sampling.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Operators read only the columns they reference,
so extra columns may have any name. Filters preserve all input columns.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.llm.arrays import iter_bounded_slices
from seedcast.operators.bounded import collect_bounded
from seedcast.operators.joins import Lookup
from seedcast.operators.ordering import top_per_group
from seedcast.session import limit_arrow_batch_size
from seedcast.storage import files

BLOCK_BYTES = 4 << 20
FOLDS = 5
MAX_LABELS = 500


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def blocks(texts: pa.Array, max_bytes: int | None = None) -> Iterator[slice]:
    """Yield slices of whole texts up to `max_bytes` (default `BLOCK_BYTES`) to bound task memory at any batch size."""
    return iter_bounded_slices(
        pc.binary_length(texts).to_numpy() + 1, max_bytes or BLOCK_BYTES
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    init_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    texts: Column,
) -> Column:
    """Apply an Arrow UDF to `texts`. Each task calls `init_fn` once and runs the returned function on every block."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = init_fn()
        for batch in batches:
            yield pa.concat_arrays([transform(batch[block]) for block in blocks(batch)])
            _release_memory()
        del transform
        _release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, return_type)(texts)


def map_blocks(
    docs: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `transform` with `mapInArrow`, first splitting each batch into blocks bounded by `text` size."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (batch[block] for block in blocks(batch["text"]))
            _release_memory()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(split_batches(batches))
        _release_memory()

    limit_arrow_batch_size(docs.sparkSession)
    return docs.mapInArrow(process_batches, schema)


def in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `FOLDS`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def get_input_size_bytes(rows: DataFrame, max_files: int) -> int | None:
    """Return the total size of the input files of `rows`, or None if there are none or more than `max_files`."""
    uris = rows.inputFiles()
    return (
        sum(files.size(rows.sparkSession, unquote(uri)) for uri in uris)
        if 0 < len(uris) <= max_files
        else None
    )


def _join_keys(docs: DataFrame, key: Column, keys: Lookup, how: str) -> DataFrame:
    keys_df = F.broadcast(keys.table) if keys.fits_broadcast else keys.table
    return docs.join(keys_df, key == keys_df[0], how)


def _join_ids(docs: DataFrame, ids: Lookup, how: str) -> DataFrame:
    return _join_keys(docs, docs["doc_id"], ids, how)


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_ids` on `doc_id`. Texts are shuffled only if the ids cannot be broadcast."""
    return _join_ids(docs, Lookup.of(excluded_ids.select("doc_id")), "left_anti")


def row_digest() -> Column:
    """Return the SHA-256 of a row's id and text, which distinguishes rows even when ids are null or duplicated."""
    return F.unhex(
        F.sha2(F.concat(sanitize_text("doc_id"), F.lit(":"), sanitize_text()), 256)
    )


def exclude_digests(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Like `exclude_ids`, but anti-join with a single-column table of `row_digest` values."""
    return _join_keys(
        docs, row_digest(), Lookup.of(digests.toDF("digest").distinct()), "left_anti"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` so that operators can use it as a unique key.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is kept. If there are
    no duplicates, the check scans only the id column.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = Lookup.of(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids.n_bytes:
        return docs
    canonical_row = F.max_by(
        F.struct("*"), F.struct("text", F.to_json(F.struct("*")))
    ).alias("chosen")
    deduplicated = (
        _join_ids(docs, duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(canonical_row)
        .select("chosen.*")
    )
    return _join_ids(docs, duplicate_ids, "left_anti").union(deduplicated)


def sample_per_label(
    docs: DataFrame, label_col: str, size: int
) -> tuple[DataFrame, dict]:
    """Return a stratified sample of at most `size` documents per label, and the total count for each label.

    Sampling is based on a hash of `doc_id`. The sample has the columns `doc_id`, `text` and `label`. Rows with a null
    id or label are excluded.
    """
    df = docs.select("doc_id", sanitize_text(), F.col(label_col).alias("label")).dropna(
        subset=["doc_id", "label"]
    )
    counts = dict(
        collect_bounded(
            df.groupBy("label").count(), MAX_LABELS, f"values of {label_col}"
        )
    )
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)

    def filter_by_cutoff(cutoffs: dict) -> DataFrame:
        return df.filter(
            id_hash
            <= F.create_map(*(F.lit(x) for pair in cutoffs.items() for x in pair))[
                F.col("label")
            ]
        )

    if max(counts.values(), default=0) > size:
        # Pre-filter so the window that finds each label's exact cutoff ranks only a few times `size` rows.
        candidates = filter_by_cutoff(
            {label: (2 * size + 50) / count for label, count in counts.items()}
        )
        top = top_per_group(
            candidates.select("label", id_hash.alias("draw")),
            ["label"],
            [F.col("draw")],
            size,
            "rank",
        )
        df = filter_by_cutoff(dict(top.groupBy("label").max("draw").collect()))
    return df, counts


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` rows with the highest `count`. A histogram finds the cutoff to avoid a global sort."""
    bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        value
        for (value, _), total in zip(histogram, accumulate(n for _, n in histogram))
        if total <= limit
    ]
    return counts.filter(
        bucket >= top_buckets[-1] if top_buckets else F.lit(False)
    ).toArrow()
