"""Versioned Parquet tables with atomic commits.

Each commit writes its rows to a new folder, then publishes a small manifest listing the table's folders.
Readers use the latest manifest, so orphaned files from an interrupted commit are never read. Concurrent writers are
not supported.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from functools import partial
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seedcast.operators.bounded import local_frame
from seedcast.operators.joins import prefilter_with_bloom
from seedcast.storage import files
from seedcast.storage.workspace import stage, together

CHANGES_PER_COMPACTION = 16
BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 1 << 16


class AppendTable:
    """An append-only table.

    An append can record its *sources*, such as its input files. These are committed atomically with the rows,
    so they identify exactly which inputs have been ingested.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)

    @property
    def version(self) -> int:
        """The number of commits. Manifests are numbered consecutively, so binary search finds the latest."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = next(
            1 << exponent for exponent in count() if is_missing(1 << exponent)
        )
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self) -> DataFrame:
        return self.read_versioned().drop("version")

    def read_versioned(self, dataset: str = "rows") -> DataFrame:
        """Read all committed `rows` or `sources`, each with the `version` that added it."""
        return self._read(self._manifest(), dataset)

    def unseen(self, rows: DataFrame, source_col: str) -> DataFrame:
        """Drop rows whose `source_col` is already committed. `rows` should be materialized; the anti-join is staged."""
        if "sources" not in self._manifest():
            return rows
        return stage(rows.join(self.read_versioned("sources"), source_col, "left_anti"))

    def append(self, rows: DataFrame, sources: DataFrame | None = None) -> None:
        self._commit(self._manifest(), rows, sources)

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if Spark replays an already committed `batch_id`."""
        manifest = self._manifest()
        if batch_id > manifest.get("batch_id", -1):
            self._commit({**manifest, "batch_id": batch_id}, rows, None)

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _manifest(self) -> dict:
        version = self.version
        return (
            json.loads(files.read_bytes(self.spark, self._manifest_path(version)))
            if version
            else {"version": 0}
        )

    def _read(self, manifest: dict, dataset: str = "rows") -> DataFrame:
        if dataset not in manifest:
            raise FileNotFoundError(f"{self.path} has no committed {dataset}")
        schema = StructType.fromJson(manifest[dataset]["schema"])
        folder = f"{self.path}/{dataset}"
        if not manifest[dataset]["parts"]:
            return local_frame(self.spark, [], schema.toNullable().toDDL())
        reader = self.spark.read.schema(schema).option("basePath", folder)
        return reader.parquet(
            *[f"{folder}/{part}" for part in manifest[dataset]["parts"]]
        ).selectExpr(*schema.names)

    def _write(self, manifest: dict, dataset: str, df: DataFrame) -> dict:
        """Write `df` to a new folder and return the manifest entry for `dataset` with that folder added."""
        part = f"part=p{uuid4().hex}"
        partition_by = self.partition_by if dataset == "rows" else []
        df.write.parquet(
            f"{self.path}/{dataset}/{part}", partitionBy=partition_by or None
        )
        return {
            "schema": df.schema.jsonValue(),
            "parts": [*manifest.get(dataset, {}).get("parts", []), part],
        }

    def _commit(
        self, manifest: dict, rows: DataFrame | None, sources: DataFrame | None
    ) -> None:
        version = manifest["version"] + 1
        writes = {
            dataset: partial(
                self._write, manifest, dataset, df.withColumn("version", F.lit(version))
            )
            for dataset, df in (("rows", rows), ("sources", sources))
            if df is not None
        }
        manifest = {
            **manifest,
            **dict(zip(writes, together(self.spark, *writes.values()))),
            "version": version,
        }
        files.publish(
            self.spark, self._manifest_path(version), json.dumps(manifest).encode()
        )


def _parse_bucket_id(part: str) -> int:
    return int(part.rpartition("=")[2])


def _with_buckets(manifest: dict, buckets: Collection[int]) -> dict:
    parts = {
        part: size
        for part, size in manifest["rows"]["parts"].items()
        if _parse_bucket_id(part) in buckets
    }
    return {**manifest, "rows": {**manifest["rows"], "parts": parts}}


class KeyedTable(AppendTable):
    """A merge-on-read table with one row, or a small bounded number of rows, per key.

    Rows are hash-bucketed on `bucket_by`, which defaults to `keys`. A commit writes only the changed keys, and readers
    select the latest version of each. Buckets that accumulate many commits are compacted individually. The whole table
    is rewritten only to increase the bucket count, once it has doubled in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by)
        self.keys = list(keys)
        self.bucket_by = list(bucket_by or keys)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of the table.

        If given, `keys_df` must contain the `bucket_by` columns and is used for bucket pruning. The scan is also
        prefiltered to those keys, possibly with a few false positives, so the rest of a bucket is never shuffled.
        """
        manifest = self._manifest()
        if keys_df is not None and manifest.get("n_buckets", 1) > 1:
            buckets = keys_df.select(self._bucket(manifest)).distinct().collect()
            manifest = _with_buckets(manifest, {row.bucket for row in buckets})
        return self._current(manifest, keys_df)

    def replace(self, rows: DataFrame, sources: DataFrame | None = None) -> None:
        """Upsert `rows`, replacing any existing rows with the same keys."""
        self.append(rows, sources)
        self._compact(self._manifest())

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        sources: DataFrame | None = None,
    ) -> None:
        """Upsert `rows`, using `merge_fn` to reduce the existing and incoming rows for each key."""
        if self.version:
            rows = self.read(rows.select(*self.keys)).unionByName(rows)
        self.replace(merge_fn(rows), sources)

    def _bucket(self, manifest: dict) -> Column:
        """Return the bucket ID column. Keys are hashed as strings so equal int and bigint values share a bucket."""
        string_keys = [F.col(name).cast("string") for name in self.bucket_by]
        return F.pmod(F.xxhash64(*string_keys), F.lit(manifest["n_buckets"])).alias(
            "bucket"
        )

    def _current(self, manifest: dict, keys_df: DataFrame | None = None) -> DataFrame:
        rows = self._read(manifest)
        if keys_df is not None:
            rows = prefilter_with_bloom(rows, keys_df, keys_df.columns)
        if len(set(map(_parse_bucket_id, manifest["rows"]["parts"]))) < len(
            manifest["rows"]["parts"]
        ):
            latest_version = F.max("version").over(Window.partitionBy(*self.keys))
            rows = rows.withColumn("newest", latest_version).filter("version = newest")
        return rows.drop("version", "newest")

    def _write(self, manifest: dict, dataset: str, df: DataFrame) -> dict:
        """Write `df` and return its manifest entry. Rows get one folder per commit and bucket, listed with its size."""
        if dataset != "rows":
            return super()._write(manifest, dataset, df)
        part = f"part=p{uuid4().hex}"
        folder = f"{self.path}/rows/{part}"
        parts = dict(manifest.get("rows", {}).get("parts", {}))
        if manifest.get("n_buckets", 1) == 1:
            df.write.parquet(
                f"{folder}/bucket=0", partitionBy=self.partition_by or None
            )
        else:
            bucketed_df = df.select("*", self._bucket(manifest)).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.parquet(
                folder, partitionBy=["bucket", *self.partition_by]
            )
        for name in files.names(self.spark, folder):
            if name.startswith("bucket="):
                parts[f"{part}/{name}"] = files.size(self.spark, f"{folder}/{name}")
        return {"schema": df.schema.jsonValue(), "parts": parts}

    def _compact(self, manifest: dict) -> None:
        parts_per_bucket = Counter(map(_parse_bucket_id, manifest["rows"]["parts"]))
        target_n_buckets = min(
            sum(manifest["rows"]["parts"].values()) // BUCKET_BYTES, MAX_BUCKETS
        )
        buckets_to_compact = {
            bucket
            for bucket, n in parts_per_bucket.items()
            if n > CHANGES_PER_COMPACTION
        }
        if target_n_buckets >= 2 * manifest.get("n_buckets", 1):
            buckets_to_compact = set(parts_per_bucket)
            manifest = {**manifest, "n_buckets": target_n_buckets}
        rows = (
            self._current(_with_buckets(manifest, buckets_to_compact))
            if buckets_to_compact
            else None
        )
        base_manifest = _with_buckets(
            manifest, parts_per_bucket.keys() - buckets_to_compact
        )
        sources = None
        if len(manifest.get("sources", {}).get("parts", ())) > CHANGES_PER_COMPACTION:
            sources = self._read(manifest, "sources")
            del base_manifest["sources"]
        if rows is not None or sources is not None:
            self._commit(base_manifest, rows, sources)
