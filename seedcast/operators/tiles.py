"""Distributed transpose from one row per variant to one row per sample.

Each file is split into *tiles*. A tile covers a *stripe* of adjacent samples and the variants of one line block, the
panel or the model input. Before the shuffle, tasks encode their lines as one byte per call and pack them into one
*fragment* per tile. After the shuffle, they merge each tile's fragments and transpose it. A task holds only one tile
in memory at a time, regardless of the file's dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedcast.functions.arrow import (
    get_byte_buffers,
    strings_from_buffers,
    find_run_starts,
    to_list_array,
    matrix_to_strings,
)
from seedcast.functions.calls import (
    NO_CALL,
    split_into_stripes,
    field_counts_from_offsets,
    encode_calls,
)
from seedcast.operators.panel import Panel
from seedcast.operators.vcf import LINE_GROUP, LINE_GROUP_SCHEMA, VcfFiles

STRIPE_SAMPLES = 256
PANEL_TILE_CALLS = 32 << 20
TILE = ("file_id", "block", "stripe")


def _stripe_width(panel: Panel | None) -> int:
    """Return the number of samples per stripe. Larger panels get narrower stripes to bound the tile size."""
    return min(STRIPE_SAMPLES, PANEL_TILE_CALLS // (len(panel or ()) + 1) + 1)


def stripe_index(sample_ord: str = "sample_ord", panel: Panel | None = None) -> Column:
    return F.expr(f"int(({sample_ord}) div {_stripe_width(panel)})")


def _first_row_per_position(line_nos: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return the index of the row with the lowest line number for each distinct key, sorted by key."""
    order = np.lexsort([line_nos, *reversed(keys)])
    return order[find_run_starts(*(key[order] for key in keys))]


def _build_tile_fragments(
    vcf: VcfFiles, panel: Panel | None = None, first: int | None = None
) -> DataFrame:
    """Pack variants by line group and stripe. Positions are `panel` indices, or line numbers without a panel."""
    width = _stripe_width(panel)
    unphased = vcf.unphased

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, offsets = encode_calls(batch["calls"], unphased)
            batch, stripes = batch.append_column(
                "n_fields", field_counts_from_offsets(offsets)
            ), split_into_stripes(marks, offsets, width)
            row_idx = stripes.value_parent_indices().to_numpy()
            position = batch["position"].to_numpy()[row_idx]
            line_no = batch["line_no"].to_numpy()[row_idx]
            keys = {name: batch[name].to_numpy()[row_idx] for name in LINE_GROUP}
            keys["stripe"] = np.int32(
                np.arange(len(row_idx)) - stripes.offsets.to_numpy()[row_idx]
            )
            unique_idx = _first_row_per_position(line_no, *keys.values(), position)
            bounds = np.append(
                find_run_starts(*(key[unique_idx] for key in keys.values())),
                len(unique_idx),
            )
            packed, packed_offsets = get_byte_buffers(
                stripes.flatten().take(unique_idx)
            )
            yield pa.record_batch(
                {
                    **{
                        name: key[unique_idx[bounds[:-1]]] for name, key in keys.items()
                    },
                    "positions": to_list_array(position[unique_idx], np.diff(bounds)),
                    "line_nos": to_list_array(line_no[unique_idx], np.diff(bounds)),
                    "marks": strings_from_buffers(packed, packed_offsets[bounds]),
                }
            )

    def pack_lines(lines: DataFrame) -> DataFrame:
        positioned = (
            lines.selectExpr("*", "line_no AS position")
            if panel is None
            else panel.place(lines)
        )
        schema = f"{LINE_GROUP_SCHEMA}, stripe int, positions array<bigint>, line_nos array<bigint>, marks string"
        projected = positioned.selectExpr(
            *LINE_GROUP, "bigint(position)", "line_no", "calls"
        ).drop("n_fields")
        return projected.mapInArrow(pack_batches, schema)

    return vcf.summarise_variants(pack_lines, ["snp_id", "calls"], first).select(
        *TILE, "positions", "line_nos", "marks"
    )


@dataclass
class _Tile:
    """Accumulator for a tile's fragments. `marks` has one row for the first variant at each of the sorted `positions`."""

    key: tuple[int, int, int]
    positions: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    line_nos: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    marks: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint8))
    samples: list[pa.StructArray] = field(default_factory=list)

    def add(self, rows: pa.RecordBatch) -> None:
        positions = np.append(self.positions, rows["positions"].flatten().to_numpy())
        line_nos = np.append(self.line_nos, rows["line_nos"].flatten().to_numpy())
        if len(positions):
            marks = np.append(self.marks, get_byte_buffers(rows["marks"])[0]).reshape(
                len(positions), -1
            )
            unique_idx = _first_row_per_position(line_nos, positions)
            self.positions, self.line_nos, self.marks = (
                positions[unique_idx],
                line_nos[unique_idx],
                marks[unique_idx],
            )
        if "sample" in rows.schema.names:
            self.samples.append(rows["sample"].drop_null())


def _repartition_by_tile(vcf: VcfFiles, rows: DataFrame) -> DataFrame:
    return rows.repartition(vcf.n_tasks, *TILE).sortWithinPartitions(*TILE)


def _assemble_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tile]:
    """Yield tiles one at a time from a partition produced by `_repartition_by_tile`."""

    def slice_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[name].to_numpy() for name in TILE]
            for start, end in pairwise([*find_run_starts(*keys), len(batch)]):
                yield tuple(key[start] for key in keys), batch[start:end]

    for key, slices in groupby(slice_by_key(), key=lambda item: item[0]):
        tile = _Tile(key)
        for _, rows in slices:
            tile.add(rows)
        yield tile


def transpose(vcf: VcfFiles, samples: DataFrame, markers: Panel | int) -> DataFrame:
    """Add `marks` (the encoded calls) and `n_found` (the number of variants found) to each row of `samples`.

    `markers` is either a panel or the number of variants to read from the start of each file. Each panel marker uses
    its first matching variant, or a missing call if there is no match.
    """
    panel, first = (markers, None) if isinstance(markers, Panel) else (None, markers)
    width = _stripe_width(panel)
    n_positions = len(panel or ())

    def extract_sample_calls(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in _assemble_tiles(batches):
            sample_batch = pa.RecordBatch.from_struct_array(
                pa.concat_arrays(tile.samples)
            )
            n_found = len(tile.positions)
            marks = np.full(
                (n_positions or n_found, len(sample_batch)), ord(NO_CALL), np.uint8
            )
            if n_found:
                row_idx = tile.positions if n_positions else slice(None)
                marks[row_idx] = tile.marks.take(
                    sample_batch["sample_ord"].to_numpy() % width, axis=1
                )
            counts = pa.array(np.full(len(sample_batch), n_found, np.int32))
            yield sample_batch.append_column(
                "marks", matrix_to_strings(marks[:first].T)
            ).append_column("n_found", counts)

    fragments = _build_tile_fragments(vcf, panel, first)
    sample_rows = samples.select(
        "file_id",
        stripe_index(panel=panel).alias("stripe"),
        F.struct("*").alias("sample"),
    )
    rows = _repartition_by_tile(
        vcf,
        fragments.unionByName(sample_rows, allowMissingColumns=True).withColumn(
            "block", F.lit(0)
        ),
    )
    return rows.mapInArrow(
        extract_sample_calls,
        f"{samples.schema.toNullable().toDDL()}, marks string, n_found int",
    )


def transpose_blocks(vcf: VcfFiles) -> DataFrame:
    """Return one row per sample and line block, with the sample's encoded calls for that block in `marks`."""
    width = STRIPE_SAMPLES

    def transpose_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _assemble_tiles(batches):
            (file_id, block, stripe), n_samples = tile.key, tile.marks.shape[1]
            yield pa.record_batch(
                {
                    "file_id": np.full(n_samples, file_id),
                    "sample_ord": np.arange(n_samples, dtype=np.int32) + stripe * width,
                    "block": np.full(n_samples, block),
                    "marks": matrix_to_strings(tile.marks.T),
                }
            )

    schema = "file_id bigint, sample_ord int, block bigint, marks string"
    return _repartition_by_tile(vcf, _build_tile_fragments(vcf)).mapInArrow(
        transpose_tiles, schema
    )
