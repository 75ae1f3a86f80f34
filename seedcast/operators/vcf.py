"""Parse headers, samples, variants and rejected lines from VCF files stored as one row per line.

A file's *header* is its first non-empty line that does not start with `##`. It is valid if it starts with
`#CHROM` and names at least one sample. *Variants* are the subsequent lines with exactly the header's field count.

A single aggregation over all lines builds an index with one row per *block* of consecutive line numbers. Lines are
joined to the index on file and block, which spreads large files over many tasks and avoids skew.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedcast.functions.calls import (
    FIXED_FIELDS,
    field_count,
    fixed_field,
    marker_id,
    sample_fields,
)
from seedcast.operators.bounded import require_empty
from seedcast.operators.joins import Lookup, prefilter_with_bloom
from seedcast.session import limit_arrow_batch_size
from seedcast.storage.workspace import stage, stage_with_metrics

BLOCK_LINES = 8192
INDEX_ROW_BYTES = 72
FEW_CALLS_PER_TASK = 16 << 20
MOST_CALLS_PER_TASK = 1 << 30

# Among non-empty lines that share this grouping key, either all are variants or none are, regardless of the header.
# A line starting with # is classified by its position, so its `own_line` is its line number; all other lines use the
# maximum bigint as a sentinel.
LINE_GROUP = ("file_id", "block", "n_fields", "own_line")
LINE_GROUP_SCHEMA = "file_id bigint, block bigint, n_fields int, own_line bigint"
TALLY_KEYS = (*LINE_GROUP, "kind")

_MAY_BE_REJECTED = "line_no >= first_rejected AND line_no <= last_rejected"


def _assign_line_blocks(lines: DataFrame) -> DataFrame:
    block = f"line_no div {BLOCK_LINES} AS block"
    return lines.selectExpr(
        "*", block, f"IF(startswith(line, '#'), line_no, {2**63 - 1}) AS own_line"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the `TALLY_KEYS` columns, which do not depend on the header. Supports streaming."""
    kind = """CASE WHEN line = '' THEN 'empty' WHEN startswith(line, '##') THEN 'meta'
                   WHEN startswith(line, '#CHROM\t') THEN 'chrom' ELSE 'data' END"""
    return _assign_line_blocks(lines).withColumns(
        {"kind": F.expr(kind), "n_fields": field_count("line")}
    )


def line_count_aggregates() -> list[Column]:
    return [F.expr("count(*) AS n_lines"), F.expr("min(line_no) AS first_line")]


def validate_line_counts(line_counts: DataFrame) -> DataFrame:
    """Find each file's header in `line_counts`, and flag the groups of variant lines and rejected lines."""
    n_fixed = len(FIXED_FIELDS)
    candidate = f"struct(first_line, kind = 'chrom' AND n_fields > {n_fixed} AS valid, n_fields)"
    header = f"min(IF(kind IN ('chrom', 'data'), {candidate}, NULL)) OVER (PARTITION BY file_id) AS head"
    matches_header = "head.valid AND n_fields = head.n_fields"
    return (
        line_counts.selectExpr("*", header)
        .selectExpr(
            "*",
            "head.first_line AS header_no",
            f"IF(head.valid, head.n_fields - {n_fixed}, 0) AS n_samples",
            f"({matches_header} AND first_line > head.first_line) IS TRUE AS is_variant",
            f"(NOT ({matches_header}) AND first_line >= head.first_line AND kind != 'empty') IS TRUE AS is_rejected",
        )
        .drop("head")
    )


def count_lines_by_block(
    lines: DataFrame, block: Sequence[str] = ("file_id", "block")
) -> DataFrame:
    """Count lines by line group and kind within each `block` of consecutive lines, keeping candidate header text."""
    header_text = F.expr("IF(kind = 'chrom', line, NULL) AS text")
    return (
        classify_lines(lines)
        .groupBy(*block, "n_fields", "own_line", "kind", header_text)
        .agg(
            *line_count_aggregates(),
            F.expr("max(line_no) AS last_line"),
            F.expr("max(received_at) AS received_at"),
        )
        .drop("own_line")
    )


def _index_blocks(line_counts: DataFrame) -> DataFrame:
    blocks = (
        validate_line_counts(line_counts)
        .groupBy("file_id", "block", "header_no", "n_samples")
        .agg(
            F.expr(
                "max(IF(first_line = header_no AND n_samples > 0, text, NULL)) AS header"
            ),
            F.expr("max(received_at) AS received_at"),
            F.expr("sum(n_lines) AS block_lines"),
            F.expr("sum(IF(is_variant, n_lines, 0)) AS block_variants"),
            F.expr("sum(IF(is_rejected, n_lines, 0)) AS block_rejected"),
            F.expr("min(IF(is_rejected, first_line, NULL)) AS first_rejected"),
            F.expr("max(IF(is_rejected, last_line, NULL)) AS last_rejected"),
            F.expr("collect_set(IF(is_rejected, n_fields, NULL)) AS rejected_widths"),
        )
    )
    window_spec = "PARTITION BY file_id ORDER BY block"
    file_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return blocks.selectExpr(
        "* EXCEPT (received_at, block_lines)",
        f"row_number() OVER ({window_spec}) = 1 AS is_first",
        f"sum(block_variants) OVER ({window_spec}) - block_variants AS variants_before",
        f"max(received_at) {file_window} AS file_time",
        f"sum(block_lines) {file_window} AS n_lines",
        f"sum(block_variants) {file_window} AS n_variants",
        f"sum(block_rejected) {file_window} AS n_rejected",
    )


def _parse_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    parsers = {"snp_id": marker_id, "calls": sample_fields}
    parsed = {
        name: fixed_field("line", name) for name in columns if name in FIXED_FIELDS
    }
    return lines.withColumns(
        parsed | {name: parsers[name]("line") for name in columns if name in parsers}
    )


@dataclass(frozen=True)
class VcfFiles:
    """A collection of indexed VCF files. If `unphased` is set, 1/0 and 1|0 are encoded as 0/1."""

    lines: DataFrame
    blocks: Lookup
    n_calls: int
    n_rejected: int
    unphased: bool = False

    @classmethod
    def index(
        cls,
        lines: DataFrame,
        *,
        strict: bool = False,
        unphased: bool = False,
        tallied: bool = False,
    ) -> "VcfFiles":
        """Index `lines` (file_id, line_no, line, received_at). Strict mode fails if any line is rejected.

        Set `tallied` if `lines` is already aggregated by `count_lines_by_block`. Only `files` and `samples` are then
        supported; anything else, including strict mode, fails because it needs the raw line text.
        """
        line_counts = lines if tallied else count_lines_by_block(lines)
        blocks, totals = stage_with_metrics(
            _index_blocks(line_counts),
            n_blocks="1",
            n_calls="block_variants * n_samples",
            n_rejected="block_rejected",
        )
        lookup = Lookup(blocks, totals["n_blocks"] * INDEX_ROW_BYTES)
        files = cls(lines, lookup, totals["n_calls"], totals["n_rejected"], unphased)
        if strict:
            require_empty(files.rejected_lines(), "some VCF lines are rejected")
        return files

    @property
    def n_tasks(self) -> int:
        """Task count for processing the calls: up to four per core for load balancing, more only to limit task size."""
        n_cores = self.lines.sparkSession.sparkContext.defaultParallelism
        target_tasks = min(
            max(self.n_calls // FEW_CALLS_PER_TASK, n_cores), 4 * n_cores
        )
        return max(target_tasks, self.n_calls // MOST_CALLS_PER_TASK)

    def only(self, file_ids: Lookup) -> "VcfFiles":
        """Filter to the files in `file_ids`. Nearly all lines from other files are dropped before parsing."""
        files = self._with_blocks(
            file_ids.select("file_id").join_to(
                self.blocks.table, ["file_id"], "left_semi"
            )
        )
        if self.blocks.fits_broadcast:
            return files
        return replace(
            files, lines=prefilter_with_bloom(self.lines, file_ids.table, ["file_id"])
        )

    def between(self, first_id: int, last_id: int) -> "VcfFiles":
        """Filter to an inclusive range of file IDs. Predicate pushdown skips the row groups of other files."""
        in_range = F.col("file_id").between(first_id, last_id)
        return replace(
            self._with_blocks(self.blocks.table.filter(in_range)),
            lines=self.lines.filter(in_range),
        )

    def files(self) -> Lookup:
        """Return one row per file, with its `status`: no_header, bad_header, no_variants or ok."""
        status = """CASE WHEN header_no IS NULL THEN 'no_header' WHEN n_samples = 0 THEN 'bad_header'
                         WHEN n_variants = 0 THEN 'no_variants' ELSE 'ok' END AS status"""
        columns = (
            "file_id",
            status,
            "n_lines",
            "header_no",
            "n_samples",
            "n_variants",
            "n_rejected",
            "file_time",
        )
        return Lookup(
            self.blocks.table.filter("is_first").selectExpr(*columns),
            self.blocks.n_bytes,
        )

    def samples(self) -> DataFrame:
        """Return one row per sample in each valid header. The k-th duplicate of a name gets the `sample_id` name.k."""
        headers = self.blocks.table.filter("header IS NOT NULL")
        names = F.split(
            F.substr(sample_fields("header").cast("string"), F.lit(2)), "\t"
        )
        samples = headers.select(
            "file_id",
            F.posexplode(names).alias("sample_ord", "sample_name"),
            "n_variants",
            "file_time",
        )
        duplicate_idx = "row_number() OVER (PARTITION BY file_id, sample_name ORDER BY sample_ord) - 1 AS n_before"
        sample_id = "IF(n_before = 0, sample_name, concat(sample_name, '.', n_before)) AS sample_id"
        return samples.selectExpr("*", duplicate_idx).selectExpr(
            "* EXCEPT (n_before)", sample_id
        )

    def summarise_variants(
        self,
        summarise: Callable[[DataFrame], DataFrame],
        columns: Sequence[str],
        first: int | None = None,
    ) -> DataFrame:
        """Apply `summarise` to the variants without shuffling their raw text.

        Lines are summarised map-side, and only the summaries are validated against the index, so `summarise` must not
        merge line groups or drop their key columns. It receives `LINE_GROUP`, `line_no` and the parsed `columns`: any
        of `FIXED_FIELDS`, `snp_id` and `calls`. If `first` is set, blocks beyond that many variants are skipped.
        """
        limit_arrow_batch_size(self.lines.sparkSession)
        block_filter = "block_variants > 0" + (
            f" AND variants_before < {first}" if first else ""
        )
        blocks = self._blocks(block_filter)
        lines = _assign_line_blocks(self.lines).filter("line != ''")
        n_expected = F.col("n_samples") + len(FIXED_FIELDS)
        if self.blocks.fits_broadcast:
            # An early broadcast join prunes unneeded blocks and avoids counting fields where no line is rejected.
            n_fields = F.when(F.expr(_MAY_BE_REJECTED), field_count("line")).otherwise(
                n_expected
            )
            lines = lines.join(blocks, ["file_id", "block"]).select(
                *lines.columns, n_fields.alias("n_fields")
            )
        else:
            if first:
                lines = prefilter_with_bloom(
                    lines, self.blocks.table.filter(block_filter), ["file_id", "block"]
                )
            lines = lines.withColumn("n_fields", field_count("line"))
        summaries = summarise(_parse_columns(lines, columns)).join(
            blocks, ["file_id", "block"]
        )
        return summaries.filter("own_line > header_no").filter(
            F.col("n_fields") == n_expected
        )

    def variants(self, *columns: str) -> DataFrame:
        """Return one row per variant with `file_id` and `columns`, which may include `variant_ord` or `n_variants`."""
        variants = self.summarise_variants(lambda lines: lines, columns)
        return variants.withColumn("variant_ord", variant_ord()).select(
            "file_id", *columns
        )

    def rejected_lines(self) -> DataFrame:
        """Return non-empty lines with the wrong field count after a valid header, or from an invalid header onwards."""
        lines = _assign_line_blocks(self.lines).withColumn(
            "n_fields", field_count("line")
        )
        if not self.blocks.fits_broadcast:
            rejected_keys = self.blocks.table.selectExpr(
                "file_id", "block", "explode(rejected_widths) AS n_fields"
            )
            lines = prefilter_with_bloom(lines, rejected_keys, rejected_keys.columns)
        lines = lines.join(
            self._blocks("block_rejected > 0" if self.n_rejected else "false"),
            ["file_id", "block"],
        )
        reason = """CASE WHEN n_expected IS NULL THEN 'bad_header' WHEN n_fields < n_expected THEN 'too_few_fields'
                         ELSE 'too_many_fields' END AS reason"""
        return (
            lines.filter(f"{_MAY_BE_REJECTED} AND line != ''")
            .selectExpr(
                "*",
                f"IF(n_samples > 0, n_samples + {len(FIXED_FIELDS)}, NULL) AS n_expected",
            )
            .filter("n_fields IS DISTINCT FROM n_expected")
            .selectExpr("file_id", "line_no", reason, "n_fields", "n_expected", "line")
        )

    def _with_blocks(self, blocks: DataFrame) -> "VcfFiles":
        return replace(self, blocks=Lookup(blocks, self.blocks.n_bytes))

    def _blocks(self, condition: str) -> DataFrame:
        index_columns = (
            "header_no",
            "n_samples",
            "n_variants",
            "variants_before",
            "first_rejected",
            "last_rejected",
        )
        blocks = self.blocks.table.filter(condition).selectExpr(
            "file_id", "block", *index_columns
        )
        return blocks.hint(
            "broadcast" if self.blocks.fits_broadcast else "shuffle_hash"
        )


def variant_ord(*extra_keys: str) -> Column:
    """Compute a variant's index in its file using a per-block window. `extra_keys` distinguish rows of one variant."""
    block_window = Window.partitionBy(
        "file_id", "block", "n_fields", *extra_keys
    ).orderBy("line_no")
    return F.col("variants_before") + F.row_number().over(block_window) - 1


def file_layouts(vcf: VcfFiles) -> DataFrame:
    """Compute `n_markers` and `layout`, a 128-bit digest of the ordered marker IDs, for each file with variants.

    The digest is an XOR of per-variant hashes, so no single task has to read a whole file.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "variant_ord", "snp_id")) for salt in (1, 2)
    ]
    layout = F.format_string("%016x%016x", *hashes).alias("layout")
    return (
        vcf.variants("variant_ord", "snp_id")
        .groupBy("file_id")
        .agg(F.count("*").alias("n_markers"), layout)
    )


def variant_list(vcf: VcfFiles) -> DataFrame:
    """Return all variants with their fixed fields. `is_repeat` flags markers that appeared earlier in the file."""
    variants = stage(vcf.variants("variant_ord", "line_no", "snp_id", *FIXED_FIELDS))
    by_marker = variants.filter("snp_id IS NOT NULL").groupBy("file_id", "snp_id")
    duplicates = (
        by_marker.agg(F.expr("min(line_no) AS first_line"), F.expr("count(*) AS n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = Lookup.of(duplicates).join_to(variants, ["file_id", "snp_id"], "left")
    return joined.selectExpr(
        *variants.columns, "(line_no > first_line) IS TRUE AS is_repeat"
    )
