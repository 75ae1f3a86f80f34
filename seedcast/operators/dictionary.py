"""Trait dictionaries for encoding trait values as labels and decoding model outputs back to trait values."""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seedcast.errors import LimitError
from seedcast.functions.numbers import scale
from seedcast.operators import traits
from seedcast.operators.bounded import collect_bounded, local_frame
from seedcast.operators.joins import Lookup
from seedcast.operators.traits import MAX_TRAITS, QUALITY, QUANTITY, TraitRoles
from seedcast.sources.text_files import write_lines
from seedcast.storage import files
from seedcast.storage.workspace import stage

MAX_ENTRIES = 200_000
LEVELS_FILE = "levels.yaml"
RANGES_FILE = "ranges.yaml"


class _QuotingDumper(yaml.SafeDumper):
    """A dumper that writes double-quoted strings, the only YAML style that preserves every character."""


_QuotingDumper.add_representer(
    str,
    lambda dumper, text: dumper.represent_scalar("tag:yaml.org,2002:str", text, '"'),
)


def _to_yaml(content: object) -> str:
    return yaml.dump(
        content, Dumper=_QuotingDumper, allow_unicode=True, width=float("inf")
    )


@dataclass(frozen=True)
class TraitDictionary:
    """Level names by output index for categorical traits, and (min, max) bounds for scaling numeric traits to 0..1."""

    levels: dict[str, list[str | None]]
    ranges: dict[str, tuple[float | None, float | None]]

    def __post_init__(self) -> None:
        if len(self.ranges) + sum(map(len, self.levels.values())) > MAX_ENTRIES:
            raise LimitError(f"more than {MAX_ENTRIES:,} dictionary entries")

    def __contains__(self, trait: str) -> bool:
        return trait in self.levels or trait in self.ranges

    @classmethod
    def from_tallies(cls, rows: Iterable[Row]) -> "TraitDictionary":
        """Build a dictionary from the output of `traits.aggregate_trait_values`.

        Levels are ordered by first appearance, and ranges cover all observations.
        """
        levels, ranges = {}, {}
        for row in sorted(rows, key=lambda row: (row.trait, row.first_record_id)):
            if row.trait_role == QUALITY:
                levels.setdefault(row.trait, []).append(row.level_name)
            else:
                ranges[row.trait] = (row.min_value, row.max_value)
        return cls(levels, ranges)

    @classmethod
    def from_table(cls, df: DataFrame) -> "TraitDictionary":
        """Load a dictionary from (trait, level_names, min_value, max_value) rows. Traits without levels are numeric."""
        rows = collect_bounded(df, MAX_TRAITS, "traits")
        levels = {row.trait: row.level_names for row in rows if row.level_names}
        return cls(
            levels,
            {
                row.trait: (row.min_value, row.max_value)
                for row in rows
                if not row.level_names
            },
        )

    @classmethod
    def from_yaml(
        cls, spark: SparkSession, levels_path: str, ranges_path: str
    ) -> "TraitDictionary":
        """Load a dictionary from YAML files of the form `trait: {index: level}` and `trait: {min: x, max: y}`."""
        # BaseLoader preserves levels such as `no` and `007` as strings.
        raw_levels = (
            yaml.load(files.read_bytes(spark, levels_path), yaml.BaseLoader) or {}
        )
        raw_ranges = yaml.safe_load(files.read_bytes(spark, ranges_path)) or {}
        levels = {
            trait: [names.get(str(index)) for index in range(max(map(int, names)) + 1)]
            for trait, names in raw_levels.items()
            if names
        }
        ranges = {
            str(trait): tuple(
                None if bounds.get(key) is None else float(bounds[key])
                for key in ("min", "max")
            )
            for trait, bounds in raw_ranges.items()
        }
        return cls(levels, ranges)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "TraitDictionary":
        return cls.from_yaml(
            spark, f"{directory}/{LEVELS_FILE}", f"{directory}/{RANGES_FILE}"
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        levels = {
            trait: {index: name for index, name in enumerate(names) if name is not None}
            for trait, names in self.levels.items()
        }
        files.publish(spark, f"{directory}/{LEVELS_FILE}", _to_yaml(levels).encode())
        self.save_ranges(spark, directory)

    def save_ranges(self, spark: SparkSession, directory: str) -> None:
        ranges = {
            trait: {"min": low, "max": high}
            for trait, (low, high) in self.ranges.items()
        }
        files.publish(spark, f"{directory}/{RANGES_FILE}", _to_yaml(ranges).encode())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per trait in the schema that `from_table` expects, with a broadcast hint."""
        rows = [(trait, names, None, None) for trait, names in self.levels.items()]
        rows += [
            (trait, None, *bounds)
            for trait, bounds in self.ranges.items()
            if trait not in self.levels
        ]
        schema = "trait string, level_names array<string>, min_value double, max_value double"
        return F.broadcast(local_frame(spark, rows, schema))

    def label(self, observations_df: DataFrame) -> DataFrame:
        """Add `label`: the level index or min-max scaled amount. It is null for unknown levels and constant traits."""
        entries = [(trait, "", None, *bounds) for trait, bounds in self.ranges.items()]
        for trait, names in self.levels.items():
            first_index_by_name = {
                name: index for index, name in reversed(list(enumerate(names)))
            }
            entries += [
                (trait, name, index, None, None)
                for name, index in first_index_by_name.items()
            ]
        schema = "trait string, entry string, level_idx int, low double, high double"
        lookup_df = F.broadcast(
            local_frame(observations_df.sparkSession, entries, schema)
        )
        keyed_df = observations_df.selectExpr("*", "coalesce(level_name, '') AS entry")
        joined_df = keyed_df.join(lookup_df, ["trait", "entry"], "left")
        label = F.coalesce(
            F.expr("double(level_idx)"),
            scale(F.col("amount"), F.col("low"), F.col("high")),
        )
        return joined_df.select(*observations_df.columns, label.alias("label"))


@dataclass(frozen=True)
class StoredDictionary:
    """A table-backed dictionary with more levels than any model supports. `levels` is the output of `traits.levels`."""

    levels: Lookup
    quantities: TraitDictionary

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the same two files as `TraitDictionary.save`, with the levels written on the executors."""

        @F.arrow_udf("string")
        def quote_yaml(values: pa.Array) -> pa.Array:
            encoded = values.dictionary_encode()
            return pa.array(
                [_to_yaml(text).strip() for text in encoded.dictionary.to_pylist()]
            ).take(encoded.indices)

        header = F.when(
            F.col("level_idx") == 0, F.concat(quote_yaml("trait"), F.lit(":\n"))
        )
        line = F.concat_ws(
            "", header, F.lit("  "), "level_idx", F.lit(": "), quote_yaml("level_name")
        ).alias("line")
        lines_df = self.levels.table.select(
            F.expr("0 AS file"), F.expr("struct(trait, level_idx) AS line_no"), line
        )
        with files.scratch_folder(spark, directory) as temp_dir:
            write_lines(stage(lines_df), ["file"], f"{temp_dir}/levels")
            files.commit_path(
                spark,
                f"{temp_dir}/levels/file=0/lines.txt",
                f"{directory}/{LEVELS_FILE}",
            )
        self.quantities.save_ranges(spark, directory)

    def label(self, observations_df: DataFrame) -> DataFrame:
        label_lookup = self.levels.select(
            "trait", "level_name", "double(level_idx) AS label"
        )
        categorical_df = label_lookup.join_to(
            observations_df.filter(F.col("trait_role") == QUALITY),
            ["trait", "level_name"],
        )
        return self.quantities.label(
            observations_df.filter(F.col("trait_role") == QUANTITY)
        ).unionByName(categorical_df)


def fit_labels(
    records_df: DataFrame, roles: TraitRoles
) -> tuple[TraitDictionary | StoredDictionary, DataFrame]:
    """Fit a dictionary on `records_df` and return it with the labelled observations.

    Above `MAX_ENTRIES` entries, the levels are stored in a table instead of on the driver.
    """
    observations_df = traits.observations(records_df, roles)
    stats_df = traits.aggregate_trait_values(observations_df)
    if len(entries := stats_df.limit(MAX_ENTRIES + 1).collect()) <= MAX_ENTRIES:
        dictionary = TraitDictionary.from_tallies(entries)
    else:
        ranges = collect_bounded(
            stats_df.filter(F.col("trait_role") == QUANTITY), MAX_TRAITS, "traits"
        )
        dictionary = StoredDictionary(
            Lookup.of(traits.levels(records_df, roles)),
            TraitDictionary.from_tallies(ranges),
        )
    return dictionary, dictionary.label(observations_df)


def detect_drift(
    records_df: DataFrame, roles: TraitRoles, dictionary: TraitDictionary
) -> DataFrame:
    """Report per-trait drift between the current records and a previously fitted dictionary."""
    spark, roles = records_df.sparkSession, roles.fitting(records_df)
    roles = TraitRoles(
        tuple(trait for trait in roles.quantity if trait in dictionary.ranges),
        tuple(trait for trait in roles.quality if trait in dictionary.levels),
    )
    dictionary_df = dictionary.to_frame(spark)
    amounts_df = traits.observations(records_df, roles.only(QUANTITY)).join(
        dictionary_df, "trait"
    )
    amount_drift_df = amounts_df.groupBy("trait").agg(
        F.expr("count(*) AS n_observed"),
        F.expr(
            "count_if(amount < min_value AND NOT isnan(min_value) OR amount > max_value) AS n_outside"
        ),
    )
    levels_df = traits.levels(records_df, roles).join(dictionary_df, "trait")
    level_drift_df = (
        levels_df.selectExpr(
            "*", "array_position(level_names, level_name) - 1 AS known_idx"
        )
        .groupBy("trait")
        .agg(
            F.expr("sum(n_observed) AS n_observed"),
            F.expr("sum(n_observed) FILTER (WHERE known_idx < 0) AS n_outside"),
            F.expr("count_if(known_idx < 0) AS n_new"),
            F.expr("count_if(known_idx >= 0) AS n_known"),
            F.expr("count_if(known_idx >= 0 AND known_idx != level_idx) AS n_moved"),
        )
    )
    drift_df = level_drift_df.unionByName(amount_drift_df, allowMissingColumns=True)
    report_df = (
        roles.to_frame(spark)
        .join(dictionary_df, "trait")
        .join(drift_df, "trait", "left")
        .fillna(0)
    )
    return report_df.selectExpr(
        "trait",
        "n_observed",
        "n_outside",
        "IF(level_names IS NULL, NULL, int(n_new)) AS n_new_levels",
        "IF(level_names IS NULL, NULL, int(n_moved)) AS n_renumbered",
        "int(array_size(array_distinct(array_compact(level_names))) - n_known) AS n_unseen_levels",
    )
