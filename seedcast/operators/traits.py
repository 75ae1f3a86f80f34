"""Trait selection, observation extraction and data quality reports for trait records.

A *quantity* trait is numeric and modelled by regression; a *quality* trait has categorical *levels* and is modelled by
classification. An *observation* is one record's value for one trait, excluding null, NaN, infinite and empty values.
"""

from dataclasses import dataclass

import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from seedcast.functions.text import quote_identifier
from seedcast.operators.bounded import collect_bounded, local_frame
from seedcast.operators.ordering import with_position
from seedcast.storage import files

QUANTITY, QUALITY = "n", "p"
MAX_TRAITS = 1000


@dataclass(frozen=True)
class TraitRoles:
    quantity: tuple[str, ...] = ()
    quality: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, table: DataFrame) -> "TraitRoles":
        """Load roles from (trait, trait_role) rows, ignoring roles other than `n` and `p`."""
        rows = collect_bounded(table, MAX_TRAITS, "traits")
        by_role = (
            sorted(row.trait for row in rows if row.trait_role == role)
            for role in (QUANTITY, QUALITY)
        )
        return cls(*map(tuple, by_role))

    @classmethod
    def from_yaml(cls, spark: SparkSession, path: str) -> "TraitRoles":
        """Load roles from a YAML file such as `{n: [starch], p: [petal]}`. Either list may be empty or missing."""
        config = yaml.safe_load(files.read_bytes(spark, path)) or {}
        return cls(
            *(
                tuple(dict.fromkeys(map(str, config.get(role) or ())))
                for role in (QUANTITY, QUALITY)
            )
        )

    @property
    def traits(self) -> tuple[str, ...]:
        return self.quantity + self.quality

    def only(self, role: str | None) -> "TraitRoles":
        """Filter to traits with the given role, or keep all traits if `role` is None."""
        return TraitRoles(
            self.quantity if role != QUALITY else (),
            self.quality if role != QUANTITY else (),
        )

    def fitting(self, records: DataFrame) -> "TraitRoles":
        """Filter to traits that match the schema of `records`: double columns for quantity, string for quality."""
        types = {field.name: field.dataType for field in records.schema}
        return TraitRoles(
            tuple(
                trait
                for trait in self.quantity
                if isinstance(types.get(trait), DoubleType)
            ),
            tuple(
                trait
                for trait in self.quality
                if isinstance(types.get(trait), StringType)
            ),
        )

    def role_column(self) -> Column:
        """Return an expression that maps the `trait` column to its role, or null for an unknown trait."""
        trait = F.col("trait")
        return F.when(trait.isin(*self.quantity), QUANTITY).when(
            trait.isin(*self.quality), QUALITY
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(trait, QUANTITY) for trait in self.quantity] + [
            (trait, QUALITY) for trait in self.quality
        ]
        return local_frame(spark, rows, "trait string, trait_role string")


def observations(records: DataFrame, roles: TraitRoles) -> DataFrame:
    """Unpivot records to record_id, acid, trait, trait_role and the value, so one job can process all traits.

    The value is in `level_name` for a quality trait and in `amount` for a quantity trait.
    """
    roles = roles.fitting(records)
    values = [
        f"('{QUANTITY}', string(NULL), double({quote_identifier(trait)}))"
        for trait in roles.quantity
    ]
    values += [
        f"('{QUALITY}', string({quote_identifier(trait)}), double(NULL))"
        for trait in roles.quality
    ]
    array_expr = f"CAST(array({', '.join(values)}) AS array<struct<trait_role string, level_name string, amount double>>)"
    trait = (
        F.lit(list(roles.traits))
        .cast("array<string>")[F.col("trait_no")]
        .alias("trait")
    )
    return (
        records.selectExpr(
            "record_id", "acid", f"posexplode({array_expr}) AS (trait_no, cell)"
        )
        .select("record_id", "acid", trait, "cell.*")
        .filter("level_name != '' OR abs(amount) < double('inf')")
    )


def aggregate_trait_values(observations_df: DataFrame) -> DataFrame:
    """Aggregate the statistics for trait dictionaries, one row per level or quantity trait. Supports streaming."""
    return observations_df.groupBy("trait", "trait_role", "level_name").agg(
        F.expr("min(record_id) AS first_record_id"),
        F.expr("count(*) AS n_observed"),
        F.expr("min(amount) AS min_value"),
        F.expr("max(amount) AS max_value"),
    )


def levels(records: DataFrame, roles: TraitRoles) -> DataFrame:
    """Return each quality trait's levels, indexed from 0 in order of first appearance."""
    level_stats = aggregate_trait_values(observations(records, roles.only(QUALITY)))
    return with_position(level_stats, ["trait"], "first_record_id").selectExpr(
        "trait",
        "int(position) AS level_idx",
        "level_name",
        "first_record_id",
        "n_observed",
        "int(group_size) AS n_levels",
    )


def ranges(records: DataFrame, roles: TraitRoles) -> DataFrame:
    """Compute the minimum, maximum, and observed and missing counts for each quantity trait."""
    traits = roles.fitting(records).quantity
    amounts = [
        f"IF(abs({quote_identifier(trait)}) < double('inf'), {quote_identifier(trait)}, NULL)"
        for trait in traits
    ]
    agg_exprs = ", ".join(
        f"(min({expr}), max({expr}), count({expr}), count(*) - count({expr}))"
        for expr in amounts
    )
    fields = "min_value double, max_value double, n_observed bigint, n_missing bigint"
    stats = records.selectExpr(
        f"CAST(array({agg_exprs}) AS array<struct<{fields}>>) AS figures"
    )
    trait = F.lit(list(traits)).cast("array<string>")[F.col("trait_no")].alias("trait")
    scalable = F.expr("(max_value > min_value) IS TRUE")
    by_trait = stats.selectExpr("posexplode(figures) AS (trait_no, own)").select(
        trait, "own.*"
    )
    return by_trait.withColumn("scalable", scalable)


def approx_quantiles(
    amounts: DataFrame, probabilities: dict[int, float], rank_error: float
) -> DataFrame:
    """Estimate `amount` quantiles per trait within `rank_error`. `probabilities` is keyed by the output `percent`."""
    estimates = F.percentile_approx(
        "amount", list(probabilities.values()), round(1 / rank_error)
    )
    quantiles = amounts.groupBy("trait").agg(
        F.expr("count(*) AS n"), estimates.alias("amounts")
    )
    by_percent = F.map_from_arrays(F.lit(list(probabilities)), "amounts")
    return quantiles.select(
        "trait", "n", F.explode(by_percent).alias("percent", "amount")
    )


def find_unmatched_ids(records: DataFrame, genotyped: DataFrame) -> DataFrame:
    """Find IDs with trait records but no genotype, or vice versa. `genotyped` must have sample_id and n_files."""
    sample_ids = records.filter("acid IS NOT NULL").selectExpr("acid AS sample_id")
    record_counts = sample_ids.groupBy("sample_id").agg(F.expr("count(*) AS n_records"))
    return (
        record_counts.join(genotyped, "sample_id", "full")
        .filter("n_records IS NULL OR n_files IS NULL")
        .selectExpr(
            "sample_id",
            "IF(n_files IS NULL, 'no_genotype', 'no_phenotype') AS problem",
            "coalesce(n_records, n_files) AS n_sources",
        )
    )


def training_readiness(
    records: DataFrame, roles: TraitRoles, genotyped: DataFrame, train_share: float
) -> DataFrame:
    """Report how much genotyped data each trait has, and whether a train/test split is possible without dropping rows."""
    # Pre-aggregate to one row per accession and level to avoid skew on the join key.
    accessions = (
        observations(records, roles)
        .groupBy("trait", F.expr("acid AS sample_id"), "level_name")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(amount) AS low"),
            F.expr("max(amount) AS high"),
        )
        .join(genotyped.selectExpr("sample_id", "true AS matched"), "sample_id", "left")
    )
    totals = accessions.groupBy("trait").agg(
        F.expr("sum(n) AS n_observed"),
        F.expr("sum(n) FILTER (WHERE matched) AS n_matched"),
        F.expr("count(DISTINCT IF(matched, sample_id, NULL)) AS n_accessions"),
        F.expr("min(low) < max(high) AS varies"),
    )
    level_totals = (
        accessions.filter("matched AND level_name IS NOT NULL")
        .groupBy("trait", "level_name")
        .agg(F.expr("sum(n) AS n"))
        .groupBy("trait")
        .agg(F.expr("count(*) AS n_levels"), F.expr("count_if(n = 1) AS n_single"))
    )
    is_ready = f"""IF(trait_role = '{QUANTITY}', n_train >= 1 AND varies,
                   n_levels >= 1 AND n_single = 0 AND least(n_train, n_matched - n_train) >= n_levels) IS TRUE"""
    return (
        roles.fitting(records)
        .to_frame(records.sparkSession)
        .join(totals, "trait", "left")
        .join(level_totals, "trait", "left")
        .fillna(0)
        .withColumn("n_train", F.floor(F.col("n_matched") * train_share))
        .selectExpr(
            "trait",
            "trait_role",
            "n_observed",
            "n_matched",
            "n_accessions",
            f"IF(trait_role = '{QUALITY}', int(n_levels), NULL) AS n_levels",
            f"IF(trait_role = '{QUALITY}', int(n_single), NULL) AS n_single_levels",
            f"{is_ready} AS ready",
        )
    )
