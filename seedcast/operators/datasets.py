"""Training datasets: match labels to genotypes, create exact and reproducible splits, and assign batches.

Only keys and labels are ranked and shuffled here. Callers join the genotypes afterwards as needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedcast.functions.numbers import scale
from seedcast.operators import genotypes
from seedcast.operators.bounded import require_empty
from seedcast.operators.dictionary import StoredDictionary, TraitDictionary, fit_labels
from seedcast.operators.joins import Lookup, prefilter_with_bloom
from seedcast.operators.ordering import with_random_position
from seedcast.operators.panel import Panel
from seedcast.operators.traits import QUALITY, TraitRoles
from seedcast.operators.vcf import VcfFiles
from seedcast.storage.workspace import stage, together

TRAIN_SHARE = 0.7
EPOCHS = 5
BATCH_SIZE = 20
SEED = 0

STRATUM = f"IF(trait_role = '{QUALITY}', int(label), 0) AS stratum"


def allocate_train_counts(df: DataFrame, train_share: float) -> DataFrame:
    """Compute `n_train` per stratum, allocating floor(train_share * n) rows per trait by largest remainder."""
    if not 0 <= train_share <= 1:
        raise ValueError("train_share must lie between 0 and 1")
    strata_df = df.groupBy("trait", "stratum").agg(F.expr("count(*) AS n"))
    return (
        strata_df.selectExpr("*", "sum(n) OVER (PARTITION BY trait) AS n_rows")
        .withColumn("n_places", F.floor(F.col("n_rows") * float(train_share)))
        .selectExpr(
            "*", "CAST(n AS decimal(18)) * CAST(n_places AS decimal(18)) AS claim"
        )
        .selectExpr(
            "*",
            "n_places - sum(claim div n_rows) OVER (PARTITION BY trait) AS n_left",
            "row_number() OVER (PARTITION BY trait ORDER BY claim % n_rows DESC, stratum) AS turn",
        )
        .selectExpr(
            "trait",
            "stratum",
            "n_rows",
            "claim div n_rows + IF(turn <= n_left, 1, 0) AS n_train",
        )
    )


def split_rows(
    df: DataFrame,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    join_hint: str = "broadcast",
) -> DataFrame:
    """Assign a stratified train/test split to rows with `trait`, `stratum` and `record_id`.

    Adds `split`, the stratum's `n_train` and the trait's `n_rows`. `join_hint` applies to the per-stratum counts.
    The default broadcasts them, so callers must check the number of strata first.
    """
    ranked_df = with_random_position(
        df, ["trait", "stratum"], "record_id", f"split {seed}"
    )
    joined_df = ranked_df.join(
        allocate_train_counts(df, train_share).hint(join_hint), ["trait", "stratum"]
    )
    return joined_df.selectExpr(
        "* EXCEPT (position, group_size)",
        "IF(position < n_train, 'train', 'test') AS split",
    )


@dataclass(frozen=True)
class Examples:
    """Labelled observations with a `genotyped` flag, and their trait dictionary."""

    observations: DataFrame
    dictionary: TraitDictionary | StoredDictionary

    @staticmethod
    def match(labelled_df: DataFrame, samples: Lookup) -> DataFrame:
        """Flag observations as `genotyped` if their accession ID exactly matches a `sample_id`."""
        joined_df = samples.select("sample_id AS acid", "true AS found").join_to(
            labelled_df, ["acid"], "left"
        )
        columns = (
            "trait",
            "trait_role",
            "record_id",
            "acid",
            "label",
            "found IS TRUE AS genotyped",
        )
        return stage(joined_df.selectExpr(*columns))

    @property
    def _levels_join(self) -> str:
        return "broadcast" if isinstance(self.dictionary, TraitDictionary) else "merge"

    def without_genotype(self) -> DataFrame:
        return self.observations.filter("NOT genotyped").select(
            "trait", "record_id", "acid"
        )

    def rare_levels(self) -> DataFrame:
        """Return levels with only one genotyped observation, which cannot appear in both train and test."""
        grouped = self.observations.filter(
            f"genotyped AND trait_role = '{QUALITY}'"
        ).groupBy("trait", "label")
        return grouped.count().filter("count = 1").drop("count")

    def rows(self) -> DataFrame:
        """Return the genotyped observations usable for training, excluding constant traits and rare levels."""
        valid_df = self.observations.filter("genotyped AND label IS NOT NULL").drop(
            "genotyped"
        )
        if not self.dictionary.levels:
            return valid_df
        return valid_df.join(
            self.rare_levels().hint(self._levels_join), ["trait", "label"], "left_anti"
        )

    def split(self, train_share: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
        """Randomly split `rows` per trait. Quality traits are stratified by level; quantity traits are unstratified."""
        return split_rows(
            self.rows().selectExpr("*", STRATUM), train_share, seed, self._levels_join
        )


def build_examples(vcf: VcfFiles, records_df: DataFrame, roles: TraitRoles) -> Examples:
    """Build a dataset's examples using only the VCF headers, without reading genotype calls."""
    samples, (dictionary, labelled_df) = together(
        records_df.sparkSession,
        lambda: Lookup.of(genotypes.genotyped_samples(vcf)),
        lambda: fit_labels(records_df, roles),
    )
    return Examples(Examples.match(labelled_df, samples), dictionary)


@dataclass(frozen=True)
class Dataset(Examples):
    """Examples with the cohort's genotypes for a marker panel."""

    cohort: Lookup
    panel: Panel

    @classmethod
    def build(
        cls,
        vcf: VcfFiles,
        panel: Panel,
        records_df: DataFrame,
        roles: TraitRoles,
        cohort_path: str | None = None,
        strict: bool = False,
    ) -> "Dataset":
        """Match `records_df` to the cohort by exact ID. Strict mode fails if an observation has no genotype.

        The cohort is persisted at `cohort_path` if given, and staged otherwise.
        """
        cohort, (dictionary, labelled_df) = together(
            records_df.sparkSession,
            lambda: Lookup.of(
                genotypes.cohort(vcf, panel, count_empty=True), cohort_path
            ),
            lambda: fit_labels(records_df, roles),
        )
        dataset = cls(cls.match(labelled_df, cohort), dictionary, cohort, panel)
        if strict:
            require_empty(
                dataset.without_genotype(), "some observations have no genotype"
            )
        return dataset

    def observed_cohort(self) -> DataFrame:
        """Filter the cohort to accessions with observations. The Bloom filter may keep a few false positives."""
        return prefilter_with_bloom(
            self.cohort.table,
            self.observations.selectExpr("acid AS sample_id"),
            ["sample_id"],
        )


def scale_by_training_rows(split_df: DataFrame) -> DataFrame:
    """Set `label` to the min-max scaled `amount`, using only each trait's training rows to compute the bounds."""
    train_by_trait = split_df.filter("split = 'train'").groupBy("trait")
    bounds_df = train_by_trait.agg(
        F.expr("min(amount) AS train_min"), F.expr("max(amount) AS train_max")
    )
    label = scale(F.col("amount"), F.col("train_min"), F.col("train_max"))
    return split_df.join(F.broadcast(bounds_df), "trait", "left").withColumn(
        "label", label
    )


def scale_by_train_range(
    split_df: DataFrame, epochs: int, batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Replicate rows per epoch, order them randomly within each trait and split, and assign `batch_no` and `slot`."""
    exploded_df = split_df.withColumn(
        "epoch", F.explode(F.lit(list(range(1, epochs + 1))))
    )
    ranked_df = with_random_position(
        exploded_df, ["trait", "split", "epoch"], "record_id", f"batches {seed}"
    )
    return ranked_df.selectExpr(
        "* EXCEPT (position, group_size)",
        f"position div {batch_size} AS batch_no",
        f"int(position % {batch_size}) AS slot",
    )


def with_folds(df: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a random 1-based `fold` per trait and accession, plus `n_accessions`. Fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    ranked_df = with_random_position(
        df.select("trait", "acid").distinct(), ["trait"], "acid", f"folds {seed}"
    )
    folds_df = ranked_df.selectExpr(
        "trait",
        "acid",
        "group_size AS n_accessions",
        f"int(position % {n_folds} + 1) AS fold",
    )
    return Lookup.of(folds_df).join_to(df, ["trait", "acid"])


def draw_nested_samples(
    split_df: DataFrame, train_sizes: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Replicate rows for each `train_size`, keeping that many training rows per trait and marking the excess `unused`.

    All sizes use the same random order, so each sample is a subset of every larger one.
    """
    ranked_df = with_random_position(
        split_df, ["trait", "split"], "record_id", f"draws {seed}"
    )
    exploded_df = ranked_df.withColumn(
        "train_size", F.explode(F.lit(list(train_sizes)))
    )
    split = F.expr("IF(split = 'train' AND position >= train_size, 'unused', split)")
    return exploded_df.withColumn("split", split).drop("position", "group_size")
