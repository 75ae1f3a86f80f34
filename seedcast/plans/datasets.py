"""Jobs that build train and test sets and run marker association scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedcast.functions import tensors
from seedcast.operators import datasets, genotypes, markers, traits
from seedcast.operators.datasets import BATCH_SIZE, EPOCHS, SEED, TRAIN_SHARE, Dataset
from seedcast.operators.joins import Lookup, salted_join
from seedcast.operators.traits import QUALITY, QUANTITY
from seedcast.plans.inputs import Inputs
from seedcast.storage.workspace import (
    create_next_run_folder,
    stage,
    together,
    write_tables,
)


def _build_dataset(
    inputs: Inputs,
    role: str,
    out_dir: str | None,
    train_share: float,
    seed: int,
    strict: bool,
) -> DataFrame:
    run_dir = create_next_run_folder(inputs.spark, out_dir, "dataset")
    dataset = Dataset.build(*inputs.for_training(role), f"{run_dir}/cohort", strict)
    dataset.dictionary.save(inputs.spark, f"{run_dir}/configs")
    digest = F.md5(tensors.tensor_bits(tensors.channel_bits("codes"))).alias(
        "tensor_md5"
    )
    digests, _ = together(
        inputs.spark,
        lambda: Lookup.of(
            dataset.observed_cohort().select(F.expr("sample_id AS acid"), digest)
        ),
        lambda: write_tables(
            run_dir,
            without_genotype=dataset.without_genotype(),
            rare_levels=dataset.rare_levels(),
        ),
    )
    label = "int(label) AS label" if role == QUALITY else "label"
    rows = digests.join_to(dataset.split(train_share, seed), ["acid"])
    rows = rows.selectExpr(
        "trait", "record_id", "acid", label, "tensor_md5", "n_train", "split"
    )
    return write_tables(run_dir, ["trait", "split"], rows=rows)


def dataset_build_quantity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Write train and test sets for each quantity trait. Strict mode fails on observations without a genotype."""
    return _build_dataset(
        Inputs(spark, data_dir), QUANTITY, out_dir, train_share, seed, strict
    )


def dataset_build_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Write train and test sets for each quality trait, stratified by level."""
    return _build_dataset(
        Inputs(spark, data_dir), QUALITY, out_dir, train_share, seed, strict
    )


def read_dataset(
    spark: SparkSession,
    run: str,
    trait: str,
    split: str,
    side: int = tensors.IMAGE_SIZE,
) -> DataFrame:
    """Read one trait's train or test set from a dataset run, with each row's `tensor` as floats."""
    rows = spark.read.parquet(f"{run}/rows").filter(
        (F.col("trait") == trait) & (F.col("split") == split)
    )
    cohort = spark.read.parquet(f"{run}/cohort").selectExpr(
        "sample_id AS acid", "codes"
    )
    tensor = tensors.bits_to_floats(
        tensors.tensor_bits(tensors.channel_bits("codes"), side)
    )
    return salted_join(rows, cohort, ["acid"]).select(
        "record_id", "acid", "label", tensor.alias("tensor")
    )


def trait_scaling_train_only(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split the data, then min-max scale labels using only the training range to prevent test set leakage."""
    inputs = Inputs(spark, data_dir)
    vcf, roles = together(spark, inputs.vcf, inputs.roles)
    genotyped = Lookup.of(
        genotypes.genotyped_samples(vcf).selectExpr("sample_id AS acid")
    )
    observations_df = traits.observations(inputs.records(), roles.only(QUANTITY))
    rows = genotyped.join_to(observations_df, ["acid"], "left_semi").selectExpr(
        "trait", "record_id", "amount", "0 AS stratum"
    )
    scaled = datasets.scale_by_training_rows(
        stage(datasets.split_rows(stage(rows), train_share, seed))
    )
    return scaled.select(
        "trait", "record_id", "amount", "split", "train_min", "train_max", "label"
    )


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Reshuffle each trait's train and test rows for every epoch and assign them to batches."""
    inputs = Inputs(spark, data_dir)
    examples = datasets.build_examples(
        *together(spark, inputs.vcf, inputs.records, inputs.roles)
    )
    rows = stage(
        examples.split(seed=seed).select("trait", "record_id", "n_rows", "split")
    )
    batches = datasets.scale_by_train_range(rows, epochs, batch_size, seed)
    return batches.select(
        "trait", "record_id", "epoch", "n_rows", "split", "batch_no", "slot"
    )


def _scan_markers(inputs: Inputs, role: str, percent: int) -> DataFrame:
    vcf, panel, records, roles = inputs.for_training(role)
    cohort = Lookup.of(genotypes.cohort(vcf, panel).select("sample_id", "codes"))
    observations_df = traits.observations(records, roles)
    if role == QUANTITY:
        return markers.top_markers(
            markers.marker_correlations(observations_df, cohort),
            panel,
            "abs(r)",
            percent,
        )
    return markers.top_markers(
        markers.marker_chi_squares(observations_df, cohort),
        panel,
        "chi_square / n_rows",
        percent,
    )


def marker_scan_quantity(
    spark: SparkSession, data_dir: str, *, percent: int = markers.TOP_PERCENT
) -> DataFrame:
    """Return the markers whose genotype code correlates most strongly with each quantity trait."""
    return _scan_markers(Inputs(spark, data_dir), QUANTITY, percent)


def marker_scan_quality(
    spark: SparkSession, data_dir: str, *, percent: int = markers.TOP_PERCENT
) -> DataFrame:
    """Return the markers with the highest chi-square statistic against each quality trait's levels."""
    return _scan_markers(Inputs(spark, data_dir), QUALITY, percent)
